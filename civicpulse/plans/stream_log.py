"""The decision stream's output, recomputed in batch from the stored topic.

These jobs answer what the 30-second decision stream emitted (or would emit)
over a topic dump, without replaying it micro-batch by micro-batch: the
update log, the watermark trace, the records dropped as late, per-batch row
counts, the rows that went stale and the payloads posted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.functions.decisions import decision_event_id, payload_body
from civicpulse.operators import cells as C
from civicpulse.operators import replay as R
from civicpulse.plans.inputs import reports
from civicpulse.plans.scratch import checkpointed
from civicpulse.schemas import CELL_KEYS, DECISION_COLUMNS, DECISION_INPUT_FIELDS, ZONE_KEYS
from civicpulse.settings import DEFAULT_CITY


def _records(spark, tables_dir, extra_fields=()):
    return reports(spark, tables_dir, fields=list(DECISION_INPUT_FIELDS) + list(extra_fields))


def _narrow_records(spark, tables_dir, extra_fields=()):
    """Parsed records, narrow columns only, checkpointed once.

    They feed several passes (per-interval statistics, the join back, batch
    cells), which then read the saved rows instead of re-parsing the dump.
    """
    fields = list(DECISION_INPUT_FIELDS) + list(extra_fields)
    parsed = _records(spark, tables_dir, extra_fields)
    return checkpointed(parsed.select("topic", "partition", "offset", "kafka_ts", "event_ts", *fields))


def _assigned(spark, tables_dir, extra_fields=(), records=None):
    """Records with batch ids and late flags."""
    records = records if records is not None else _narrow_records(spark, tables_dir, extra_fields)
    return R.assign_batches(records, checkpointed(R.batch_statistics(records)))


def decision_update_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative decision rows per micro-batch and touched cell, late records dropped."""
    return R.update_log(_assigned(spark, tables_dir))


def stream_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch: records, greatest event time so far, watermark in effect."""
    stats = R.batch_statistics(_records(spark, tables_dir))
    return stats.select("batch_id", "rows", "max_event_ts", "watermark")


def stream_late_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the stream drops as too late, with the threshold they missed."""
    a = _assigned(spark, tables_dir, extra_fields=["report_id"])
    return a.where(F.col("is_late")).select(
        "batch_id", "topic", "partition", "offset", "report_id", "event_ts", "window_end",
        F.col("late_threshold").alias("threshold"))


def agg_batch_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision rows emitted per non-empty micro-batch."""
    return decision_update_log(spark, tables_dir).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"))


def stale_stream_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells whose last streamed row disagrees with the batch answer."""
    records = _narrow_records(spark, tables_dir)
    log = R.update_log(_assigned(spark, tables_dir, records=records))
    last = log.groupBy(*CELL_KEYS).agg(
        F.max_by(F.struct("decision_reason", "new_count", "end_count"), F.col("batch_id")).alias("l"))
    batch = C.classify_cells(C.aggregate_cells(records).select(*CELL_KEYS, "new_count", "end_count"))
    joined = last.join(batch, C.cell_key_condition(last, batch), "left")
    out = joined.select(
        *[last[k] for k in CELL_KEYS],
        F.col("l.decision_reason").alias("logged_reason"),
        F.col("l.new_count").alias("logged_new"),
        F.col("l.end_count").alias("logged_end"),
        batch["decision_reason"].alias("batch_reason"),
        batch["new_count"].alias("batch_new"),
        batch["end_count"].alias("batch_end"))
    same = (F.col("logged_reason").eqNullSafe(F.col("batch_reason"))
            & F.col("logged_new").eqNullSafe(F.col("batch_new"))
            & F.col("logged_end").eqNullSafe(F.col("batch_end")))
    return out.where(~same)


def stream_payloads(spark: SparkSession, tables_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """The body posted for every update-log row, in micro-batch order."""
    log = decision_update_log(spark, tables_dir)
    row = {c: F.col(c) for c in DECISION_COLUMNS}
    return log.select(
        "batch_id",
        decision_event_id(F.col("district"), F.col("neighborhood"), F.col("type"),
                          F.col("window_start")).alias("event_id"),
        payload_body(row, city).alias("body"))


def stream_setting_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late records, logged rows and stale decisions for windows of 5 and 10 and delays of 10 and 15 minutes."""
    fields = ["report_kind", *ZONE_KEYS, "reported_at"]
    return R.compare_settings(reports(spark, tables_dir, fields=fields, keep=()))
