"""Reports linked to incidents as they stream in.

Every new and end report gets the incident that it opens, joins or closes, by the registry as
it stands when the report arrives; rows already written never change. Physical micro-batches
can be of any size: within them reports are taken by 30-second interval of broker time, as the
live stream would have taken them, so a backlog gives the same links.

Between micro-batches the open incidents, one per zone key, are kept as Parquet under
``state_dir``. Micro-batch n reads state n-1, writes its links into the folder ``v=n`` and then
its state. One that is interrupted is rerun from the same state and replaces what it wrote. The
links of a micro-batch come from a scan split by key and time, so a key that holds a third of
all reports does not end up in one task.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.operators.incidents import DEFAULT_CHUNK_SECONDS, scan
from civicpulse.operators.replay import join_intervals, number_intervals, trigger_interval
from civicpulse.schemas import ZONE_KEYS
from civicpulse.sources.reports import parse_messages
from civicpulse.streaming.sources import ReportSource, report_stream

ORDER = ["interval", "event_ts", "report_id", "report_kind"]
OPENER = "struct<report_id: string, event_ts: timestamp>"
LINK_COLUMNS = ["batch_id", "report_id", "event_ts", *ZONE_KEYS, "report_kind", "tracked_id", "is_orphan"]


@dataclass
class IncidentTracker:
    """``foreachBatch`` target that links the reports of each micro-batch.

    Records may carry a boolean column ``force_new``: where it is true, a new report opens an
    incident even if its zone key has one open.
    """
    output_dir: str
    state_dir: str

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        next_id, last_interval, still_open = self._state(spark, batch_id - 1)
        forced = [c for c in ("force_new",) if c in records.columns]
        parsed = parse_messages(records, ["report_id", "report_kind", *ZONE_KEYS, "reported_at"], keep=forced)
        parsed = parsed.withColumn("interval", F.greatest(trigger_interval(F.col("kafka_ts")), F.lit(last_interval + 1)))
        parsed = parsed.select("interval", "event_ts", "report_id", "report_kind", *ZONE_KEYS, *forced).persist()
        try:
            numbers = number_intervals(parsed, next_id).persist()
            chunk = F.struct("interval", F.floor(F.unix_seconds("event_ts") / DEFAULT_CHUNK_SECONDS).alias("minute"))
            usable = parsed.where(F.col("report_kind").isin("new", "end") & F.col("event_ts").isNotNull())
            linked = scan(usable.withColumn("_chunk", chunk), ORDER, open_before=still_open)
            (join_intervals(linked, numbers).withColumn("tracked_id", F.col("opener.report_id")).select(*LINK_COLUMNS)
             .write.mode("overwrite").parquet(f"{self.output_dir}/v={batch_id}"))
            last = numbers.agg(F.max("batch_id"), F.max("interval")).first()
            if last[0] is not None:
                next_id, last_interval = last[0] + 1, last[1]
            self._save(spark, batch_id, next_id, last_interval, _open_after(linked, still_open))
            numbers.unpersist()
        finally:
            parsed.unpersist()

    def _state(self, spark: SparkSession, version: int) -> tuple[int, int, DataFrame]:
        if version < 0:
            return 0, -1 << 40, spark.createDataFrame([], ", ".join(f"{k} string" for k in ZONE_KEYS) + f", opener {OPENER}")
        meta = spark.read.parquet(f"{self.state_dir}/v={version}/meta").first()
        return meta["next_id"], meta["last_interval"], spark.read.parquet(f"{self.state_dir}/v={version}/open")

    def _save(self, spark: SparkSession, version: int, next_id: int, last_interval: int, still_open: DataFrame) -> None:
        still_open.write.mode("overwrite").parquet(f"{self.state_dir}/v={version}/open")
        meta = spark.createDataFrame([(next_id, last_interval)], "next_id long, last_interval long")
        meta.coalesce(1).write.mode("overwrite").parquet(f"{self.state_dir}/v={version}/meta")


def _open_after(linked: DataFrame, open_before: DataFrame) -> DataFrame:
    """The incident that each zone key has open after its last report, or still has from before."""
    place = F.struct(F.lit(True).alias("arrived"), *ORDER)
    rows = linked.select(*ZONE_KEYS, place.alias("place"), "report_kind", "opener")
    before = open_before.select(
        *ZONE_KEYS, F.lit(None).cast(rows.schema["place"].dataType).alias("place"), F.lit("new").alias("report_kind"), "opener")
    rows = rows.unionByName(before).withColumn("place", F.coalesce("place", F.struct(
        F.lit(False).alias("arrived"), *(F.lit(None).cast(linked.schema[c].dataType).alias(c) for c in ORDER))))
    last = rows.groupBy(*ZONE_KEYS).agg(F.max_by(F.struct("report_kind", "opener"), "place").alias("last"))
    return last.where("last.report_kind = 'new'").select(*ZONE_KEYS, "last.opener")


def start_tracking_stream(spark: SparkSession, source: ReportSource, output_dir: str, checkpoint_dir: str,
                          trigger: dict = None):
    """Starts linking reports; returns the ``StreamingQuery``. ``trigger`` defaults to draining what is available."""
    records = report_stream(spark, source, optional="force_new boolean")
    return (records.writeStream.option("checkpointLocation", f"{checkpoint_dir}/offsets")
            .foreachBatch(IncidentTracker(output_dir, f"{checkpoint_dir}/state"))
            .trigger(**(trigger or {"availableNow": True})).start())


def read_links(spark: SparkSession, output_dir: str) -> DataFrame:
    """All links written so far."""
    return spark.read.parquet(f"{output_dir}/v=*").select(*LINK_COLUMNS)
