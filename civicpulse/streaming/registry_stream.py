"""Open-incident registry kept up to date as reports stream in.

Each micro-batch applies its new and end reports to the incidents that were open before, in order
of broker trigger interval, then event time, report id (nulls first) and kind (end before new),
so splitting a backlog into micro-batches of any size gives the same registry as the live
30-second stream. A zone key's reports are only aggregated, never gathered in one task.

Between micro-batches the open incidents, one small row per zone key, are kept as Parquet under
``state_dir``. Micro-batch n reads state n-1, writes its updates into the folder ``v=n`` and then
its state. One that is interrupted is rerun from the same state and replaces what it wrote.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.operators.incidents import open_registry
from civicpulse.operators.replay import trigger_interval
from civicpulse.schemas import ZONE_KEYS
from civicpulse.sources.reports import parse_messages
from civicpulse.streaming.sources import ReportSource, report_stream

REGISTRY_STATE = "district string, neighborhood string, type string, tracked_id string, last_event_ts timestamp"

_ORDER = ["interval", "event_ts", "report_id", "report_kind"]


@dataclass
class IncidentRegistry:
    """``foreachBatch`` target that applies each micro-batch to the registry.

    Writes a row for every zone key that the micro-batch touched: ``is_open``, the open incident's
    ``tracked_id``, the event time of the last report, and a ``version`` that rises.
    """
    output_dir: str
    state_dir: str

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        before = (spark.read.schema(REGISTRY_STATE).parquet(f"{self.state_dir}/v={batch_id - 1}") if batch_id
                  else spark.createDataFrame([], REGISTRY_STATE))
        parsed = parse_messages(records, ["report_id", "report_kind", *ZONE_KEYS, "reported_at"], keep=())
        reports = (parsed.where(F.col("report_kind").isin("new", "end") & F.col("event_ts").isNotNull())
                   .select(*ZONE_KEYS, "report_id", "report_kind", "event_ts", trigger_interval(F.col("kafka_ts")).alias("interval"))
                   .persist())
        try:
            # An open incident counts as a new report before all others: it has no interval.
            carried = before.select(*ZONE_KEYS, F.col("tracked_id").alias("report_id"), F.lit("new").alias("report_kind"),
                                    F.col("last_event_ts").alias("event_ts"), F.lit(None).cast("long").alias("interval"))
            still_open = open_registry(reports.unionByName(carried).withColumn("incident_id", F.lit(None).cast("string")), _ORDER)
            still_open = still_open.select(*ZONE_KEYS, "tracked_id", "last_event_ts").persist()
            touched = reports.groupBy(*ZONE_KEYS).agg(
                F.lit(True).alias("touched"), F.max_by("event_ts", F.struct(*_ORDER)).alias("last_event_ts"))
            states = still_open.withColumn("is_open", F.lit(True)).unionByName(touched, allowMissingColumns=True)
            found = states.groupBy(*ZONE_KEYS).agg(*[F.max(c).alias(c) for c in ("touched", "is_open", "tracked_id", "last_event_ts")])
            (found.where("touched").select(*ZONE_KEYS, F.coalesce("is_open", F.lit(False)).alias("is_open"), "tracked_id",
                                           "last_event_ts", F.lit(batch_id + 1).cast("long").alias("version"))
             .write.mode("overwrite").parquet(f"{self.output_dir}/v={batch_id}"))
            still_open.write.mode("overwrite").parquet(f"{self.state_dir}/v={batch_id}")
            still_open.unpersist()
        finally:
            reports.unpersist()


def start_registry_stream(spark: SparkSession, source: ReportSource, output_dir: str,
                          checkpoint_dir: str, trigger: dict = None):
    """Appends registry updates as Parquet to ``output_dir``; returns the query."""
    return (report_stream(spark, source).writeStream
            .option("checkpointLocation", f"{checkpoint_dir}/offsets")
            .foreachBatch(IncidentRegistry(output_dir, f"{checkpoint_dir}/state"))
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())


def current_registry(updates: DataFrame) -> DataFrame:
    """The latest registry row per key, kept when the incident is open."""
    latest = updates.groupBy(*ZONE_KEYS).agg(
        F.max_by(F.struct("is_open", "tracked_id", "last_event_ts"), F.col("version")).alias("s"))
    return latest.where(F.col("s.is_open")).select(
        *ZONE_KEYS, F.col("s.tracked_id").alias("tracked_id"),
        F.col("s.last_event_ts").alias("last_event_ts"))
