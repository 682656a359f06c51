"""Named streaming jobs that read the stored topic directly as a stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from civicpulse.plans.inputs import REPORT_TABLE
from civicpulse.plans.scratch import scratch_dir
from civicpulse.sources.tables import table_path
from civicpulse.streaming.decision_stream import start_decision_stream
from civicpulse.streaming.sources import ReportSource, report_stream

RAW_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def stored_topic(tables_dir: str) -> ReportSource:
    """The stored topic dump, one file or a folder of files, as a file-stream source.

    A file stream rejects the plain path of a single file but takes a pattern, so the last
    letter goes into brackets: the pattern matches only the table itself.
    """
    path = table_path(tables_dir, REPORT_TABLE)
    return ReportSource(format="parquet", path=f"{path[:-1]}[{path[-1]}]")


def source_report_stream(spark: SparkSession, tables_dir: str, out_dir: str = None,
                         checkpoint_dir: str = None) -> DataFrame:
    """Reads the topic as a stream into a Parquet sink; returns every record once."""
    base = scratch_dir(spark, "topic-stream")
    out_dir = out_dir or f"{base}/out"
    q = (report_stream(spark, stored_topic(tables_dir)).select(*RAW_COLUMNS).writeStream
         .format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint_dir or f"{base}/ckpt")
         .option("path", out_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(out_dir).select(*RAW_COLUMNS)


PROGRESS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("input_rows", T.LongType()),
    T.StructField("trigger_ms", T.LongType()),
    T.StructField("watermark", T.StringType()),
])


def stream_trigger(spark: SparkSession, tables_dir: str, trigger_interval: str = "30 seconds") -> DataFrame:
    """Starts the live decision stream on a processing-time trigger, lets it
    take all that is available, stops it, and returns its micro-batch progress.

    A failed micro-batch raises; an empty topic gives an empty table."""
    base = scratch_dir(spark, "live-stream")
    q = start_decision_stream(spark, stored_topic(tables_dir), f"{base}/out", f"{base}/ckpt",
                              f"{base}/log", trigger={"processingTime": trigger_interval})
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    rows = [(p["batchId"], p.get("numInputRows", 0), p.get("durationMs", {}).get("triggerExecution", 0),
             p.get("eventTime", {}).get("watermark")) for p in q.recentProgress]
    return spark.createDataFrame(rows, PROGRESS_SCHEMA)
