"""The decision stream: reports in, decision updates out to CSV and HTTP.

The query parses each record, sets a 15-minute watermark on event time,
keeps 10-minute zone and type cells in Spark's state store and emits, in
update mode, the cumulative row of every cell a micro-batch touched that
matches a rule. Late records for windows that already closed are dropped by
the watermark; nothing already written is ever retracted.

Each micro-batch goes through ``DecisionBatchSink``: the batch is persisted
once, counted, written as CSV under ``batch_id=<n>`` (a rerun of the same
batch after a restart replaces its own files instead of appending twice) and
then posted to the API, one request per row from the executors. Offsets,
watermark and cells live in the checkpoint folder, so a stopped query resumes
where it left off.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.operators import cells as C
from civicpulse.plans.payloads import payloads_of
from civicpulse.schemas import DECISION_INPUT_FIELDS
from civicpulse.settings import DEFAULT_CITY, TRIGGER_INTERVAL, WATERMARK_DELAY
from civicpulse.sinks import csv as csv_sink
from civicpulse.sinks import http as http_sink
from civicpulse.sources.reports import parse_messages
from civicpulse.streaming.sources import ReportSource, report_stream


def decision_updates(records: DataFrame) -> DataFrame:
    """Decision rows of a record stream (or batch) with the 15-minute watermark."""
    parsed = parse_messages(records, DECISION_INPUT_FIELDS, keep=())
    watermarked = parsed.withWatermark("event_ts", WATERMARK_DELAY)
    return C.decisions_from_reports(watermarked)


@dataclass
class DecisionBatchSink:
    """``foreachBatch`` target: CSV first, then one POST per decision row.

    ``api_url`` None skips delivery. Outcomes of the posts and the row count
    of every non-empty batch are stored under ``log_dir``.
    """
    output_dir: str
    log_dir: str
    api_url: str = None
    city: str = DEFAULT_CITY
    timeout: float = 10.0
    transport: object = None
    single_file: bool = False

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rows = batch.count()
            if rows == 0:
                return
            spark = batch.sparkSession
            csv_sink.write_decisions(batch, f"{self.output_dir}/batch_id={batch_id}",
                                     mode="overwrite", single_file=self.single_file,
                                     options=csv_sink.LOG_CSV_OPTIONS)
            spark.createDataFrame([(int(batch_id), int(rows))], "batch_id bigint, rows bigint") \
                 .write.mode("overwrite").parquet(f"{self.log_dir}/batch_rows/batch_id={batch_id}")
            if self.api_url:
                http_sink.post_payloads(payloads_of(batch, self.city), self.api_url,
                                        f"{self.log_dir}/deliveries/batch_id={batch_id}",
                                        timeout=self.timeout, transport=self.transport)
        finally:
            batch.unpersist()


def start_decision_stream(spark: SparkSession, source: ReportSource, output_dir: str,
                          checkpoint_dir: str, log_dir: str, api_url: str = None,
                          city: str = DEFAULT_CITY, trigger: dict = None, transport=None,
                          query_name: str = None):
    """Starts the decision stream and returns its ``StreamingQuery``.

    ``trigger`` defaults to a micro-batch every 30 seconds; pass
    ``{"availableNow": True}`` to drain a backlog and stop.
    """
    updates = decision_updates(report_stream(spark, source))
    sink = DecisionBatchSink(output_dir, log_dir, api_url, city, transport=transport)
    writer = (updates.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(sink))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL}))
    return writer.start()


def read_decision_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """All rows the stream wrote, with the ``batch_id`` of their folder."""
    rows = csv_sink.read_decisions(spark, f"{output_dir}/batch_id=*", csv_sink.LOG_CSV_OPTIONS)
    return rows.withColumn("batch_id", F.regexp_extract(F.col("_metadata.file_path"), r"batch_id=(\d+)", 1)
                           .cast("bigint"))


def read_batch_rows(spark: SparkSession, log_dir: str) -> DataFrame:
    """Rows emitted per non-empty micro-batch, as recorded by the sink."""
    return spark.read.parquet(f"{log_dir}/batch_rows")
