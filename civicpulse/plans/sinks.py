"""Named jobs that write their results, each into its own folder.

Every job takes an optional output folder; without one it uses a fresh folder
under the session's checkpoint root (``spark.checkpoint.dir``), then returns
what it wrote, read back.
"""

from pyspark.sql import DataFrame, SparkSession

from civicpulse.plans import decision_logs, payloads, reports
from civicpulse.plans.inputs import report_records
from civicpulse.plans.scratch import scratch_dir
from civicpulse.settings import DEFAULT_CITY
from civicpulse.sinks import report_table
from civicpulse.sinks.topic import TopicTarget, publish

DEFAULT_API_URL = "http://localhost:8001/incidents/"


def decision_csv_export(spark: SparkSession, tables_dir: str, out_dir: str = None) -> DataFrame:
    """Appends all decisions to a CSV folder; returns the text line of each."""
    return payloads.decision_csv_export(spark, tables_dir, out_dir or scratch_dir(spark, "decision-csv"))


def decision_api_delivery(spark: SparkSession, tables_dir: str, api_url: str = DEFAULT_API_URL,
                          outcomes_dir: str = None, city: str = DEFAULT_CITY,
                          timeout: float = 10.0, transport=None) -> DataFrame:
    """Posts each decision's payload; returns event_id, status_code, ok, error."""
    return payloads.decision_api_delivery(
        spark, tables_dir, api_url, outcomes_dir or scratch_dir(spark, "api-outcomes"),
        city, timeout, transport)


def decision_history_backfill(spark: SparkSession, tables_dir: str, out_dir: str = None) -> DataFrame:
    return payloads.decision_history_backfill(spark, tables_dir, out_dir or scratch_dir(spark, "decision-history"))


def report_publish(spark: SparkSession, tables_dir: str, target: TopicTarget = None) -> DataFrame:
    """Republishes parsed reports as keyed records; returns what was written.

    Without a target the records go to a replay folder of Parquet files.
    """
    target = target or TopicTarget(format="parquet", path=scratch_dir(spark, "report-topic"))
    publish(reports.report_publish_records(spark, tables_dir), target)
    if target.format == "kafka":
        return reports.report_publish_records(spark, tables_dir)
    return spark.read.parquet(target.path)


def unparseable_reports(spark: SparkSession, tables_dir: str, out_dir: str = None) -> DataFrame:
    """Writes the records the decision jobs lose to a quarantine table; returns it."""
    return reports.quarantine_unparseable(spark, tables_dir, out_dir or scratch_dir(spark, "quarantine"))


def replayed_batch_files(spark: SparkSession, tables_dir: str, out_dir: str = None) -> DataFrame:
    """Writes the decision log without replayed files; returns the replayed files."""
    return decision_logs.write_deduplicated_log(spark, tables_dir, out_dir or scratch_dir(spark, "dedup-log"))


def decision_log_current(spark: SparkSession, tables_dir: str, table_dir: str = None) -> DataFrame:
    """Upserts the stored logs into a current table keyed by event id; returns it."""
    return decision_logs.decision_log_current_table(spark, tables_dir, table_dir or scratch_dir(spark, "current"))


def stream_late_data(spark: SparkSession, tables_dir: str, side_dir: str = None) -> DataFrame:
    """Writes the records the decision stream drops as late to a side table; returns it."""
    from civicpulse.plans.stream_log import stream_late_data as late
    side_dir = side_dir or scratch_dir(spark, "late-records")
    late(spark, tables_dir).write.mode("overwrite").parquet(side_dir)
    return spark.read.parquet(side_dir)


def report_table_load(spark: SparkSession, tables_dir: str, table_dir: str = None) -> DataFrame:
    """Merges the stored topic into a table of clean reports, split by day; returns the table."""
    table_dir = table_dir or scratch_dir(spark, "report-table")
    report_table.load_reports(report_records(spark, tables_dir), table_dir)
    return report_table.read_reports(spark, table_dir)
