"""Shared inputs of the named jobs: parsed reports from a tables folder."""

from pyspark.sql import DataFrame, SparkSession

from civicpulse.schemas import DECISION_INPUT_FIELDS
from civicpulse.sources.reports import parse_messages
from civicpulse.sources.tables import read_table

REPORT_TABLE = "report_messages"
ZONE_TABLE = "zone_lines"
DECISION_LOG_TABLE = "decision_files"


def report_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REPORT_TABLE)


def reports(spark: SparkSession, tables_dir: str, fields=DECISION_INPUT_FIELDS,
            keep=("topic", "partition", "offset"), with_event_time: bool = True) -> DataFrame:
    """Parsed reports with only ``fields`` extracted from the JSON."""
    return parse_messages(report_records(spark, tables_dir), fields, keep, with_event_time)
