"""Payload jobs: the API view of each decision, and its CSV and HTTP delivery."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.functions import decisions as D
from civicpulse.functions.time import iso_utc_seconds, utc_day
from civicpulse.operators import cells as C
from civicpulse.plans.decisions import incident_decisions
from civicpulse.plans.inputs import reports
from civicpulse.plans.scratch import checkpointed
from civicpulse.schemas import CELL_KEYS, DECISION_COLUMNS, ZONE_KEYS
from civicpulse.settings import DEFAULT_CITY
from civicpulse.sinks import csv as csv_sink
from civicpulse.sinks import http as http_sink
from civicpulse.sinks import partitioned


def _row(df: DataFrame) -> dict:
    return {c: F.col(c) for c in DECISION_COLUMNS}


def business_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = incident_decisions(spark, tables_dir)
    status = D.business_status(F.col("decision_reason"), F.col("new_count"), F.col("end_count"))
    return d.select(*CELL_KEYS, "decision_reason", status.alias("status"))


def default_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = incident_decisions(spark, tables_dir)
    return d.select(*CELL_KEYS,
                    D.text_or_empty(F.col("district")).alias("district_out"),
                    D.text_or_empty(F.col("neighborhood")).alias("neighborhood_out"),
                    D.text_or_empty(F.col("type")).alias("type_out"),
                    D.coordinate_or_zero(F.col("lat_avg")).alias("lat_out"),
                    D.coordinate_or_zero(F.col("lon_avg")).alias("lon_out"))


def decision_event_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = incident_decisions(spark, tables_dir)
    return d.select(*CELL_KEYS, D.decision_event_id(F.col("district"), F.col("neighborhood"),
                                                    F.col("type"), F.col("window_start")).alias("event_id"))


def format_iso_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = incident_decisions(spark, tables_dir)
    return d.select(*CELL_KEYS, iso_utc_seconds(F.col("window_start")).alias("start_ts_utc"),
                    iso_utc_seconds(F.col("window_end")).alias("end_ts_utc"))


def decision_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = incident_decisions(spark, tables_dir)
    status = D.business_status(F.col("decision_reason"), F.col("new_count"), F.col("end_count"))
    text = D.decision_description(status, F.col("decision_reason"), F.col("new_count"),
                                  F.col("end_count"), F.col("district"), F.col("neighborhood"))
    return d.select(*CELL_KEYS, text.alias("description"))


def build_api_payload(spark: SparkSession, tables_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    d = incident_decisions(spark, tables_dir)
    return d.select(*CELL_KEYS, D.payload_body(_row(d), city).alias("body"))


def payloads_of(decisions: DataFrame, city: str = DEFAULT_CITY, keep=()) -> DataFrame:
    """``event_id`` and JSON ``body`` for each decision row, after the columns to ``keep``."""
    return decisions.select(
        *keep,
        D.decision_event_id(F.col("district"), F.col("neighborhood"), F.col("type"),
                            F.col("window_start")).alias("event_id"),
        D.payload_body(_row(decisions), city).alias("body"))


def incident_payloads(spark: SparkSession, tables_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    return payloads_of(incident_decisions(spark, tables_dir), city)


def decision_closures(spark: SparkSession, tables_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Active decisions that a later end report resolves, with the body that closes them in the API.

    Cells are independent, so the API would show such an incident as active for good. The first
    end report of every cell is found while the cells are counted; the search for the next one
    then runs over the cells of a zone and type, never over its reports.
    """
    first_end = F.min(F.when(F.col("is_end") == 1, F.col("event_ts"))).alias("first_end_ts")
    cells = C.classify_cells(C.aggregate_cells(reports(spark, tables_dir), [first_end]))
    # Latest cells first: a running minimum takes one pass, a look ahead one for each row.
    later = Window.partitionBy(*ZONE_KEYS).orderBy(F.desc("window_start")).rowsBetween(Window.unboundedPreceding, -1)
    status = D.business_status(F.col("decision_reason"), F.col("new_count"), F.col("end_count"))
    closed = (cells.withColumn("resolved_at", F.min("first_end_ts").over(later))
              .where(F.col("decision_reason").isNotNull() & (status == "active") & F.col("resolved_at").isNotNull()))
    event_id = D.decision_event_id(F.col("district"), F.col("neighborhood"), F.col("type"), F.col("window_start"))
    return closed.select(*CELL_KEYS, event_id.alias("event_id"), "resolved_at",
                         D.payload_body(_row(closed), city, closed_at=F.col("resolved_at")).alias("body"))


def decision_csv_export(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Appends the decisions to ``out_dir`` as CSV and returns each row's line."""
    d = checkpointed(incident_decisions(spark, tables_dir))
    csv_sink.append_decisions(d, out_dir)
    return d.select(csv_sink.decision_line(d).alias("line"))


def decision_api_delivery(spark: SparkSession, tables_dir: str, api_url: str, outcomes_dir: str,
                          city: str = DEFAULT_CITY, timeout: float = 10.0,
                          transport=None) -> DataFrame:
    """Posts every decision payload once and returns one outcome row per request."""
    payloads = incident_payloads(spark, tables_dir, city)
    return http_sink.post_payloads(payloads, api_url, outcomes_dir, timeout=timeout,
                                   transport=transport)


def decision_history_backfill(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Recomputes all decisions and replaces their UTC days in ``out_dir``.

    Days absent from the input keep their earlier contents. Returns the rows
    read back from the folder for the days just written.
    """
    d = checkpointed(incident_decisions(spark, tables_dir).withColumn("day", utc_day(F.col("window_start"))))
    partitioned.replace_days(d, out_dir)
    back = partitioned.read_days(spark, out_dir)
    written_days = d.select("day").distinct()
    return back.join(written_days, "day", "left_semi").select("day", *DECISION_COLUMNS)
