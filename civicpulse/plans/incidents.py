"""Incident registry jobs: tracking, open incidents, lifecycles and orphans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.functions.time import floor_micros, seconds_between, utc_day
from civicpulse.operators import incidents as I
from civicpulse.operators.clusters import with_clusters
from civicpulse.plans.inputs import reports
from civicpulse.plans.scratch import checkpointed
from civicpulse.schemas import ZONE_KEYS
from civicpulse.settings import WINDOW_MICROS

TRACK_FIELDS = ["report_id", "report_kind", "incident_id", "district", "neighborhood", "type", "reported_at"]


def trackable_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timed new and end reports, repeats included."""
    r = reports(spark, tables_dir, fields=TRACK_FIELDS, keep=())
    return r.where(F.col("report_kind").isin("new", "end") & F.col("event_ts").isNotNull())


def tracked(spark: SparkSession, tables_dir: str, chunk_seconds: int = I.DEFAULT_CHUNK_SECONDS) -> DataFrame:
    return I.track(trackable_reports(spark, tables_dir), chunk_seconds=chunk_seconds)


def track_incidents(spark: SparkSession, tables_dir: str,
                    chunk_seconds: int = I.DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Each new and end report with the incident it opens, joins or closes."""
    return tracked(spark, tables_dir, chunk_seconds).select(
        "report_id", "event_ts", *ZONE_KEYS, "report_kind", "tracked_id", "is_orphan")


def open_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone keys whose last new/end report is new, with that report's incident id."""
    last = I.last_known_report(trackable_reports(spark, tables_dir))
    return last.where(F.col("report_kind") == "new").select(
        *ZONE_KEYS, "incident_id", F.col("event_ts").alias("last_event_ts"))


def incident_lifecycle(spark: SparkSession, tables_dir: str,
                       chunk_seconds: int = I.DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """One row per tracked incident: opening, closing, new reports, duration."""
    t = tracked(spark, tables_dir, chunk_seconds).where(~F.col("is_orphan"))
    g = t.groupBy(*ZONE_KEYS, "tracked_id", "opened_at").agg(
        F.max(F.when(F.col("report_kind") == "end", F.col("event_ts"))).alias("closed_at"),
        F.count_if(F.col("report_kind") == "new").alias("new_reports"))
    return g.select(*ZONE_KEYS, "tracked_id", "opened_at", "closed_at", "new_reports",
                    seconds_between(F.col("closed_at"), F.col("opened_at")).alias("duration_seconds"))


def orphan_end_reports(spark: SparkSession, tables_dir: str,
                       chunk_seconds: int = I.DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """End reports that close nothing, per UTC day, zone and type."""
    t = tracked(spark, tables_dir, chunk_seconds).where(F.col("is_orphan"))
    return t.groupBy(utc_day(F.col("event_ts")).alias("day"), *ZONE_KEYS).agg(
        F.count(F.lit(1)).alias("orphans"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"))


def incident_resolution_times(spark: SparkSession, tables_dir: str,
                              chunk_seconds: int = I.DEFAULT_CHUNK_SECONDS,
                              accuracy: int = 10_000) -> DataFrame:
    """How incidents end, per district and type: counts and time to close.

    From the tracked incidents: ``incidents`` (opened), ``closed`` (closed by
    an end report), ``mean_seconds`` and ``max_seconds`` of closed incidents,
    and ``p50_seconds``/``p90_seconds`` from a mergeable quantile sketch, so a
    busy district never gathers its durations in one place.
    """
    life = incident_lifecycle(spark, tables_dir, chunk_seconds)
    d = F.col("duration_seconds")
    q = F.percentile_approx(d, [0.5, 0.9], accuracy)
    g = life.groupBy("district", "type").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count(d).alias("closed"),
        F.avg(d).alias("mean_seconds"),
        F.max(d).alias("max_seconds"),
        q.alias("q"))
    return g.select("district", "type", "incidents", "closed", "mean_seconds", "max_seconds",
                    F.col("q")[0].alias("p50_seconds"), F.col("q")[1].alias("p90_seconds"))


def replaced_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents that a newer one replaced while they were open, so that no report ever closes them."""
    return I.replaced_incidents(trackable_reports(spark, tables_dir))


def cluster_summary(reports: DataFrame) -> DataFrame:
    """One row per cluster of new reports: time span, counts of reports, reporters and decision cells, mean position.

    ``reports`` needs ``reporter_id``, the zone keys, event time and position.
    """
    rows = checkpointed(with_clusters(reports))
    totals = rows.groupBy("cluster").agg(
        F.first("type").alias("type"), F.min("event_ts").alias("first_event_ts"), F.max("event_ts").alias("last_event_ts"),
        F.count("*").alias("reports"), F.avg("incident_lat").alias("lat_avg"), F.avg("incident_lon").alias("lon_avg"))
    # Distinct values first, so that a cluster of very many reports is counted by many tasks.
    cell = F.struct(floor_micros(F.col("event_ts"), WINDOW_MICROS).alias("window"), *ZONE_KEYS)
    reporters = rows.where("reporter_id is not null").select("cluster", "reporter_id").distinct().groupBy("cluster").agg(F.count("*").alias("reporters"))
    cells = rows.select("cluster", cell.alias("cell")).distinct().groupBy("cluster").agg(F.count("*").alias("cells"))
    return totals.join(reporters, "cluster", "left").join(cells, "cluster").select(
        "type", "first_event_ts", "last_event_ts", "reports", F.coalesce("reporters", F.lit(0)).alias("reporters"), "cells", "lat_avg", "lon_avg")


def incident_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New reports of one type within 200 m and 10 minutes of each other, as incidents across zones and windows."""
    r = reports(spark, tables_dir, keep=(), fields=[
        "report_kind", *ZONE_KEYS, "incident_lat", "incident_lon", "reporter", "reported_at"])
    lat, lon = F.col("incident_lat"), F.col("incident_lon")
    placed = lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))
    r = r.where((F.col("report_kind") == "new") & F.col("event_ts").isNotNull() & F.col("type").isNotNull() & placed)
    return cluster_summary(r.select(*ZONE_KEYS, "event_ts", "incident_lat", "incident_lon", F.col("reporter.id").alias("reporter_id")))
