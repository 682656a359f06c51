"""Zone catalog jobs: loading, validation, and checks of report positions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.operators import zones as Z
from civicpulse.plans.decisions import incident_decisions
from civicpulse.plans.inputs import ZONE_TABLE, reports
from civicpulse.sources.tables import read_table
from civicpulse.sources.zones import load_zone_catalog, zone_data_lines


def zone_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ZONE_TABLE)


def filter_zone_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_data_lines(zone_lines(spark, tables_dir))


def zone_catalog_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_zone_catalog(zone_lines(spark, tables_dir))


POINT_COLUMNS = ["partition", "offset", "report_id", "district", "neighborhood", "incident_lat", "incident_lon"]


def _positioned_reports(spark, tables_dir, with_topic=False):
    r = reports(spark, tables_dir,
                fields=["report_id", "district", "neighborhood", "incident_lat", "incident_lon"],
                keep=("topic", "partition", "offset"), with_event_time=False)
    cols = (["topic"] if with_topic else []) + POINT_COLUMNS
    return r.where(F.col("incident_lat").isNotNull() & F.col("incident_lon").isNotNull()).select(*cols)


def reports_outside_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports whose position lies outside every box of the zone they name."""
    zones = zone_catalog_load(spark, tables_dir)
    return Z.points_outside_named_zone(_positioned_reports(spark, tables_dir), zones).select(*POINT_COLUMNS)


def locate_zone_by_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each positioned report with the catalog zone(s) whose box holds it."""
    zones = zone_catalog_load(spark, tables_dir)
    located = Z.locate_points(_positioned_reports(spark, tables_dir), zones)
    matches = F.coalesce((F.col("zone_district") == F.col("district"))
                         & (F.col("zone_neighborhood") == F.col("neighborhood")), F.lit(False))
    return located.select("partition", "offset", "report_id", "incident_lat", "incident_lon",
                          "zone_district", "zone_neighborhood", matches.alias("matches_named"))


def zone_catalog_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Z.overlapping_zone_pairs(zone_catalog_load(spark, tables_dir))


def unknown_zone_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District and neighborhood spellings of reports that match no catalog zone."""
    r = reports(spark, tables_dir, fields=["district", "neighborhood", "reported_at"], keep=()) \
        .where(F.col("report").isNotNull())
    pairs = r.groupBy("district", "neighborhood").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("event_ts").isNotNull()).alias("timed_reports"))
    catalog = zone_catalog_load(spark, tables_dir).select("district", "neighborhood").distinct()
    cond = pairs["district"].eqNullSafe(catalog["district"]) & \
        pairs["neighborhood"].eqNullSafe(catalog["neighborhood"])
    return pairs.join(Z.broadcast_if_small(catalog), cond, "left_anti")


def zone_decision_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decisions of each reason per catalog zone, zones without any included."""
    catalog = zone_catalog_load(spark, tables_dir).select("district", "neighborhood").distinct()
    d = incident_decisions(spark, tables_dir)
    counts = d.groupBy("district", "neighborhood").agg(
        *[F.count_if(F.col("decision_reason") == r).alias(r)
          for r in ("unattended", "consensus_new", "resolved_only")])
    joined = catalog.join(counts, ["district", "neighborhood"], "left")
    return joined.select("district", "neighborhood",
                         *[F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias(r)
                           for r in ("unattended", "consensus_new", "resolved_only")])


def zone_assignment_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records naming no catalog zone whose position lies only in boxes of one
    catalog zone, with the names that zone suggests.

    Such reports usually carry a misspelled zone name; the suggestion lets them
    be corrected and counted in the right cells. One row per stored record
    position (copies of a record share it); positions inside no box, or inside
    boxes of different zones, give no suggestion.
    """
    zones = zone_catalog_load(spark, tables_dir).distinct()
    catalog_pairs = Z.broadcast_if_small(zones.select(
        F.col("district").alias("_cd"), F.col("neighborhood").alias("_cn")).distinct())
    points = _positioned_reports(spark, tables_dir, with_topic=True)
    unknown = points.join(catalog_pairs, (F.col("district") == F.col("_cd"))
                          & (F.col("neighborhood") == F.col("_cn")), "left_anti")
    located = Z.locate_points(unknown, zones).where(F.col("zone_district").isNotNull())
    keys = ["topic", "partition", "offset", "report_id", "district", "neighborhood"]
    named = located.groupBy(*keys).agg(
        F.countDistinct(F.struct("zone_district", "zone_neighborhood")).alias("zones"),
        F.min("zone_district").alias("suggested_district"),
        F.min("zone_neighborhood").alias("suggested_neighborhood"))
    return named.where(F.col("zones") == 1).select(
        "topic", "partition", "offset", "report_id", "district", "neighborhood",
        "suggested_district", "suggested_neighborhood")
