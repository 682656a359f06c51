"""Batch decision jobs: cells, labels and the flagship decision table.

``incident_decisions`` is the batch answer of the decision stream over all
stored reports: every 10-minute zone and type cell labelled unattended,
consensus_new or resolved_only. The other jobs expose its stages and audit
what the rules keep and drop.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.functions.decisions import business_status, decision_event_id
from civicpulse.functions.time import seconds_between, utc_day
from civicpulse.operators import cells as C
from civicpulse.plans.inputs import reports
from civicpulse.schemas import CELL_KEYS

KEY_COLS = CELL_KEYS


def agg_zone_type_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell with counts, time span and mean position."""
    return C.aggregate_cells(reports(spark, tables_dir))


def agg_kind_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg_zone_type_window(spark, tables_dir).select(*KEY_COLS, "new_count", "end_count")


def agg_event_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg_zone_type_window(spark, tables_dir).select(*KEY_COLS, "first_event_ts", "last_event_ts")


def agg_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg_zone_type_window(spark, tables_dir).select(*KEY_COLS, "lat_avg", "lon_avg")


def window_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each timed report with its 10-minute window."""
    timed = reports(spark, tables_dir, fields=["report_id", "reported_at"], keep=())
    return C.with_window(timed).select("report_id", "event_ts", "window_start", "window_end")


def classify_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.classify_cells(agg_kind_counts(spark, tables_dir))


def filter_decided(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.decided_cells(classify_decision(spark, tables_dir))


def project_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    classified = C.classify_cells(agg_zone_type_window(spark, tables_dir))
    return C.project_decisions(C.decided_cells(classified))


def incident_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship: decisions of all stored reports, repeats counted again."""
    return C.decisions_from_reports(reports(spark, tables_dir))


def mixed_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells the rules drop, with why: mixed kinds or no known kind."""
    undecided = classify_decision(spark, tables_dir).where(F.col("decision_reason").isNull())
    reason = F.when((F.col("new_count") >= 1) & (F.col("end_count") >= 1), F.lit("mixed")) \
              .otherwise(F.lit("no_known_kind"))
    return undecided.select(*KEY_COLS, "new_count", "end_count", reason.alias("drop_reason"))


def decision_reason_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decisions per UTC day of the window, district and reason."""
    d = incident_decisions(spark, tables_dir)
    return (d.groupBy(utc_day(F.col("window_start")).alias("day"), "district", "decision_reason")
             .agg(F.count(F.lit(1)).alias("decisions"),
                  F.sum(F.col("new_count") + F.col("end_count")).cast("bigint").alias("reports"),
                  F.count("lat_avg").alias("cells_with_coordinates")))


def hot_cells_topk(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest cells of each UTC day by number of reports.

    ``row_number() <= k`` lets Spark apply a per-partition group limit before
    the shuffle by day, so each day's ranking never gathers all its cells.
    """
    cells = C.aggregate_cells(reports(spark, tables_dir),
                              extra_measures=[F.count(F.lit(1)).alias("reports")])
    day = utc_day(F.col("window_start"))
    order = Window.partitionBy("day").orderBy(
        F.col("reports").desc(), *[F.col(c).asc_nulls_first() for c in KEY_COLS])
    ranked = cells.withColumn("day", day).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "day", "rank", *KEY_COLS, "reports", "new_count", "end_count")


def _is(kind: str):
    return F.col("report_kind") == kind


def _consensus_cells(rows, **measures):
    """One row per consensus_new cell with its new_count and ``measures``, in one map-side combined aggregate."""
    cells = rows.groupBy(*KEY_COLS).agg(
        F.count_if(_is("new")).alias("new_count"), F.count_if(_is("end")).alias("end_count"),
        *[measure.alias(name) for name, measure in measures.items()])
    return cells.where((F.col("end_count") == 0) & (F.col("new_count") >= 2)).drop("end_count")


def _cell_rows(spark, tables_dir, *fields):
    """Reports with their cell, reading only the fields named besides the cell's own."""
    base = ["report_kind", "district", "neighborhood", "type", "reported_at"]
    return C.with_window(reports(spark, tables_dir, fields=[*base, *fields], keep=()))


def consensus_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from the first to the second new report of each consensus cell.

    Reports are counted per cell and event time first, so the window that finds a
    cell's first time runs over distinct times, not over all reports.
    """
    times = _cell_rows(spark, tables_dir).groupBy(*KEY_COLS, "event_ts").agg(
        F.count_if(_is("new")).alias("news"), F.count_if(_is("end")).alias("ends"))
    first = F.min(F.when(F.col("news") > 0, F.col("event_ts"))).over(Window.partitionBy(*KEY_COLS))
    is_second = (F.col("news") >= 2) | ((F.col("news") == 1) & (F.col("event_ts") > F.col("first_new_ts")))
    cells = times.withColumn("first_new_ts", first).groupBy(*KEY_COLS).agg(
        F.min("first_new_ts").alias("first_new_ts"),
        F.min(F.when(is_second, F.col("event_ts"))).alias("second_new_ts"),
        F.sum("news").alias("news"), F.sum("ends").alias("ends"))
    out = cells.where((F.col("ends") == 0) & (F.col("news") >= 2)).drop("news", "ends")
    return out.withColumn("seconds_to_consensus",
                          seconds_between(F.col("second_new_ts"), F.col("first_new_ts")))


def self_consensus_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consensus decisions whose new reports all come from one citizen."""
    citizen = F.when(_is("new"), F.col("reporter.id"))
    cells = _consensus_cells(
        _cell_rows(spark, tables_dir, "reporter", "report_id"),
        reporter_id=F.min(citizen), other=F.max(citizen), named=F.count(citizen),
        distinct_reports=F.countDistinct(F.when(_is("new"), F.col("report_id"))))
    single = cells.where((F.col("named") == F.col("new_count")) & (F.col("reporter_id") == F.col("other")))
    return single.select(*KEY_COLS, "reporter_id", "new_count", "distinct_reports")


def duplicate_inflated_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consensus decisions that rest on repeated deliveries of the same report.

    A cell reaches consensus with two new records, but those can be one report
    delivered twice (producer retries, replayed dumps). Listed: consensus cells
    whose new rows all carry the same report id, at least twice, with
    ``new_count`` and ``distinct_reports``.
    """
    report = F.when(_is("new"), F.col("report_id"))
    cells = _consensus_cells(_cell_rows(spark, tables_dir, "report_id"),
                             low=F.min(report), high=F.max(report), named=F.count(report))
    repeated = cells.where((F.col("low") == F.col("high")) & (F.col("named") == F.col("new_count")))
    return repeated.select(*KEY_COLS, "new_count", F.lit(1).cast("bigint").alias("distinct_reports"))


def event_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids that two or more distinct decisions would share."""
    d = incident_decisions(spark, tables_dir)
    ids = d.select(decision_event_id(F.col("district"), F.col("neighborhood"), F.col("type"),
                                     F.col("window_start")).alias("event_id"),
                   "decision_reason")
    grouped = ids.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("cells"),
        F.array_join(F.array_sort(F.collect_set("decision_reason")), ",").alias("reasons"))
    return grouped.where(F.col("cells") >= 2)


DEEPEST_ZOOM = 18
# Latitude at which the square world map ends.
MAP_EDGE = 85.0511


def incident_map_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decisions per web map tile and type at every zoom level, so that a map need not load each one.

    Decisions are counted once, in the tiles of the deepest level; all others add up these counts.
    """
    d = incident_decisions(spark, tables_dir)
    d = d.where(F.col("lat_avg").between(-MAP_EDGE, MAP_EDGE) & (F.col("lon_avg") >= -180) & (F.col("lon_avg") < 180))
    tiles, lat = 1 << DEEPEST_ZOOM, F.radians("lat_avg")
    x = F.floor(tiles * (F.col("lon_avg") + 180) / 360)
    y = F.floor(tiles * (1 - F.ln(F.tan(lat) + 1 / F.cos(lat)) / F.pi()) / 2)
    closed = business_status(F.col("decision_reason"), F.col("new_count"), F.col("end_count")) == "closed"
    deepest = d.groupBy(x.cast("int").alias("x"), y.cast("int").alias("y"), "type").agg(
        F.count_if(~closed).alias("active"), F.count_if(closed).alias("closed"),
        F.sum(F.col("new_count") + F.col("end_count")).alias("reports"))
    every = deepest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(DEEPEST_ZOOM))))
    above = [F.expr(f"shiftright({c}, {DEEPEST_ZOOM} - zoom)").alias(c) for c in ("x", "y")]
    return every.groupBy("zoom", *above, "type").agg(*[F.sum(c).alias(c) for c in ("active", "closed", "reports")])
