"""Cells: reports grouped by 10-minute event-time window, zone and type.

All functions take and return DataFrames and work on batch and streaming
input alike. The cell aggregate is one hash aggregate whose measures all merge
(sums, min, max, avg), so Spark combines map-side before the single shuffle;
a cell spans only ten minutes, which bounds even the busiest key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.functions.decisions import decision_reason
from civicpulse.functions.reports import is_kind
from civicpulse.schemas import CELL_KEYS, DECISION_COLUMNS
from civicpulse.settings import WINDOW_DURATION


def flag_kinds(reports: DataFrame) -> DataFrame:
    """Adds ``is_new`` and ``is_end``: exact matches of ``new`` and ``end``."""
    return reports.withColumn("is_new", is_kind(F.col("report_kind"), "new")) \
                  .withColumn("is_end", is_kind(F.col("report_kind"), "end"))


def with_window(reports: DataFrame, ts: str = "event_ts") -> DataFrame:
    """Adds the epoch-aligned half-open 10-minute window of ``ts``.

    Rows without an event time have no window and are dropped.
    """
    return (reports.where(F.col(ts).isNotNull())
            .withColumn("window", F.window(F.col(ts), WINDOW_DURATION))
            .withColumn("window_start", F.col("window.start"))
            .withColumn("window_end", F.col("window.end"))
            .drop("window"))


CELL_MEASURES = [
    ("new_count", lambda: F.sum("is_new").cast("bigint")),
    ("end_count", lambda: F.sum("is_end").cast("bigint")),
    ("first_event_ts", lambda: F.min("event_ts")),
    ("last_event_ts", lambda: F.max("event_ts")),
    ("lat_avg", lambda: F.avg("incident_lat")),
    ("lon_avg", lambda: F.avg("incident_lon")),
]


def aggregate_cells(reports: DataFrame, extra_measures=()) -> DataFrame:
    """One row per (window, district, neighborhood, type) with its six measures.

    Names are compared exactly and null is a group of its own. Input needs
    ``event_ts``, ``report_kind``, the zone and type names and the incident
    position.
    """
    flagged = flag_kinds(reports)
    measures = [make().alias(name) for name, make in CELL_MEASURES] + list(extra_measures)
    windowed = flagged.where(F.col("event_ts").isNotNull()) \
                      .withColumn("window", F.window("event_ts", WINDOW_DURATION))
    cells = windowed.groupBy("window", "district", "neighborhood", "type").agg(*measures)
    extra_names = [c for c in cells.columns
                   if c not in {"window", "district", "neighborhood", "type"}
                   and c not in {name for name, _ in CELL_MEASURES}]
    return cells.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "district", "neighborhood", "type",
        *[name for name, _ in CELL_MEASURES],
        *extra_names,
    )


def classify_cells(cells: DataFrame) -> DataFrame:
    """Adds ``decision_reason``: the first matching rule, or null."""
    return cells.withColumn("decision_reason", decision_reason(F.col("new_count"), F.col("end_count")))


def decided_cells(classified: DataFrame) -> DataFrame:
    """Cells that matched a rule; mixed cells and cells of unknown kinds drop out."""
    return classified.where(F.col("decision_reason").isNotNull())


def project_decisions(decided: DataFrame) -> DataFrame:
    """The fixed 12-column decision layout."""
    return decided.select(*DECISION_COLUMNS)


def decisions_from_reports(reports: DataFrame) -> DataFrame:
    """Reports to decisions: aggregate, label, keep decided cells, project."""
    return project_decisions(decided_cells(classify_cells(aggregate_cells(reports))))


def cell_key_condition(left: DataFrame, right: DataFrame, keys=CELL_KEYS):
    """Null-safe equality on cell keys, since null names form their own cells."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else (cond & c)
    return cond
