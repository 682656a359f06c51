"""The decision stream's update log, recomputed in batch from stored records.

A live decision stream runs a micro-batch every 30 seconds. Replaying a topic
dump, micro-batch ``b`` holds the records whose broker time falls in the
``b``-th non-empty 30-second interval aligned to the epoch. The stream keeps
per-cell running aggregates, tracks the watermark (greatest event time seen
minus 15 minutes) and drops a record of batch ``b`` as late when its window
ends at or before ``M(b-2) - 15 min``, where ``M(b)`` is the greatest event
time over batches ``0..b``.

Everything here is a declarative plan: per-interval statistics (one row per
30-second interval, so bounded by the time span, not the data volume) carry
the batch ids and thresholds back to the records by an equi-join, and the
running cell values are window sums over per-(cell, batch) partial aggregates.
No step gathers records of a key or a batch into one task.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.functions.decisions import decision_reason
from civicpulse.functions.reports import is_kind
from civicpulse.plans.scratch import checkpointed
from civicpulse.schemas import CELL_KEYS, DECISION_COLUMNS, ZONE_KEYS
from civicpulse.settings import TRIGGER_MICROS, WATERMARK_MICROS, WINDOW_DURATION


def trigger_interval(kafka_ts) -> "F.Column":
    """Index of the 30-second trigger interval that holds a broker time."""
    return F.floor(F.unix_micros(kafka_ts) / F.lit(TRIGGER_MICROS))


def number_intervals(records: DataFrame, first_id: int = 0) -> DataFrame:
    """``interval, batch_id``: the distinct intervals of ``records``, numbered in order from ``first_id``."""
    order = Window.orderBy("interval")  # one row per 30 seconds, however many records
    return records.select("interval").distinct().withColumn("batch_id", (F.row_number().over(order) - 1 + F.lit(first_id)).cast("bigint"))


# About a year of 30-second intervals, some 30 MB.
BROADCAST_INTERVALS = 1_000_000


def join_intervals(rows: DataFrame, intervals: DataFrame) -> DataFrame:
    """``rows`` with the columns of their interval.

    The interval table is counted first and broadcast up to BROADCAST_INTERVALS rows, so the
    rows of a busy interval stay where they are; a longer one is shuffled.
    """
    small = intervals.count() <= BROADCAST_INTERVALS
    return rows.join(F.broadcast(intervals) if small else intervals, "interval")


def batch_statistics(records: DataFrame, carried: "Carried" = None) -> DataFrame:
    """One row per micro-batch: id, rows, running max event time, watermark.

    Input: records with ``kafka_ts`` and ``event_ts``. Output columns:
    ``interval``, ``batch_id``, ``rows``, ``batch_max_event_ts``,
    ``max_event_ts`` (M(b)), ``watermark`` (M(b-1) - delay, in effect while
    ``b`` runs) and ``late_threshold`` (M(b-2) - delay).

    ``carried`` continues a log already under way: batch ids start after its
    last one, the running maximum starts from its M values, and records of
    intervals it already covered count toward the next new batch.
    """
    interval = trigger_interval(F.col("kafka_ts"))
    if carried is not None:
        interval = F.greatest(interval, F.lit(carried.last_interval + 1))
    per_interval = records.groupBy(interval.alias("interval")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("event_ts").alias("batch_max_event_ts"),
    ).withColumn("seed", F.lit(False))
    first_id = 0
    if carried is not None:
        spark = records.sparkSession
        seeds = spark.createDataFrame(
            [(carried.last_interval - 1, 0, carried.m_prev, True),
             (carried.last_interval, 0, carried.m_last, True)],
            "interval long, rows long, batch_max_event_ts timestamp, seed boolean")
        per_interval = per_interval.unionByName(seeds)
        first_id = carried.next_batch_id - 2
    # The interval table is bounded by the covered time span (2,880 rows a
    # day), so a global ordering over it is cheap.
    order = Window.orderBy("interval")
    running = Window.orderBy("interval").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    delay = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(WATERMARK_MICROS / 1_000_000))
    stats = (per_interval
             .withColumn("batch_id", (F.row_number().over(order) - 1 + F.lit(first_id)).cast("bigint"))
             .withColumn("max_event_ts", F.max("batch_max_event_ts").over(running))
             .withColumn("prev_max_event_ts", F.lag("max_event_ts", 1).over(order)))
    stats = (stats
             .withColumn("watermark", F.col("prev_max_event_ts") - delay)
             .withColumn("late_threshold", F.lag("max_event_ts", 2).over(order) - delay))
    return stats.where(~F.col("seed")).drop("seed")


class Carried:
    """Where a log under way stands: next batch id, last interval, M(last), M(last-1)."""

    def __init__(self, next_batch_id: int, last_interval: int, m_last, m_prev):
        self.next_batch_id = next_batch_id
        self.last_interval = last_interval
        self.m_last = m_last
        self.m_prev = m_prev


def assign_batches(records: DataFrame, stats: DataFrame, carried: "Carried" = None) -> DataFrame:
    """Records with ``batch_id``, window bounds and ``is_late``.

    Records without an event time get null window bounds and ``is_late`` false.
    """
    interval = trigger_interval(F.col("kafka_ts"))
    if carried is not None:
        # As in batch_statistics: intervals a carried log already covered join the next batch.
        interval = F.greatest(interval, F.lit(carried.last_interval + 1))
    keyed = records.withColumn("interval", interval)
    joined = join_intervals(keyed, stats.select("interval", "batch_id", "late_threshold"))
    win = F.window(F.col("event_ts"), WINDOW_DURATION)
    with_window = joined.withColumn("window_start", win.start).withColumn("window_end", win.end)
    late = F.coalesce(F.col("window_end") <= F.col("late_threshold"), F.lit(False))
    return with_window.withColumn("is_late", late & F.col("event_ts").isNotNull())


CELL_PARTIALS = ["b_new", "b_end", "b_first", "b_last", "b_lat_sum", "b_lat_n", "b_lon_sum", "b_lon_n"]


def cell_partials(assigned: DataFrame) -> DataFrame:
    """Per (micro-batch, cell) mergeable partial aggregates of accepted records."""
    accepted = assigned.where(F.col("event_ts").isNotNull() & ~F.col("is_late"))
    return accepted.groupBy("batch_id", *CELL_KEYS).agg(
        F.first("window_end").alias("window_end"),
        F.sum(is_kind(F.col("report_kind"), "new")).cast("bigint").alias("b_new"),
        F.sum(is_kind(F.col("report_kind"), "end")).cast("bigint").alias("b_end"),
        F.min("event_ts").alias("b_first"),
        F.max("event_ts").alias("b_last"),
        F.sum("incident_lat").alias("b_lat_sum"),
        F.count("incident_lat").alias("b_lat_n"),
        F.sum("incident_lon").alias("b_lon_sum"),
        F.count("incident_lon").alias("b_lon_n"),
    )


def cell_changes(assigned: DataFrame, carried_cells: DataFrame = None) -> DataFrame:
    """Cumulative values of every (micro-batch, touched cell), and what became of the cell's decision.

    ``op`` is ``insert`` where the cell has its first decision, ``update`` where it had one before,
    ``delete`` where it lost it, and null where it has none. ``carried_cells`` holds cumulative
    partials of cells from earlier batches (as ``cell_state`` returns them); they seed the running sums.
    """
    partial = cell_partials(assigned).withColumn("carried", F.lit(False))
    if carried_cells is not None:
        partial = partial.unionByName(
            carried_cells.select("batch_id", *CELL_KEYS, "window_end", *CELL_PARTIALS)
                         .withColumn("carried", F.lit(True)))
    order = Window.partitionBy(*CELL_KEYS).orderBy("batch_id")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = partial.select(
        "batch_id", "carried", *CELL_KEYS, "window_end",
        F.sum("b_new").over(upto).alias("new_count"),
        F.sum("b_end").over(upto).alias("end_count"),
        F.min("b_first").over(upto).alias("first_event_ts"),
        F.max("b_last").over(upto).alias("last_event_ts"),
        (F.sum("b_lat_sum").over(upto) / F.sum("b_lat_n").over(upto)).alias("lat_avg"),
        (F.sum("b_lon_sum").over(upto) / F.sum("b_lon_n").over(upto)).alias("lon_avg"),
    )
    labelled = cum.withColumn("decision_reason", decision_reason(F.col("new_count"), F.col("end_count")))
    now, before = F.col("decision_reason").isNotNull(), F.lag("decision_reason").over(order).isNotNull()
    op = F.when(now & before, "update").when(now, "insert").when(before, "delete")
    return labelled.withColumn("op", op).where(~F.col("carried")).select("batch_id", "op", *DECISION_COLUMNS)


def update_log(assigned: DataFrame, carried_cells: DataFrame = None) -> DataFrame:
    """Cumulative decision rows per (micro-batch, touched cell).

    A cell touched by an accepted record in batch ``b`` emits its cumulative
    values after ``b`` when they match a rule; rows are never retracted.
    """
    changes = cell_changes(assigned, carried_cells)
    return changes.where(F.col("decision_reason").isNotNull()).select("batch_id", *DECISION_COLUMNS)


def cell_state(assigned: DataFrame, carried_cells: DataFrame = None, evict_before=None) -> DataFrame:
    """Cumulative partials per cell after all batches, for carrying forward.

    Cells whose window ends at or before ``evict_before`` can receive no
    further record (it would be late), so they are dropped.
    """
    partial = cell_partials(assigned)
    if carried_cells is not None:
        partial = partial.unionByName(carried_cells.select(partial.columns))
    merged = partial.groupBy(*CELL_KEYS).agg(
        F.max("batch_id").alias("batch_id"),
        F.first("window_end").alias("window_end"),
        F.sum("b_new").alias("b_new"), F.sum("b_end").alias("b_end"),
        F.min("b_first").alias("b_first"), F.max("b_last").alias("b_last"),
        F.sum("b_lat_sum").alias("b_lat_sum"), F.sum("b_lat_n").alias("b_lat_n"),
        F.sum("b_lon_sum").alias("b_lon_sum"), F.sum("b_lon_n").alias("b_lon_n"),
    )
    if evict_before is not None:
        merged = merged.where(F.col("window_end") > F.lit(evict_before))
    return merged


def compare_settings(records: DataFrame, windows=(5, 10), delays=(10, 15)) -> DataFrame:
    """What the stream loses and logs with each window length and watermark delay, both in minutes.

    Records are counted once, by interval and by panes that all window lengths are made of; the
    settings only share out these counts. Columns: ``window_minutes``, ``watermark_minutes``,
    ``late_reports``, ``decision_rows``, ``decisions`` and ``stale_decisions``.
    """
    minute = 60_000_000
    pane = F.floor(F.unix_micros("event_ts") / (math.gcd(*windows) * minute)) * math.gcd(*windows) * minute
    panes = (records.groupBy(trigger_interval(F.col("kafka_ts")).alias("interval"), pane.alias("pane"), *ZONE_KEYS)
             .agg(F.count(F.lit(1)).alias("rows"), F.max("event_ts").alias("last"),
                  F.sum(is_kind(F.col("report_kind"), "new")).alias("new"), F.sum(is_kind(F.col("report_kind"), "end")).alias("end")))
    panes = checkpointed(panes)
    order = Window.orderBy("interval")  # one row per 30 seconds, however many records
    seen = (panes.groupBy("interval").agg(F.max("last").alias("last"))
            .withColumn("seen", F.unix_micros(F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -2)))))
    timed = join_intervals(panes.where("pane is not null").drop("last"), checkpointed(seen.select("interval", "seen")))

    settings = F.array(*(F.struct(F.lit(w).alias("window_minutes"), F.lit(d).alias("watermark_minutes")) for w in windows for d in delays))
    rows = timed.withColumn("setting", F.explode(settings))
    length = F.col("setting.window_minutes") * minute
    start = F.floor(F.col("pane") / length) * length
    late = F.coalesce(start + length <= F.col("seen") - F.col("setting.watermark_minutes") * minute, F.lit(False))
    rows = (rows.withColumn("cell", F.struct("setting", start.alias("start"), *ZONE_KEYS)).withColumn("late", late)
            .groupBy("cell", "interval", "late").agg(*[F.sum(c).alias(c) for c in ("rows", "new", "end")]))

    upto = Window.partitionBy("cell").orderBy("interval").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = {k: F.sum(F.when(~F.col("late"), F.col(k)).otherwise(0)).over(upto) for k in ("new", "end")}
    logged = rows.withColumns({f"{k}_count": c for k, c in counts.items()})
    reason = decision_reason(F.col("new_count"), F.col("end_count"))
    logged = logged.withColumn("logged", F.when(~F.col("late") & reason.isNotNull(), F.struct("new_count", "end_count")))
    cells = logged.groupBy("cell").agg(
        F.sum(F.when(F.col("late"), F.col("rows")).otherwise(0)).alias("late_reports"), F.count("logged").alias("decision_rows"),
        F.max_by("logged", F.when(F.col("logged").isNotNull(), F.col("interval"))).alias("last"),
        F.struct(F.sum("new").alias("new_count"), F.sum("end").alias("end_count")).alias("batch"))
    # The rule follows from the counts, so equal counts mean the same decision.
    return cells.groupBy("cell.setting").agg(
        F.sum("late_reports").alias("late_reports"), F.sum("decision_rows").alias("decision_rows"),
        F.count("last").alias("decisions"), F.count_if(F.col("last") != F.col("batch")).alias("stale_decisions"),
    ).select("setting.*", "late_reports", "decision_rows", "decisions", "stale_decisions")
