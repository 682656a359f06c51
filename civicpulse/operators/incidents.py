"""Incident registry: link new and end reports to the incidents they touch.

Per (district, neighborhood, type) at most one incident is open. In report
order, a ``new`` report opens an incident when none is open and joins it
otherwise; an ``end`` report closes the open incident, or is an orphan when
none is open. So a report's incident is the opener of the run of consecutive
``new`` reports it belongs to (or, for an ``end``, the run just before it).

Order within a key: event time, then report id (nulls first), then kind
(``end`` before ``new``). Chunks are cut on the leading order column, which
must be a timestamp.

The scan is a segmented prefix computation, split so no key lands in one
task: each key's reports are cut into time chunks; one window pass per chunk
finds local openers, a small per-chunk summary carries the last kind and the
last opener across chunks, and a join brings that back. Chunks are 60 seconds
of event time by default, so one task holds at most a minute of the busiest
key; the per-chunk summary carries only a few narrow columns. Optionally chunk
lengths are sized per key from its report count and time span (one extra pass
over the reports) so every chunk holds about ``rows_per_chunk`` reports.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.plans.scratch import checkpointed
from civicpulse.schemas import ZONE_KEYS

DEFAULT_CHUNK_SECONDS = 60
# Per-key chunk lengths are broadcast when there are at most this many keys.
BROADCAST_KEY_ROWS = 1_000_000


def _order_struct(order_cols):
    return F.struct(*[F.col(c) for c in order_cols])


def _chunk_lengths(reports: DataFrame, chunk_col: str, rows_per_chunk: int) -> DataFrame:
    """Per zone key, a chunk length in seconds giving about ``rows_per_chunk`` rows."""
    secs = F.unix_seconds(F.col(chunk_col))
    per_key = reports.groupBy(*ZONE_KEYS).agg(
        F.count(F.lit(1)).alias("_n"), (F.max(secs) - F.min(secs) + 1).alias("_span"))
    length = F.greatest(F.lit(1), F.floor(F.col("_span") * F.lit(rows_per_chunk) / F.col("_n")))
    return per_key.select(*[F.col(k).alias(f"_len_{k}") for k in ZONE_KEYS],
                          length.cast("long").alias("_chunk_len"))


def _with_chunks(reports: DataFrame, chunk_col: str, chunk_seconds, rows_per_chunk) -> DataFrame:
    secs = F.unix_seconds(F.col(chunk_col))
    if rows_per_chunk is None:
        return reports.withColumn("_chunk", F.floor(secs / F.lit(chunk_seconds)))
    lengths = _chunk_lengths(reports, chunk_col, rows_per_chunk)
    if lengths.count() <= BROADCAST_KEY_ROWS:
        lengths = F.broadcast(lengths)
    cond = None
    for k in ZONE_KEYS:
        c = F.col(k).eqNullSafe(F.col(f"_len_{k}"))
        cond = c if cond is None else (cond & c)
    joined = reports.join(lengths, cond, "inner")
    return joined.withColumn("_chunk", F.floor(secs / F.col("_chunk_len"))) \
                 .drop("_chunk_len", *[f"_len_{k}" for k in ZONE_KEYS])


def scan(reports: DataFrame, order_cols, opener_cols=("report_id", "event_ts"), open_before: DataFrame = None,
         materialize: bool = True) -> DataFrame:
    """Adds ``opener``, ``replaced`` and ``is_orphan`` to new/end reports that carry a ``_chunk``.

    ``opener`` holds the ``opener_cols`` of the report that opened the incident. Where a
    boolean column ``force_new`` is true, a new report opens an incident even if one is open;
    ``replaced`` is then the opener of that one. ``open_before`` (zone keys, ``opener``) lists
    the incidents that are open before the first report.

    Rows are shuffled once, by zone key and chunk. The chunk-scanned rows are checkpointed
    (``materialize``), so the per-chunk summary and the rows come from one read of the input.
    """
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    # One struct as the key: nulls in it compare equal, and the join below finds the rows where the window left them.
    zone = F.struct(*ZONE_KEYS)
    in_chunk = Window.partitionBy("_part").orderBy(*order)
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_new = F.col("report_kind") == "new"
    forced = F.coalesce(F.col("force_new"), F.lit(False)) if "force_new" in reports.columns else F.lit(False)
    opener = F.struct(*opener_cols)
    chunk = F.when(F.col("_chunk").isNotNull(), F.col("_chunk"))  # nullable, for what is open before all chunks
    local = (reports.withColumn("_part", F.struct(zone.alias("zone"), chunk.alias("chunk"))).drop("_chunk")
             .withColumn("_prev_local", F.lag("report_kind", 1).over(in_chunk))
             # Openers that do not depend on the previous chunk.
             .withColumn("_local_open", is_new & (forced | F.coalesce(F.col("_prev_local") != "new", F.lit(False))))
             .withColumn("_run_local", F.last(F.when(F.col("_local_open"), opener), ignorenulls=True).over(upto)))
    if materialize:
        local = checkpointed(local)

    order_key = _order_struct(order_cols)
    summary = local.groupBy("_part").agg(
        F.max_by("report_kind", order_key).alias("_last_kind"),
        F.min_by("report_kind", order_key).alias("_first_kind"),
        F.min_by(opener, order_key).alias("_first_value"),
        F.max_by(F.when(F.col("_local_open"), opener),
                 F.when(F.col("_local_open"), order_key)).alias("_last_local_opener"),
    )
    if open_before is not None:
        nothing = F.lit(None)
        part = summary.schema["_part"].dataType
        summary = summary.unionByName(open_before.select(
            F.struct(zone.alias("zone"), nothing.alias("chunk")).cast(part).alias("_part"), F.lit("new").alias("_last_kind"),
            nothing.cast("string").alias("_first_kind"), nothing.cast(summary.schema["_first_value"].dataType).alias("_first_value"),
            F.col("opener").alias("_last_local_opener")))
    across = Window.partitionBy("_part.zone").orderBy(F.col("_part.chunk").asc_nulls_first())
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    first_opens = (F.col("_first_kind") == "new") & F.coalesce(F.col("_prev_chunk_kind") != "new", F.lit(True))
    summary = (summary
               .withColumn("_prev_chunk_kind", F.lag("_last_kind", 1).over(across))
               .withColumn("_first_value", F.when(first_opens, F.col("_first_value")))
               .withColumn("_carried", F.last(F.coalesce("_last_local_opener", "_first_value"), ignorenulls=True).over(before))
               .select("_part", "_prev_chunk_kind", "_first_value", "_carried"))

    joined = local.join(summary, "_part")
    prev_kind = F.coalesce("_prev_local", "_prev_chunk_kind")
    follows_new = F.coalesce(prev_kind == "new", F.lit(False))
    found = (joined
             .withColumn("_follows_new", follows_new)
             .withColumn("opener", F.when(is_new | F.col("_follows_new"), F.coalesce("_run_local", "_first_value", "_carried")))
             .withColumn("is_orphan", ~is_new & ~F.col("_follows_new")))
    if "force_new" in reports.columns:
        earlier = F.when(F.col("_prev_local").isNull(), F.col("_carried")).otherwise(F.lag("opener", 1).over(in_chunk))
        found = found.withColumn("replaced", F.when(forced & is_new & F.col("_follows_new"), earlier))
    return found.drop(*[c for c in found.columns if c.startswith("_")])


def track(reports: DataFrame, order_cols=("event_ts", "report_id", "report_kind"),
          chunk_seconds: int = DEFAULT_CHUNK_SECONDS, chunk_col: str = "event_ts",
          rows_per_chunk: int = None, materialize: bool = True) -> DataFrame:
    """Adds ``tracked_id``, ``is_orphan`` and ``opened_at`` to new/end reports.

    Input: rows with ``report_kind`` in (new, end), the zone keys,
    ``report_id`` and every column of ``order_cols`` (ascending, nulls first).
    ``opened_at`` is the event time of the opening report, which together
    with ``tracked_id`` identifies the incident. ``rows_per_chunk`` sizes
    chunks per key instead of using ``chunk_seconds`` for all keys.
    """
    chunked = _with_chunks(reports, chunk_col, chunk_seconds, rows_per_chunk)
    found = scan(chunked, order_cols, materialize=materialize)
    return (found.withColumn("tracked_id", F.col("opener.report_id"))
            .withColumn("opened_at", F.col("opener.event_ts")).drop("opener"))


def replaced_incidents(reports: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Incidents that a new one replaced while they were open, when an unknown ``incident_id`` always opens one.

    A new report whose incident id no earlier report of its zone key carries opens an incident.
    If another was open, nothing closes that one any more. Reports are taken in order of event
    time, report id, kind and incident id; of repeated rows only the first brings a new id.
    Columns: zone keys, ``tracked_id``, ``opened_at``, ``new_reports``, ``replaced_by``, ``replaced_at``.
    """
    order_cols = ["event_ts", "report_id", "report_kind", "incident_id"]
    named = F.struct(*ZONE_KEYS, "incident_id")
    firsts = (reports.where("incident_id is not null").groupBy(named.alias("_named")).agg(F.min(_order_struct(order_cols)).alias("_place"))
              .select(F.struct("_named", "_place").alias("_row"), F.lit(True).alias("_first")))
    # The row's whole place is part of the key, so a busy incident does not gather in one task.
    rows = (reports.select(*ZONE_KEYS, *order_cols)
            .withColumn("_row", F.struct(named.alias("_named"), _order_struct(order_cols).alias("_place")))
            .join(firsts, "_row", "left")
            .withColumn("_copy", F.row_number().over(Window.partitionBy("_row").orderBy("_first"))))
    rows = (rows.withColumn("force_new", F.col("_first").isNotNull() & (F.col("_copy") == 1))
            .withColumnRenamed("_copy", "copy").drop("_row", "_first"))
    opener_cols = ["report_id", "event_ts", "incident_id"]
    found = scan(_with_chunks(rows, "event_ts", chunk_seconds, None), [*order_cols, "copy"], opener_cols)
    found = checkpointed(found.select(F.struct(*ZONE_KEYS).alias("zone"), "report_id", "report_kind", "event_ts", "opener", "replaced"))
    replaced = found.where("replaced is not null").select(
        F.struct("zone", F.col("replaced").alias("opener")).alias("incident"),
        F.col("report_id").alias("replaced_by"), F.col("event_ts").alias("replaced_at"))
    counts = (found.where("report_kind = 'new'").groupBy(F.struct("zone", "opener").alias("incident"))
              .agg(F.count("*").alias("new_reports")))
    return replaced.join(counts, "incident").select(
        *[F.col(f"incident.zone.{k}").alias(k) for k in ZONE_KEYS], F.col("incident.opener.report_id").alias("tracked_id"),
        F.col("incident.opener.event_ts").alias("opened_at"), "new_reports", "replaced_by", "replaced_at")


def last_known_report(reports: DataFrame, order_cols=("event_ts", "report_id", "report_kind"),
                      value_cols=("report_kind", "incident_id", "event_ts")) -> DataFrame:
    """Per zone key, the values of its last new/end report in report order.

    A single hash aggregate with map-side combine, so a hot key costs no more
    than a cold one.
    """
    order_key = _order_struct(order_cols)
    last = F.max_by(F.struct(*[F.col(c) for c in value_cols]), order_key).alias("_last")
    return reports.groupBy(*ZONE_KEYS).agg(last).select(
        *ZONE_KEYS, *[F.col("_last")[c].alias(c) for c in value_cols])


def open_registry(reports: DataFrame, order_cols=("event_ts", "report_id", "report_kind")) -> DataFrame:
    """Open incidents at the end of ``reports``: keys whose last report is new.

    Columns: zone keys, ``tracked_id`` (report id of the opener of the final
    run of new reports), ``incident_id`` and ``last_event_ts`` of the last
    report. Two aggregates: the last report and last end per key, then the
    first report after that end.
    """
    order_cols = list(order_cols)
    order_key = _order_struct(order_cols)
    per_key = reports.groupBy(*ZONE_KEYS).agg(
        F.max_by(F.struct("report_kind", "incident_id", "event_ts"), order_key).alias("_last"),
        F.max_by(order_key, F.when(F.col("report_kind") == "end", order_key)).alias("_last_end"),
    ).where(F.col("_last.report_kind") == "new") \
     .select(*[F.col(k).alias(f"_k_{k}") for k in ZONE_KEYS], "_last", "_last_end")
    cond = None
    for k in ZONE_KEYS:
        c = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        cond = c if cond is None else (cond & c)
    after_end = reports.withColumn("_order", order_key).join(per_key, cond, "inner") \
        .where(F.col("_last_end").isNull() | (F.col("_order") > F.col("_last_end")))
    first_after = after_end.groupBy(*ZONE_KEYS).agg(
        F.min_by("report_id", F.col("_order")).alias("tracked_id"),
        F.first("_last").alias("_last"),
    )
    return first_after.select(
        *ZONE_KEYS, "tracked_id",
        F.col("_last.incident_id").alias("incident_id"),
        F.col("_last.event_ts").alias("last_event_ts"))
