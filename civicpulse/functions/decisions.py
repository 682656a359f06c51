"""Decision rules and the pieces of the API payload, as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicpulse.functions.time import iso_utc_seconds
from civicpulse.settings import CONSENSUS_MIN_NEW, PAYLOAD_SOURCE

# Decision rules, tested in order; the first match names the cell.
# Each entry: (reason, predicate over new_count and end_count).
DECISION_RULES = [
    ("resolved_only", lambda new, end: (end >= 1) & (new == 0)),
    ("consensus_new", lambda new, end: (end == 0) & (new >= CONSENSUS_MIN_NEW)),
    ("unattended", lambda new, end: (end == 0) & (new == 1)),
]
DECISION_REASONS = [reason for reason, _ in DECISION_RULES]


def decision_reason(new_count: Column, end_count: Column) -> Column:
    """First matching rule, or null for mixed cells and cells of unknown kinds."""
    expr = None
    for reason, predicate in DECISION_RULES:
        cond = predicate(new_count, end_count)
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def business_status(reason: Column, new_count: Column, end_count: Column) -> Column:
    """``closed`` for resolved cells or cells with only end reports, else ``active``."""
    closed = (reason == F.lit("resolved_only")) | ((new_count == 0) & (end_count > 0))
    return F.when(closed, F.lit("closed")).otherwise(F.lit("active"))


def text_or_empty(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def coordinate_or_zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def decision_event_id(district: Column, neighborhood: Column, incident_type: Column,
                      window_start: Column) -> Column:
    """``district_neighborhood_type_<window start in epoch ms>``, nulls as ''.

    Always four parts. Distinct cells can share an id when names are null or
    empty or hold underscores.
    """
    return F.concat_ws(
        "_",
        text_or_empty(district), text_or_empty(neighborhood), text_or_empty(incident_type),
        F.unix_millis(window_start).cast("string"),
    )


def decision_description(status: Column, reason: Column, new_count: Column, end_count: Column,
                         district: Column, neighborhood: Column) -> Column:
    """``status=..; rule=..; new=..; end=..; district=..; neighborhood=..``."""
    return F.format_string(
        "status=%s; rule=%s; new=%d; end=%d; district=%s; neighborhood=%s",
        status, text_or_empty(reason), new_count, end_count,
        text_or_empty(district), text_or_empty(neighborhood),
    )


def payload_struct(row: dict, city: str, closed_at: Column = None) -> Column:
    """The 12-key API body, in its fixed key order, from decision columns.

    ``closed_at`` closes the decision, whatever its rule says, and ends it at that time.
    """
    status = business_status(row["decision_reason"], row["new_count"], row["end_count"])
    if closed_at is not None:
        status = F.lit("closed")
    return F.struct(
        F.lit(PAYLOAD_SOURCE).alias("source"),
        text_or_empty(row["type"]).alias("category"),
        status.alias("status"),
        F.lit(city).alias("city"),
        text_or_empty(row["neighborhood"]).alias("street"),
        F.lit("").alias("street_number"),
        coordinate_or_zero(row["lat_avg"]).alias("lat"),
        coordinate_or_zero(row["lon_avg"]).alias("lon"),
        iso_utc_seconds(row["window_start"]).alias("start_ts_utc"),
        iso_utc_seconds(row["window_end"] if closed_at is None else closed_at).alias("end_ts_utc"),
        decision_description(status, row["decision_reason"], row["new_count"], row["end_count"],
                             row["district"], row["neighborhood"]).alias("description"),
        decision_event_id(row["district"], row["neighborhood"], row["type"],
                          row["window_start"]).alias("event_id"),
    )


def payload_body(row: dict, city: str, closed_at: Column = None) -> Column:
    """JSON text of the API body; strings are escaped by ``to_json``."""
    return F.to_json(payload_struct(row, city, closed_at))
