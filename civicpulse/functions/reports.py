"""Column expressions over report records: decoding, parsing, flags, labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicpulse import schemas
from civicpulse.settings import LOCAL_OFFSET_TEXT

# ISO-8601 date, optional time (T or space) with optional seconds and up to
# nine fraction digits, optional zone Z or +hh:mm / -hh:mm.
ISO_DATETIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?)?"
    r"(Z|[+-]\d{2}:\d{2})?\z"
)
_CANONICAL_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"


def decode_utf8(raw: Column) -> Column:
    """Binary record value as UTF-8 text; null stays null, empty gives ''."""
    return raw.cast("string")


def parse_report(json_text: Column, fields=None) -> Column:
    """Permissive parse against the fixed report schema.

    Broken JSON gives a struct of nulls, a null or blank text gives null, and
    a wrongly typed field nulls only that field. ``fields`` narrows the schema
    to what the caller reads.
    """
    return F.from_json(json_text, schemas.report_schema(fields))


def parse_event_time(reported_at: Column) -> Column:
    """ISO-8601 text to an instant; null for anything that is not a date-time.

    Missing time parts take their lowest value, fraction digits past the sixth
    are cut off, and a time without a zone is local time at UTC-04:00. Epoch
    numbers, free text and impossible dates give null, never an error.
    """
    def part(i):
        return F.regexp_extract(reported_at, ISO_DATETIME_PATTERN, i)

    def or_default(c, default):
        return F.when(c == "", F.lit(default)).otherwise(c)

    zone = part(6)
    canonical = F.concat(
        part(1), F.lit(" "),
        or_default(part(2), "00"), F.lit(":"),
        or_default(part(3), "00"), F.lit(":"),
        or_default(part(4), "00"), F.lit("."),
        F.rpad(F.substring(part(5), 1, 6), 6, "0"),
        F.when(zone == "", F.lit(LOCAL_OFFSET_TEXT))
         .when(zone == "Z", F.lit("+00:00"))
         .otherwise(zone),
    )
    return F.when(
        reported_at.rlike(ISO_DATETIME_PATTERN),
        F.try_to_timestamp(canonical, F.lit(_CANONICAL_FORMAT)),
    )


def is_kind(kind: Column, value: str) -> Column:
    """1 when ``kind`` equals ``value`` exactly (case and spaces matter), else 0."""
    return F.when(kind == F.lit(value), F.lit(1)).otherwise(F.lit(0))


def report_struct_is_empty(report: Column) -> Column:
    """True when the parse gave null or a struct whose 17 fields are all null."""
    all_null = None
    for name in schemas.REPORT_FIELD_NAMES:
        cond = report[name].isNull()
        all_null = cond if all_null is None else (all_null & cond)
    return report.isNull() | all_null


def lost_reason(value: Column, report: Column, event_ts: Column) -> Column:
    """Why the decision jobs lose a record, the first reason that applies; null if they don't.

    ``null_value`` (null or empty bytes), ``bad_json`` (no field parses) or
    ``bad_time`` (no usable event time).
    """
    return (F.when(value.isNull() | (F.length(value) == 0), F.lit("null_value"))
            .when(report_struct_is_empty(report), F.lit("bad_json"))
            .when(event_ts.isNull(), F.lit("bad_time")))


CITIZEN_ID_PATTERN = r"^cit-(\d+)\z"


def citizen_number(reporter_id: Column) -> Column:
    """Digits after ``cit-`` without leading zeros, as text; null if not that form."""
    digits = F.regexp_extract(reporter_id, CITIZEN_ID_PATTERN, 1)
    return F.when(
        reporter_id.rlike(CITIZEN_ID_PATTERN),
        F.regexp_replace(digits, r"^0+(?=\d)", ""),
    )


def padded_reporter_id(number_text: Column) -> Column:
    """``cit-`` and the number with at least four digits, never truncated."""
    return F.concat(
        F.lit("cit-"),
        F.when(F.length(number_text) >= 4, number_text).otherwise(F.lpad(number_text, 4, "0")),
    )


# Label texts the producer writes, per kind: title, description, status.
NEW_TITLE, NEW_DESCRIPTION, NEW_STATUS = "Reporte de %s", "Ciudadano %s reporta %s", "open"
END_TITLE, END_DESCRIPTION, END_STATUS = "Cierre de %s", "Ciudadano %s indica fin de %s", "ended"


def report_labels(kind: Column, incident_type: Column, number_text: Column):
    """Title, description and status of a report, from kind, type and citizen."""
    is_new = kind == F.lit("new")
    title = F.when(is_new, F.format_string(NEW_TITLE, incident_type)).otherwise(
        F.format_string(END_TITLE, incident_type))
    description = F.when(
        is_new, F.format_string(NEW_DESCRIPTION, number_text, incident_type)
    ).otherwise(F.format_string(END_DESCRIPTION, number_text, incident_type))
    status = F.when(is_new, F.lit(NEW_STATUS)).otherwise(F.lit(END_STATUS))
    return title, description, status


def encode_report(report_cols: dict) -> Column:
    """Wire JSON of a report: 17 keys in schema order, nulls written explicitly.

    ``lat`` and ``lon`` are copies of the incident position.
    """
    values = dict(report_cols)
    values["lat"] = values["incident_lat"]
    values["lon"] = values["incident_lon"]
    struct = F.struct(*[values[name].alias(name) for name in schemas.REPORT_FIELD_NAMES])
    return F.to_json(struct, {"ignoreNullFields": "false"})
