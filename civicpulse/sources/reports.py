"""Report records: the broker's record layout, decoded and parsed.

``parse_messages`` is the one place where record bytes become report columns.
It works on batch and streaming DataFrames alike and parses only the report
fields the caller asks for, so a query reading seven fields does not pay for
seventeen.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse import schemas
from civicpulse.functions.reports import decode_utf8, parse_event_time, parse_report


def parse_messages(messages: DataFrame, fields=None, keep=("topic", "partition", "offset"),
                   with_event_time=True) -> DataFrame:
    """Broker records to one row per record with the requested report fields.

    Output columns: ``keep`` (record columns passed through), ``kafka_ts``,
    ``report`` (the parsed struct, null for a null or blank value), one column
    per requested field, and ``event_ts`` when ``reported_at`` is parsed.
    """
    fields = list(schemas.REPORT_FIELD_NAMES if fields is None else fields)
    if with_event_time and "reported_at" not in fields:
        fields.append("reported_at")
    report = parse_report(decode_utf8(F.col("value")), fields)
    parsed = messages.select(
        *[F.col(c) for c in keep],
        F.col("timestamp").alias("kafka_ts"),
        _once(report).alias("report"),
    )
    out = parsed.select("*", *[F.col("report")[f].alias(f) for f in fields])
    if with_event_time:
        out = out.select("*", _once(parse_event_time(F.col("reported_at"))).alias("event_ts"))
    return out


def _once(expr):
    """Evaluates ``expr`` once per row, as the output of a one-element explode.

    The optimizer inlines a projected expression into every later use and
    pushes filters below the projection, which would rerun the JSON parse
    for each field and filter. Filters cannot move below a generator's
    output, so the parse runs exactly once.
    """
    return F.explode(F.array(expr))


def decode_envelope(messages: DataFrame) -> DataFrame:
    """Record value as text beside its broker time, with its position."""
    return messages.select(
        "topic", "partition", "offset",
        decode_utf8(F.col("value")).alias("json"),
        F.col("timestamp").alias("kafka_ts"),
    )
