"""Decision CSV logs written by earlier runs of the decision stream.

Each stored line is parsed on its own: fields split on commas outside double
quotes, a backslash escapes the next character inside quotes, an empty
unquoted field is null and a quoted empty field is the empty string. Values
that do not convert give null for that field only.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.schemas import DECISION_CSV_HEADER, DECISION_SCHEMA

# No line holds the null marker, so an empty field is null only where it isn't quoted.
_LINE_OPTIONS = {"escape": "\\", "nullValue": "\u0000", "emptyValue": "", "mode": "PERMISSIVE",
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_LINE_SCHEMA = ", ".join(f"{field.name} string" for field in DECISION_SCHEMA.fields)
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def _convert(text, data_type):
    name = data_type.simpleString()
    if name == "timestamp":
        return F.try_to_timestamp(text, F.lit(CSV_TIMESTAMP_FORMAT))
    if name == "string":
        return text
    return text.try_cast(name)


def parse_decision_lines(lines: DataFrame) -> DataFrame:
    """Typed decision rows from raw log lines; header and empty lines give none.

    Input columns: ``file_path``, ``file_modified``, ``line_no``, ``value``.
    Output adds ``run``, the folder of the file, and the 12 decision fields.
    """
    data = lines.where(
        (F.col("value") != "") & (F.lower(F.col("value")) != DECISION_CSV_HEADER.lower())
    )
    split = data.select(
        "file_path",
        F.regexp_extract("file_path", r"^(.*)/", 1).alias("run"),
        "file_modified", "line_no",
        F.from_csv(F.col("value"), _LINE_SCHEMA, _LINE_OPTIONS).alias("raw"),
    )
    cols = []
    for field in DECISION_SCHEMA.fields:
        cols.append(_convert(F.col("raw")[field.name], field.dataType).alias(field.name))
    return split.select("file_path", "run", "file_modified", "line_no", *cols)
