"""Decision CSV files in the decision stream's text format.

One header per file; timestamps as ``yyyy-MM-ddTHH:mm:ss.SSS-04:00``; doubles
in Java's shortest form; null as an empty field and the empty string as
``""``; fields holding a comma, quote or line break are quoted with backslash
escapes. ``decision_line`` renders a row exactly as the writer does, since
both use Spark's CSV generator with the same options.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.schemas import DECISION_COLUMNS
from civicpulse.settings import LOCAL_OFFSET_TEXT

CSV_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "timeZone": LOCAL_OFFSET_TEXT,
}

# The stream's own log files keep names exactly as they are (no trimming),
# and times to the microsecond, so reading the log back gives the same rows.
LOG_CSV_OPTIONS = dict(CSV_OPTIONS, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                       ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")


def decision_line(decisions: DataFrame) -> Column:
    """The CSV text written for each decision row."""
    return F.to_csv(F.struct(*[F.col(c) for c in DECISION_COLUMNS]), CSV_OPTIONS)


def write_decisions(decisions: DataFrame, out_dir: str, mode: str = "append",
                    single_file: bool = False, options: dict = None) -> None:
    """Writes decision rows as CSV files with a header each.

    ``append`` adds new files and leaves existing ones untouched. Files are
    written in parallel; ``single_file`` coalesces to one writer for small
    micro-batches.
    """
    df = decisions.select(*DECISION_COLUMNS)
    if single_file:
        df = df.coalesce(1)
    df.write.mode(mode).option("header", True).options(**(options or CSV_OPTIONS)).csv(out_dir)


def append_decisions(decisions: DataFrame, out_dir: str, single_file: bool = False) -> None:
    write_decisions(decisions, out_dir, "append", single_file)


def read_decisions(spark, path: str, options: dict = None, before: str = "") -> DataFrame:
    """Reads decision CSV files back into typed rows.

    ``options`` are those the files were written with; ``before`` declares columns
    ahead of the decision's own. Line breaks in quoted names are part of the name.

    An unquoted empty field is null and a quoted one (``""``) the empty
    string: the reader's null marker is set to a character the files never
    hold, so only truly empty fields map to null.
    """
    from civicpulse.schemas import DECISION_SCHEMA
    schema = before + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in DECISION_SCHEMA.fields)
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("escape", "\\").option("nullValue", "\u0000")
            .options(**(options or CSV_OPTIONS)).csv(path))
