"""Zone catalog: named latitude/longitude boxes loaded from raw CSV lines.

The catalog files are plain ``district,neighborhood,lat_min,lat_max,lon_min,
lon_max`` lines without quoting. A header may open each file; blank lines,
short lines and padded fields occur. Lines arrive as a DataFrame of
``(file_name, line_no, value)`` so many catalog files load in parallel.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.schemas import ZONE_SCHEMA

HEADER_PREFIX = "distrito,"
ZONE_FIELD_COUNT = 6


def trim_controls(c):
    """Trim leading and trailing spaces and control characters."""
    return F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def _fields(value):
    # Trailing empty fields are dropped before splitting.
    return F.split(F.regexp_replace(value, ",+$", ""), ",")


def zone_data_lines(lines: DataFrame) -> DataFrame:
    """Catalog lines that hold zone data.

    Drops blank lines, a first line that starts with ``distrito,`` in any case,
    and lines with fewer than six fields once trailing empty fields are gone.
    """
    trimmed = trim_controls(F.col("value"))
    is_blank = trimmed == ""
    is_header = (F.col("line_no") == 1) & F.lower(trimmed).startswith(HEADER_PREFIX)
    too_short = F.size(_fields(F.col("value"))) < ZONE_FIELD_COUNT
    return lines.where(~(is_blank | is_header | too_short)).select("file_name", "line_no", "value")


# A plain decimal number; casting alone would also take NaN, Infinity and 1d.
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def _bound(fields, i):
    text = trim_controls(fields[i])
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def load_zone_catalog(lines: DataFrame, require_rows: bool = True) -> DataFrame:
    """One zone row per data line; a zone listed twice gives two rows.

    A bound that is not a number fails the job. With ``require_rows`` an empty
    catalog raises at once (one small action; the catalog is tiny).
    """
    fields = _fields(F.col("value"))
    data = zone_data_lines(lines).select(fields.alias("f"))
    bounds = [_bound(F.col("f"), i) for i in range(2, 6)]
    bad = None
    for number in bounds:
        cond = number.isNull()
        bad = cond if bad is None else (bad | cond)
    message = F.concat(F.lit("zone catalog bound is not a number: "), F.concat_ws(",", F.col("f")))
    checked = data.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))
    zones = checked.select(
        trim_controls(F.col("f")[0]).alias("district"),
        trim_controls(F.col("f")[1]).alias("neighborhood"),
        *[number.alias(name) for number, name in
          zip(bounds, ["lat_min", "lat_max", "lon_min", "lon_max"])],
    )
    if require_rows and zones.isEmpty():
        raise ValueError("zone catalog is empty")
    return zones.select(*[F.col(f.name).cast(f.dataType) for f in ZONE_SCHEMA.fields])
