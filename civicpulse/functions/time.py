"""Time arithmetic that does not depend on the session time zone.

Every function works on epoch microseconds, so results are the same under any
``spark.sql.session.timeZone``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicpulse.settings import DAY_MICROS, HOUR_MICROS


def floor_micros(ts: Column, step_micros: int) -> Column:
    """``ts`` rounded down to a multiple of ``step_micros`` since the epoch."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step_micros)) * F.lit(step_micros))


def utc_hour(ts: Column) -> Column:
    return floor_micros(ts, HOUR_MICROS)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in fractional seconds."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def format_at_offset(ts: Column, offset_minutes: int, suffix: str, millis: bool) -> Column:
    """Render ``ts`` as ``yyyy-MM-ddTHH:mm:ss[.SSS]`` local time at a fixed offset.

    The fraction is truncated, not rounded. ``suffix`` follows the text, for
    example ``Z`` or ``-04:00``.
    """
    local = F.unix_micros(ts) + F.lit(offset_minutes * 60 * 1_000_000)
    days = F.floor(local / F.lit(DAY_MICROS))
    of_day = local - days * F.lit(DAY_MICROS)
    date_text = F.date_from_unix_date(days.cast("int")).cast("string")
    hh = F.floor(of_day / F.lit(HOUR_MICROS))
    mm = F.floor(of_day / F.lit(60_000_000)) % 60
    ss = F.floor(of_day / F.lit(1_000_000)) % 60
    if millis:
        ms = F.floor(of_day / F.lit(1_000)) % 1000
        return F.format_string("%sT%02d:%02d:%02d.%03d" + suffix.replace("%", "%%"), date_text, hh, mm, ss, ms)
    return F.format_string("%sT%02d:%02d:%02d" + suffix.replace("%", "%%"), date_text, hh, mm, ss)


def iso_utc_seconds(ts: Column) -> Column:
    """``2024-01-01T10:00:00Z``: whole seconds in UTC, whatever the session zone."""
    return format_at_offset(ts, 0, "Z", millis=False)
