"""Bounded training samples of labelled documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1 << 30


def remainder(key: str | Column, divisor: int) -> Column:
    """crc32 of the key's text modulo ``divisor``: a split that any later run repeats."""
    return F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string")) % divisor


def about(rows: DataFrame, key: str, most: int) -> DataFrame:
    """All of ``rows``, or a share of them with ``most`` rows on average, chosen by a hash of ``key``."""
    count = rows.count()
    if count <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(_BUCKETS)) < int(_BUCKETS * most / count))
