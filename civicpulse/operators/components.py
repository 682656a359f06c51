"""Connected components of a graph given as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.plans.scratch import checkpointed


def components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node reachable, for every node of ``links`` (``a long, b long``).

    In turn, every node links its larger neighbours, then its smaller ones, to the smallest
    node next to it. All paths shrink at once, so a long chain of links takes a number of
    rounds that grows with its logarithm. The links are written to the checkpoint folder
    after each round; only their count and checksum reach the driver.
    """
    links, state = checkpointed(_ordered(links)), None
    while True:
        links = checkpointed(_smaller_to_least(_larger_to_least(links)))
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionAll(links.select("b", "b").distinct()))


def _larger_to_least(links: DataFrame) -> DataFrame:
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return _ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))


def _smaller_to_least(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return _ordered(links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(least))


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node ``a`` to the smaller ``b``, without loops."""
    return (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .where(F.col("a") > F.col("b")).distinct())
