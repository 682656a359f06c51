"""Mixing sources to target weights by Pareto order sampling.

Every source gets a share of the mix by its weight, up to a multiple of its own size. Its
documents then have an expected number of copies, a little lower for longer documents, so
that a few very long ones don't fill a small share. The whole part of that number is
certain; for the fraction, documents are ranked by the odds of a random number divided by
the odds of the fraction, and taken in that order until the source has its target of words.

Random numbers are hashes of the document's key, so a rerun takes the same documents.
Everything is DataFrame code. Running totals over a source are not taken in one task: they
are taken over buckets of the rank, which are summed first, and then within each bucket.

Null and empty texts have no words; they count for nothing and are taken 0 times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.plans.scratch import checkpointed

MOST_COPIES = 2
# Expected copies fall by this factor for each doubling of a document's length.
LENGTH_FACTOR = 0.97
BUCKET_ROWS = 50_000
# Above any logarithm of odds that a random number can have.
NO_CHANCE = 1_000.0
SALTS = 16


def word_count(text: Column) -> Column:
    """The number of stretches without ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def filled(rows: DataFrame, group: Sequence[str], total: str, share: str, limit: str, name: str) -> DataFrame:
    """Deal out ``total`` among the rows of each group in proportion to ``share``, none above its ``limit``.

    What a full row can't take goes to the others: a level is sought such that every row gets
    the lesser of its limit and level times share. Ordered by the level at which they fill up,
    the rows before the first that stays below its limit are full.
    """
    order = Window.partitionBy(*group).orderBy(F.expr(f"{limit} / {share}"), share)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    rows = rows.withColumn(
        "level", (F.col(total) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
        / (F.sum(share).over(whole) - F.coalesce(F.sum(share).over(before), F.lit(0.0))))
    rows = rows.withColumn("level", F.max(F.when(F.expr(f"level * {share} <= {limit}"), F.col("level"))).over(whole))
    return rows.withColumn(name, F.coalesce(F.least(F.expr(f"level * {share}"), limit), F.col(limit))).drop("level")


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float, key: str = "doc_id", text: str = "text",
                source: str = "source", most_copies: int = MOST_COPIES, seed: int = 1) -> DataFrame:
    """``<key>, size, source_size, target, copies, taken`` for each row of ``docs``.

    ``weights`` repeat over the sources in code-point order, null last; ``share`` is the mix's
    size as a multiple of all words.
    """
    sizes = checkpointed(docs.select(F.col(key).alias("id"), F.col(source).alias("source"),
                                     word_count(F.col(text)).alias("size")))
    length = F.when(F.col("size") > 0, F.floor(F.log2("size"))).cast("int")
    classes = (sizes.groupBy("source", length.alias("length"))
               .agg(F.sum("size").cast("double").alias("words"), F.count("*").alias("rows")))

    sources = classes.groupBy("source").agg(F.sum("words").alias("source_words"), F.sum("rows").alias("source_rows"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    sources = (sources.withColumn("weight", weight)
               .withColumn("limit", F.col("source_words") * most_copies)
               .withColumn("total", F.sum("source_words").over(Window.partitionBy()) * share))
    sources = filled(sources, [], "total", "weight", "limit", "target")

    classes = (classes.join(sources.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
               .withColumn("share", F.col("words") * F.pow(F.lit(LENGTH_FACTOR), F.coalesce("length", F.lit(0))))
               .withColumn("most", F.col("words") * most_copies))
    expected = filled(classes.where("words > 0"), ["named"], "target", "share", "most", "wanted")
    plan = (classes.select("source", "length", "source_words", "target", "source_rows")
            .join(expected.select(F.col("source").alias("s"), F.col("length").alias("l"), (F.col("wanted") / F.col("words")).alias("copies")),
                  F.col("source").eqNullSafe(F.col("s")) & F.col("length").eqNullSafe(F.col("l")), "left")
            .select(F.col("source").alias("s"), F.col("length").alias("l"), "source_words", "target", "source_rows",
                    F.coalesce("copies", F.lit(0.0)).alias("copies"))
            .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))

    rows = sizes.withColumns({"length": length, "salt": F.pmod(F.xxhash64("id", "size"), F.lit(SALTS)).cast("int")})
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("s")) & F.col("length").eqNullSafe(F.col("l"))
                     & (rows["salt"] == plan["salt"])).drop("s", "l", "salt", "length")

    random = (F.xxhash64(F.lit(seed), "id").bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / (1 << 52)
    certain = F.floor(F.col("copies") + 1e-9)
    chance = F.greatest(F.col("copies") - certain, F.lit(0.0))
    # The logarithm of the odds ratio: rows without a chance come last, spread like the others.
    odds = F.log(random / (1 - random))
    rank = F.when(chance > 0, odds - F.log(chance / (1 - chance))).otherwise(odds + NO_CHANCE)
    parts = F.greatest(F.lit(32.0), F.col("source_rows") / BUCKET_ROWS)
    rows = (rows.withColumns({"certain": certain, "rank": rank})
            .withColumn("bucket", F.floor(F.col("rank") * parts)))

    buckets = (rows.groupBy("source", "bucket")
               .agg(F.sum("size").alias("words"), F.sum(F.col("certain") * F.col("size")).alias("sure")))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(F.col("source").alias("s"), F.col("bucket").alias("b"),
                             F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"),
                             F.sum("sure").over(Window.partitionBy("source")).alias("sure"))
    rows = rows.join(buckets, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
    within = Window.partitionBy("source", "bucket").orderBy("rank", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    # A document is taken if that brings the source's words nearer to the target.
    chosen = (before + F.col("size") / 2 <= F.col("target") - F.col("sure")) & (F.col("rank") < NO_CHANCE / 2)
    copies = F.col("certain") + chosen.cast("int")
    return rows.select(F.col("id").alias(key), "size", F.col("source_words").cast("long").alias("source_size"), "target",
                       copies.cast("int").alias("copies"), (copies * F.col("size")).cast("long").alias("taken"))
