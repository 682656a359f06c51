"""Quality rules for documents: size and repetition, and perplexity within the band of the language.

A document fails the basic rules with fewer than 20 words, or when over 30 % of its words
lie in 8-word sequences that the text repeats. Of the others, those whose perplexity under
the corpus's own n-gram model is outside the band of their language are rejected too: far
below lies generated or repetitive text, far above lists, tables and noise.
Null and empty texts have no words and fail.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.llm import perplexity
from civicpulse.llm.batches import bound_text_batches
from civicpulse.llm.byte_text import WHITESPACE, TextBlock, classes, combined, mixed, sums_between, text_blocks
from civicpulse.plans.scratch import checkpointed

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
BAND_SPREAD = 10.0

_SYMBOLS = classes(symbol=b"#*$%&|<>")
_LINES = classes(line=bytes(set(range(256)) - {10}))
# The first byte of each character that is not white space.
_CHARACTERS = classes(first=bytes(c for c in range(256) if c not in WHITESPACE and not 128 <= c < 192))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(block: TextBlock) -> dict[str, np.ndarray]:
    """The COUNTS of each text of a block."""
    words, lines = block.words(), block.runs(_LINES)
    owners, lines_of = words.owners(), lines.owners()
    spoken = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_keys = lines.hashes() ^ mixed(lines_of.astype(np.uint64) + np.uint64(1))
    distinct = lines_of[spoken][np.unique(line_keys[spoken], return_index=True)[1]]

    windows = combined(words.hashes(), WINDOW_WORDS)
    at = np.flatnonzero(owners[: len(windows)] == owners[len(owners) - len(windows):])
    keys = windows[at] ^ mixed(owners[at].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    repeated = at[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(at) else at
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, repeated, 1)
    np.subtract.at(cover, repeated + WINDOW_WORDS, 1)

    return {
        "n_words": words.counts(),
        "word_chars": sums_between(_CHARACTERS[block.data], block.bounds),
        "n_symbols": sums_between(_SYMBOLS[block.data], block.bounds),
        "n_dup_lines": np.bincount(lines_of[spoken], minlength=len(block)) - np.bincount(distinct, minlength=len(block)),
        "n_repeat_words": sums_between(np.cumsum(cover[:-1]) > 0, words.first),
    }


def apply_rules(docs: DataFrame, text: str = "text", language: str = "lang", spread: float = BAND_SPREAD,
                most_sent: int = perplexity.BROADCAST_SEQUENCES) -> DataFrame:
    """``doc, found``: each row of ``docs`` as a struct, and its counts, ``log_perplexity``, ``base_failed`` and ``kept``.

    The n-gram model and the bands come from all of ``docs``, in a few passes over its texts. A
    model of up to ``most_sent`` sequences is sent to all tasks; a larger one is joined.
    """
    spark = docs.sparkSession
    bound_text_batches(spark)
    rows = docs.select(F.struct("*").alias("doc"), F.col(text).alias("text"), F.col(language).alias("language"))
    table = perplexity.train_model(rows)

    kinds = ", ".join(f"{name} long" for name in COUNTS)

    def measured(texts: pa.Array, more: dict[str, Callable[[TextBlock], np.ndarray]]) -> Iterator[pa.Array]:
        """The COUNTS of each text and what else is to be measured, as one array, or none for no texts."""
        parts = []
        for block in text_blocks(texts):
            found = text_counts(block) | {name: measure(block) for name, measure in more.items()}
            parts.append(pa.StructArray.from_arrays([pa.array(found[name]) for name in (*COUNTS, *more)], [*COUNTS, *more]))
        if parts:
            yield pa.concat_arrays(parts)

    if table.count() <= most_sent:
        sorted_rows = table.toArrow().sort_by("key")
        model = spark.sparkContext.broadcast(perplexity.SequenceLogs(sorted_rows["key"].to_numpy(), sorted_rows["log"].to_numpy()))

        @F.arrow_udf("double")
        def log_perplexity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            direct = model.value.direct()
            for texts in batches:
                yield pa.array(np.concatenate([np.empty(0), *(model.value.log_perplexities(b, direct) for b in text_blocks(texts))]))

        # Counts and perplexity from one function: with two, every task would hold two Python workers.
        @F.arrow_udf(f"{kinds}, log_perplexity double")
        def measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            direct = model.value.direct()
            for texts in batches:
                yield from measured(texts, {"log_perplexity": lambda block: model.value.log_perplexities(block, direct)})

        value = log_perplexity("text")
        found = rows.withColumn("counts", measures("text")).withColumn("log_perplexity", F.col("counts.log_perplexity"))
    else:
        numbered = checkpointed(rows.withColumn("row", F.monotonically_increasing_id()))
        rows = numbered.join(perplexity.joined_perplexities(numbered, table), "row", "left")

        @F.arrow_udf(kinds)
        def measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield from measured(texts, {})

        value = F.col("log_perplexity")
        found = rows.withColumn("counts", measures("text"))

    scored = rows.select("language", F.xxhash64("text").alias("key"), value.alias("value"))
    bands = perplexity.perplexity_bands(scored, "language", "key", "value", spread=spread)
    failed = ((F.col("counts.n_words") < LEAST_WORDS)
              | (100 * F.col("counts.n_repeat_words") > MOST_REPEATED_PERCENT * F.col("counts.n_words")))
    usual = perplexity.within_band(F.col("language"), F.col("log_perplexity"), *bands)
    return found.select("doc", F.struct(*(f"counts.{name}" for name in COUNTS), "log_perplexity", failed.alias("base_failed"), (~failed & usual).alias("kept")).alias("found"))
