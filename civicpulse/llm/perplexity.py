"""Perplexity of texts under a character n-gram model of the corpus itself.

Spark counts every sequence of three characters of the corpus, in any script: upper and lower
case are one, so are all digits and all white space. A sequence counts once for each other text
that has it. So a text is judged by what the rest of the corpus makes likely, and not by itself.
Copies count once for each task that reads some of them.

The modified Kneser-Ney model of these counts is a table with a row for every sequence, and
grows with the corpus. Up to BROADCAST_SEQUENCES rows it is sent to all tasks as two sorted
arrays; a larger one stays where it is, and the sequences of each text are joined with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.llm.byte_text import Runs, TextBlock, sums_between, text_blocks
from civicpulse.plans.scratch import checkpointed

ORDER = 3
CHARACTER_BITS = 21  # of any Unicode character, so that a sequence fits a signed 64-bit integer
BROADCAST_SEQUENCES = 8_000_000  # 96 MB

# Each side of a band is at least so wide, as a difference of log perplexities.
LEAST_WIDTH = 0.15
# Distinct texts up to which a language says nothing of its own, and beyond these, the number
# at which its own band counts half.
FEW_TEXTS = 20
HALF_TEXTS = 100

# Sequences of the most common characters are looked up directly, without a search.
_COMMON = 127
# Distinct sequences that a task gathers before it passes their counts on.
_HELD_SEQUENCES = 2_000_000


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """A lower-case character for each one of the basic plane; digits become 0, white space a space."""
    def fold(c: str) -> int:
        return ord("0") if c.isdigit() else ord(" ") if c.isspace() else ord(c.lower()) if len(c.lower()) == 1 else ord(c)

    return np.array([fold(chr(c)) for c in range(1 << 16)], np.uint32)


def characters(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The folded characters of a block, and the edges between its texts."""
    data = np.append(block.data, np.zeros(3, np.uint8))
    first = (block.data & 0xC0) != 0x80
    edges = np.concatenate([[0], np.cumsum(first)])[block.bounds]
    at = np.flatnonzero(first)
    found = block.data[at].astype(np.uint32)
    wide = np.flatnonzero(found >= 0xC0)
    if len(wide):
        lead, a, b, c = found[wide], *(data[at[wide] + k].astype(np.uint32) & 0x3F for k in (1, 2, 3))
        found[wide] = np.where(lead < 0xE0, (lead & 0x1F) << 6 | a, np.where(
            lead < 0xF0, (lead & 0x0F) << 12 | a << 6 | b, (lead & 0x07) << 18 | a << 12 | b << 6 | c))
    basic = found < 1 << 16
    return np.where(basic, _folded()[np.where(basic, found, 0)], found), edges


def _inside(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which sequences lie within one text, and the edges between the texts' sequences."""
    kept = np.ones(max(0, int(edges[-1]) - ORDER + 1), bool)
    for k in range(1, ORDER):
        crossing = edges[1:-1] - k
        kept[crossing[(crossing >= 0) & (crossing < len(kept))]] = False
    return kept, np.concatenate([[0], np.cumsum(np.maximum(np.diff(edges) - ORDER + 1, 0))])


def packed_sequences(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """All sequences of ORDER characters within the block's texts, and the edges between texts."""
    found, edges = characters(block)
    kept, ends = _inside(edges)
    keys = np.zeros(len(kept), np.int64)
    for k in range(ORDER):
        keys = keys << CHARACTER_BITS | found[k : k + len(keys)]
    return keys[kept], ends


def text_counts(docs: DataFrame) -> DataFrame:
    """``key, texts``: how many texts have each sequence; ``docs`` has one column, the text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seen = (np.empty(0, np.int64),) * 2, np.empty(0, np.uint64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                keys, edges = packed_sequences(block)
                texts = Runs(block, block.bounds[:-1], block.bounds[1:]).hashes()
                new = np.flatnonzero(~np.isin(texts, seen))
                new = new[np.unique(texts[new], return_index=True)[1]]
                seen = np.union1d(seen, texts[new])
                each = [np.unique(keys[edges[i] : edges[i + 1]]) for i in new.tolist()]
                held = _merged(held, np.unique(np.concatenate([np.empty(0, np.int64), *each]), return_counts=True))
                if len(held[0]) > _HELD_SEQUENCES:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], ["key", "texts"])
                    held = (np.empty(0, np.int64),) * 2
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], ["key", "texts"])

    return docs.mapInArrow(count, "key long, texts long").groupBy("key").agg(F.sum("texts").alias("texts"))


def _merged(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([one[0], other[0]]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([one[1], other[1]]), minlength=len(keys)).astype(np.int64)


def _smoothed(grams: DataFrame, lower: Column) -> Column:
    """The interpolated probability of each sequence's last character, with ``count`` and ``context`` given."""
    counts = grams.agg(*(F.count_if(F.col("count") == k) for k in (1, 2, 3, 4))).first()
    n1, n2 = counts[0], counts[1]
    share = n1 / (n1 + 2 * n2) if n1 else 0.5
    # Discounts of sequences seen once, twice, and more often.
    cuts = [k - (k + 1) * share * after / here if here and after else 0.5 * k for k, here, after in zip((1, 2, 3), counts, counts[1:])]
    cuts = np.clip(cuts, 0.05, [0.95, 1.9, 2.8]).tolist()
    count = F.col("count")
    cut = F.when(count == 0, 0.0).when(count == 1, cuts[0]).when(count == 2, cuts[1]).otherwise(cuts[2])
    context = Window.partitionBy("context")  # at most as large as the alphabet
    total = F.sum("count").over(context)
    return F.when(total > 0, (count - cut + F.sum(cut).over(context) * lower) / total).otherwise(lower)


def kneser_ney(counts: DataFrame) -> DataFrame:
    """``key, log``: the log probability of every sequence's last character after the others; ``counts`` has ``key, count``."""
    levels = {ORDER: counts}
    for n in range(ORDER - 1, 0, -1):  # below the top, count the distinct characters before a sequence
        shorter = F.col("key").bitwiseAND(F.lit((1 << CHARACTER_BITS * n) - 1))
        levels[n] = checkpointed(levels[n + 1].groupBy(shorter.alias("key")).agg(F.count_if(F.col("count") > 0).alias("count")))
    found = None
    for n in range(1, ORDER + 1):
        grams = levels[n].withColumn("context", F.shiftright("key", CHARACTER_BITS))
        if found is None:
            lower = F.lit(1 / max(1, grams.count()))
        else:
            shorter = F.col("key").bitwiseAND(F.lit((1 << CHARACTER_BITS * (n - 1)) - 1))
            grams = grams.withColumn("shorter", shorter).join(found.select(F.col("key").alias("shorter"), F.col("p").alias("lower")), "shorter")
            lower = F.col("lower")
        found = grams.select("key", _smoothed(levels[n], lower).alias("p"))
    return found.select("key", F.log("p").cast("float").alias("log"))


@dataclass
class SequenceLogs:
    """Log probabilities by packed sequence; ``keys`` are sorted."""

    keys: np.ndarray
    logs: np.ndarray

    def __post_init__(self):
        mask = (1 << CHARACTER_BITS) - 1
        last, counts = np.unique(self.keys & mask, return_counts=True)
        self.common = last[np.argsort(-counts, kind="stable")[:_COMMON]]

    def direct(self) -> tuple[np.ndarray, np.ndarray]:
        """Small numbers of common characters, and the logarithms of all their sequences."""
        number = np.full(1 << CHARACTER_BITS, _COMMON, np.uint8)
        number[self.common] = np.arange(len(self.common))
        parts = [number[self.keys >> CHARACTER_BITS * k & (1 << CHARACTER_BITS) - 1].astype(np.int64) for k in (2, 1, 0)]
        known = np.logical_and.reduce([p < _COMMON for p in parts])
        table = np.zeros((_COMMON + 1) ** ORDER, np.float32)
        table[((parts[0] << 7 | parts[1]) << 7 | parts[2])[known]] = self.logs[known]
        return number, table

    def log_perplexities(self, block: TextBlock, direct: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """The mean negative log probability per character of each text; NaN below ORDER characters."""
        found, edges = characters(block)
        kept, ends = _inside(edges)
        number, table = direct
        small = number[found].astype(np.uint32)
        count = len(kept)
        logs = table[(small[:count] << 7 | small[1 : count + 1]) << 7 | small[2 : count + 2]] if count else np.empty(0, np.float32)
        rare = small == _COMMON
        if rare.any() and count:
            at = np.flatnonzero(kept & (rare[:count] | rare[1 : count + 1] | rare[2 : count + 2]))
            keys = np.zeros(len(at), np.int64)
            for k in range(ORDER):
                keys = keys << CHARACTER_BITS | found[at + k]
            logs[at] = self.logs[np.searchsorted(self.keys, keys)]
        with np.errstate(invalid="ignore", divide="ignore"):
            return -sums_between(logs[kept], ends) / np.diff(ends)


def train_model(docs: DataFrame, text: str = "text") -> DataFrame:
    """``key, log`` for every sequence in the texts of ``docs``."""
    counts = text_counts(docs.select(text)).select("key", (F.col("texts") - 1).alias("count"))
    return checkpointed(kneser_ney(checkpointed(counts)))


def joined_perplexities(rows: DataFrame, model: DataFrame) -> DataFrame:
    """``row, log_perplexity`` of ``row, text`` by a join of the texts' sequences with the model."""
    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, done = batch.column(0).to_numpy(), 0
            for block in text_blocks(batch.column(1)):
                keys, edges = packed_sequences(block)
                for i in range(len(block)):
                    found, counts = np.unique(keys[edges[i] : edges[i + 1]], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), ids[done + i])), pa.array(found), pa.array(counts)], ["row", "key", "count"])
                done += len(block)

    found = rows.select("row", "text").mapInArrow(sequences, "row long, key long, count long").join(model, "key")
    return found.groupBy("row").agg((-F.sum(F.col("count") * F.col("log")) / F.sum("count")).alias("log_perplexity"))


def perplexity_bands(scored: DataFrame, language: str, key: str, value: str, *,
                     spread: float) -> tuple[dict[str, tuple[float, float]], tuple[float, float]]:
    """Lower and upper bounds of ``value`` for each language, and for the rest.

    A band reaches ``spread`` times the distance from the median to the quartile on either
    side, and LEAST_WIDTH at least. Texts with the same ``key`` count once in a language, so
    copies don't narrow its band. The band of the whole corpus is at least twice as wide; the
    fewer texts a language has, the closer its band is to that one, which holds for null too.
    """
    texts = scored.groupBy(F.col(language).alias("language"), key).agg(F.min(value).alias("value"))
    quartiles = F.percentile_approx("value", F.array(*map(F.lit, (0.25, 0.5, 0.75))), 10_000).alias("q")
    found = (texts.where(F.col("value").isNotNull() & ~F.isnan("value"))
             .rollup("language").agg(F.grouping("language").alias("total"), F.count("*").alias("n"), quartiles)
             .where((F.col("total") == 1) | (F.col("language").isNotNull() & (F.col("n") > FEW_TEXTS))).collect())

    def band(q, least: float) -> tuple[float, float]:
        low, middle, high = q or (0.0, 0.0, 0.0)
        return middle - max(least, spread * (middle - low)), middle + max(least, spread * (high - middle))

    rest = next((band(r["q"], 2 * LEAST_WIDTH) for r in found if r["total"]), band(None, 2 * LEAST_WIDTH))
    bands = {}
    for r in found:
        if not r["total"]:
            own = (r["n"] - FEW_TEXTS) / (r["n"] - FEW_TEXTS + HALF_TEXTS)
            bands[r["language"]] = tuple(own * x + (1 - own) * y for x, y in zip(band(r["q"], LEAST_WIDTH), rest))
    return bands, rest


def within_band(language: Column, value: Column, bands: dict[str, tuple[float, float]], rest: tuple[float, float]) -> Column:
    """Whether ``value`` lies within its language's band; values that are null or NaN do."""
    def bound(side: int) -> Column:
        if not bands:
            return F.lit(rest[side])
        known = F.create_map(*(F.lit(x) for name, band in bands.items() for x in (name, band[side])))
        return F.coalesce(F.element_at(known, language), F.lit(rest[side]))

    return F.coalesce(F.isnan(value) | value.between(bound(0), bound(1)), F.lit(True))
