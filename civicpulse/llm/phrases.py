"""Collocations: phrases of two or three words that occur together more often than apart.

Phrases are counted by sorting suffixes. Every word with a successor in its piece of text is
a pointer to the words that follow. Pointers are dealt out by their leading words, so that all
occurrences of a phrase meet in one task, and are sorted there by a multikey three-way
quicksort down to the third word. Each partition of equal keys is a phrase, and its size is
the phrase's count. Partitions with too few pointers are abandoned at once, with all longer
phrases that begin alike. All partitions of a task are split in the same array passes.

Before they are dealt out, equal pointers of two megabytes of text become one with a
weight. Pointers that begin with two very common words are dealt out by their third word
too, and the counts of such pairs are added up afterwards; so no leading words make one task
large. Words travel as 64-bit hashes and get their text back from the table of word counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicpulse.llm.byte_text import Runs, classes, mixed, text_blocks
from civicpulse.plans.scratch import checkpointed

LEAST_COUNT = 10
MOST_PHRASES = 2000
# A pair is dropped if a longer phrase makes up this share of its occurrences, in percent.
LONGER_PERCENT = 50
NO_LANGUAGE = "und"

BLOCK_BYTES = 2 << 20
PART_POINTERS = 1 << 20
# A word with more than this share of all words is very common; there are at most 1,000 of them.
COMMON_SHARE = 0.001

_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_WORDS = classes(word=bytes(set(range(256)) - set(_PIECE_ENDS + b" \t")))
_ENDS = classes(end=_PIECE_ENDS)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SCALE = 1_000_000


def _languages(batch: pa.RecordBatch) -> tuple[list[str], np.ndarray]:
    """The distinct languages of a batch, and the number of each row's."""
    found = pc.fill_null(batch.column("language"), NO_LANGUAGE).dictionary_encode()
    return found.dictionary.to_pylist(), found.indices.to_numpy()


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[Runs, np.ndarray, np.ndarray, list[str]]]:
    """The lower-case words of a batch, block by block, with their keys, languages' numbers, and the languages."""
    names, numbers = _languages(batch)
    salts = np.array([xxhash.xxh64_intdigest(n.encode()) for n in names], np.uint64)
    done = 0
    for block in text_blocks(batch.column("text"), BLOCK_BYTES):
        block.data = _LOWER[block.data]
        words = block.runs(_WORDS)
        language = numbers[done : done + len(block)][words.owners()]
        yield words, np.maximum(mixed(words.hashes() ^ salts[language]), np.uint64(1)), language, names
        done += len(block)


def word_counts(docs: DataFrame) -> DataFrame:
    """``language, word, key, count`` of every word; a null word stands for all words of its language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, keys, language, names in _blocks(batch):
                distinct, at, counts = np.unique(keys, return_index=True, return_counts=True)
                order = np.argsort(at)
                total = np.bincount(language, minlength=len(names))
                yield pa.RecordBatch.from_arrays([
                    pa.array(names).take(pa.array(np.concatenate([language[at[order]], np.arange(len(names))]))),
                    pa.concat_arrays([words.texts(at[order]), pa.nulls(len(names), pa.string())]),
                    pa.array(np.concatenate([distinct[order], np.zeros(len(names), np.uint64)]).view(np.int64)),
                    pa.array(np.concatenate([counts[order], total]))], ["language", "word", "key", "count"])

    counted = docs.mapInArrow(count, "language string, word string, key long, count long")
    return counted.groupBy("language", "word", "key").agg(F.sum("count").alias("count"))


def sequence_counts(keys: list[np.ndarray], weights: np.ndarray, least: int,
                    kept: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``depth, pointers, counts`` of the sequences that ``least`` pointers share, by multikey three-way quicksort.

    ``keys[d]`` holds the key d places behind each pointer, 0 where there is none. Every sequence
    is named by one of its pointers. Sequences of two that ``kept`` marks are never abandoned.
    """
    pointers, sizes, depths = np.arange(len(weights)), np.array([len(weights)]), np.zeros(1, np.int64)
    table = np.stack(keys)
    while len(pointers):
        starts = np.cumsum(sizes) - sizes
        part = np.repeat(np.arange(len(sizes)), sizes)
        key = table[depths[part], pointers]
        pivot = key[starts + sizes // 2][part]
        side = (key >= pivot).astype(np.int8) + (key > pivot)
        # Each pointer's place among those of its side, in its partition.
        order = np.empty_like(pointers)
        new = np.bincount(3 * part + side, minlength=3 * len(sizes))
        first = np.cumsum(new) - new
        for k in range(3):
            own = np.flatnonzero(side == k)
            of = part[own]
            before = np.searchsorted(own, starts)
            order[first[3 * of + k] + np.arange(len(own)) - before[of]] = pointers[own]
        pointers, deeper = order, np.tile([0, 1, 0], len(sizes))
        depths, equal = np.repeat(depths, 3) + deeper, deeper.astype(bool)
        some = new > 0
        sizes, depths, equal, first = new[some], depths[some], equal[some], first[some]
        counts = np.add.reduceat(weights[pointers], first)
        stay = counts >= least
        if kept is not None:
            whole = (depths < 2) | (equal & (depths == 2))
            stay |= whole & np.logical_or.reduceat(kept[pointers], first)
        stay &= ~equal | (table[depths - 1, pointers[first]] != 0)
        for depth in range(1, len(keys) + 1):
            found = stay & equal & (depths == depth)
            if found.any():
                yield depth, pointers[first[found]], counts[found]
        stay &= depths < len(keys)
        pointers, sizes, depths = pointers[np.repeat(stay, sizes)], sizes[stay], depths[stay]


def phrase_counts(docs: DataFrame, least: int, parts: int, common: np.ndarray) -> DataFrame:
    """``a, b, c, count``: keys of the words of each phrase that occurs ``least`` times; c is null for pairs."""
    packed = "part int, pointers binary"

    def pointers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, keys, _, _ in _blocks(batch):
                piece = np.cumsum(_ENDS[words.block.data], dtype=np.int64)[words.starts] + words.owners()
                joined = np.append(piece[1:] == piece[:-1], [False, False])
                at = np.flatnonzero(joined[:-1])
                a, b = keys[at], keys[at + 1]
                c = np.where(joined[at + 1], keys[np.minimum(at + 2, len(keys) - 1)], np.uint64(0))
                both = np.isin(a, common) & np.isin(b, common)
                route = mixed(a + mixed(b)) ^ np.where(both, c, np.uint64(0))
                part = ((mixed(route) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
                order = np.lexsort((c, b, a, part))
                rows = np.stack([a[order], b[order], c[order]], axis=1)
                new = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(axis=1))[: len(rows)])
                weights = np.diff(np.append(new, len(rows))).astype(np.uint64)
                numbers, starts = np.unique(part[order][new], return_index=True)
                rows = np.column_stack([rows[new], weights])
                cells = [pa.compress(np.ascontiguousarray(x.T).tobytes(), "zstd", asbytes=True) for x in np.split(rows, starts[1:])]
                sizes = np.diff(np.append(starts, len(rows))).astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers, pa.int32()), pa.array([n.tobytes() + c for n, c in zip(sizes, cells)][: len(numbers)], pa.binary())],
                    ["part", "pointers"])

    def count(table: pa.Table) -> pa.Table:
        rows = []
        for cell in table.column("pointers").to_pylist():
            size = int.from_bytes(cell[:4], "little")
            rows.append(np.frombuffer(pa.decompress(cell[4:], 32 * size, "zstd"), np.uint64).reshape(4, size))
        a, b, c, weights = np.concatenate(rows, axis=1)
        split = np.isin(a, common) & np.isin(b, common)
        found = [(depth, *(k[at].view(np.int64) for k in (a, b, c)), counts)
                 for depth, at, counts in sequence_counts([a, b, c], weights.astype(np.int64), least, split) if depth > 1]
        longest = [np.full(len(x[1]), x[0] == 3) for x in found]
        a, b, c, counts = (np.concatenate([np.empty(0, np.int64), *(x[k] for x in found)]) for k in range(1, 5))
        return pa.table([pa.array(a), pa.array(b), pa.array(c, mask=~np.concatenate([np.empty(0, bool), *longest])), pa.array(counts)],
                        ["a", "b", "c", "count"])

    return (docs.mapInArrow(pointers, packed).groupBy("part").applyInArrow(count, "a long, b long, c long, count long")
            .groupBy("a", "b", "c").agg(F.sum("count").alias("count")).where(F.col("count") >= least))


def _score(together: str, left: str, right: str) -> Column:
    """How much of both parts' occurrences the phrase makes up: the product of both shares, in millionths."""
    a, b, c = (F.col(x).cast("decimal(15,0)") for x in (together, left, right))
    return F.call_function("div", a * a * F.lit(_SCALE).cast("decimal(7,0)"), b * c)


def collocations(docs: DataFrame, text: str = "text", language: str = "lang", least: int = LEAST_COUNT,
                 most: int = MOST_PHRASES) -> DataFrame:
    """``language, rank, phrase, count, left, right, words, score``: the strongest phrases of each language.

    Texts are split at punctuation and line ends into pieces, and these at spaces and tabs into
    words; A-Z count as lower case. A phrase is two or three successive words of a piece that
    occur ``least`` times in the language. It is cut in two where its score is lowest: its count
    squared over the product of both parts' counts, in millionths, rounded down. ``left`` and
    ``right`` are these counts, ``words`` is the number of all words of the language. Pairs that
    mostly occur within one longer phrase are left out.

    Null and empty texts have no words; a null language is ``und``. Ties in the score go to the
    more frequent phrase, then to the smaller one in byte order.
    """
    texts = docs.select(F.col(text).alias("text"), F.col(language).alias("language"))
    counted = word_counts(texts).where((F.col("count") >= least) | F.col("word").isNull())
    vocabulary = checkpointed(counted)
    totals = vocabulary.where("word is null").select("language", F.col("count").alias("words"))
    words = vocabulary.where("word is not null")
    total = totals.agg(F.sum("words")).first()[0] or 0
    common = [r["key"] for r in words.where(F.col("count") > total * COMMON_SHARE).select("key").collect()]
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // PART_POINTERS))
    phrases = checkpointed(phrase_counts(texts, least, parts, np.array(common, np.int64).view(np.uint64)))

    def word(key: str) -> DataFrame:
        return words.select("language", F.col("key").alias(key), F.col("word").alias(f"word_{key}"), F.col("count").alias(f"count_{key}"))

    pairs = checkpointed(phrases.where("c is null").drop("c").join(word("a"), "a").join(word("b").drop("language"), "b"))
    triples = (phrases.where("c is not null")
               .join(pairs.select("a", "b", "language", "word_a", "word_b", "count_a", F.col("count").alias("count_ab")), ["a", "b"])
               .join(pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("word_b").alias("word_c"),
                                  F.col("count_b").alias("count_c"), F.col("count").alias("count_bc")), ["b", "c"]))
    longer = (triples.select("a", "b", "count").unionAll(triples.select("b", "c", "count"))
              .groupBy("a", "b").agg(F.max("count").alias("longer")))
    two = (pairs.join(longer, ["a", "b"], "left")
           .where(F.col("longer").isNull() | (100 * F.col("longer") < LONGER_PERCENT * F.col("count")))
           .select("language", F.concat_ws(" ", "word_a", "word_b").alias("phrase"), "count",
                   F.col("count_a").alias("left"), F.col("count_b").alias("right"), _score("count", "count_a", "count_b").alias("score")))
    early, late = _score("count", "count_a", "count_bc"), _score("count", "count_ab", "count_c")
    three = triples.select("language", F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), "count",
                           F.when(early <= late, F.col("count_a")).otherwise(F.col("count_ab")).alias("left"),
                           F.when(early <= late, F.col("count_bc")).otherwise(F.col("count_c")).alias("right"),
                           F.least(early, late).alias("score"))
    best = Window.partitionBy("language").orderBy(F.desc("score"), F.desc("count"), "phrase")
    return (two.unionAll(three).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .join(totals, "language")
            .select("language", F.col("rank").cast("long").alias("rank"), "phrase", "count", "left", "right", "words", "score"))
