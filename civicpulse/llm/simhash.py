"""Near-duplicate documents by SimHash fingerprints, compared exactly.

A fingerprint has a bit for each of the 64 bits of the shingles' hashes: 1 where over half
of them have it set. Documents are linked when their fingerprints differ in at most
``radius`` bits.

Equal fingerprints are joined first, so only distinct ones are compared. Two fingerprints
within the radius agree on at least one of radius + 1 bands of bits; Spark brings those with
a common band together. There they are sorted by band and population count and compared
tile against tile with exclusive-or and bit counts; a pair of tiles is skipped when it shares
no band or its population counts are further apart than the radius, as a difference of n
bits can't come from fewer than n changes. Very common bands are dealt out in parts, every
pair of parts forming a cell of its own, so no task gets an unbounded group. Of the pairs
found only those that connect something new within a task are passed on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.batches import bound_text_batches
from civicpulse.operators.components import components
from civicpulse.plans.scratch import checkpointed

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
TILE = 512
# Fingerprints of one band value that are compared as a whole.
PART_ROWS = 16_384


def fingerprint_bits(text: str | None, words: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """The unsigned fingerprint; 0 for null and for texts without a word."""
    found = (text or "").encode().lower().split()  # on bytes: A-Z only, ASCII white space only
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = np.concatenate([[0], ends[:-1]]).tolist()
    ends = (ends - 1).tolist()[min(words, len(found)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, ends)], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8192):
        bits = np.unpackbits(hashes[at : at + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: str | Column, words: int = SHINGLE_WORDS, seed: int = SEED) -> Column:
    """The fingerprint as a signed 64-bit integer."""
    @F.arrow_udf("long")
    def calculate(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint_bits(t.as_py(), words, seed) for t in texts], np.uint64).view(np.int64))

    return calculate(text)


def close_pairs(prints: np.ndarray, bands: np.ndarray, radius: int, tile: int = TILE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs within ``radius`` bits that share a band; ``prints`` are sorted by band and population count."""
    weight = np.bitwise_count(prints).astype(np.int64)
    starts = range(0, len(prints), tile)
    for i in starts:
        left = slice(i, i + tile)
        for j in range(i, len(prints), tile):
            right = slice(j, j + tile)
            if bands[right][0] > bands[left][-1]:
                break
            if bands[right][-1] == bands[left][0] and weight[right].min() - weight[left].max() > radius:
                break  # one band only: the counts rise, so no later tile comes closer
            near = np.bitwise_count(prints[left, None] ^ prints[None, right]) <= radius
            a, b = np.nonzero(near)
            a, b = a + i, b + j
            kept = a < b
            yield a[kept], b[kept]


def spanning_links(count: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Of the pairs, those that connect two groups not yet connected: fewer than ``count``."""
    root, kept = np.arange(count), [np.empty((0, 2), np.int64)]
    for a, b in pairs:
        while True:
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
            if not len(a):
                break
            first = np.unique(root[a], return_index=True)[1]  # one link of each group at a time
            for k in first.tolist():
                x, y = int(a[k]), int(b[k])
                while root[x] != x:
                    x = int(root[x])
                while root[y] != y:
                    y = int(root[y])
                if x != y:
                    root[max(x, y)] = min(x, y)
                    kept.append(np.array([[a[k], b[k]]]))
            while not np.array_equal(above := root[root], root):
                root = above
    return tuple(np.concatenate(kept).T)


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``a long, b long``: links that connect all of ``prints`` (``id long, print long``, distinct prints) within the radius."""
    width = -(-64 // (radius + 1))
    bands = F.posexplode(F.array(*(
        F.shiftrightunsigned("print", k * width).bitwiseAND(F.lit((1 << min(width, 64 - k * width)) - 1))
        for k in range(radius + 1)))).alias("band", "value")
    rows = prints.select("id", "print", bands)
    crowded = (rows.groupBy("band", "value").count().where(F.col("count") > PART_ROWS)
               .select("band", "value", F.ceil(F.col("count") / PART_ROWS).cast("int").alias("parts")))
    rows = rows.join(crowded, ["band", "value"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    cells = (rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("id", "print", F.xxhash64("band", "value", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
             .repartition("cell").sortWithinPartitions("cell", F.bit_count("print")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found, cell in whole_cells(batches):
            a, b = spanning_links(len(ids), close_pairs(found.view(np.uint64), cell, radius))
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    return cells.mapInArrow(link, "a long, b long")


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of sorted rows, cut only where the last column changes."""
    held: list[np.ndarray] | None = None
    for batch in batches:
        rows = [column.to_numpy() for column in batch.columns]
        if held is not None:
            rows = [np.concatenate(x) for x in zip(held, rows)]
        cut = int(np.searchsorted(rows[-1], rows[-1][-1])) if len(rows[-1]) else 0
        if cut:
            yield [x[:cut] for x in rows]
        held = [x[cut:] for x in rows]
    if held is not None and len(held[0]):
        yield held


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          words: int = SHINGLE_WORDS, radius: int = RADIUS, seed: int = SEED) -> DataFrame:
    """``<key>, print, component``: each document's fingerprint and the smallest key reachable over links.

    Rows with equal keys each get a row; a null key takes part in no comparison and has a
    null component.
    """
    bound_text_batches(docs.sparkSession)
    marked = checkpointed(docs.select(F.col(key).alias("id"), fingerprint(text, words, seed).alias("print")))
    classes = marked.groupBy("print").agg(F.min("id").alias("least"))
    found = components(fingerprint_links(classes.where("least is not null").select(F.col("least").alias("id"), "print"), radius))
    classes = (classes.join(found, F.col("least") == F.col("node"), "left")
               .select("print", F.coalesce("component", "least").alias("component")))
    return (marked.join(classes, "print")
            .select(F.col("id").alias(key), "print", F.when(F.col("id").isNotNull(), F.col("component")).alias("component")))
