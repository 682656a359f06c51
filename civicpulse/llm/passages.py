"""Removal of passages that an earlier document already has, found through difference-cover anchors.

A passage is a window of consecutive words, 13 by default. Hashing every window of a corpus
would move as many hashes as it has words. The set {0, 1, 3} covers every difference modulo 7:
whatever the positions of two equal passages in their documents, within the first seven words
of both there is an aligned pair of positions that both lie in the set, modulo 7. So only the
sequences that begin at such positions are hashed, and two passages can be equal only if they
share an aligned one of these anchors. Each shared anchor is then extended: the whole windows
around it are hashed and compared.

Documents are dealt into blocks of a few megabytes. A block sends each distinct hash once,
packed into arrays by ranges of hashes, and gets back which of them other blocks have too. So
neither a very common passage nor a group of thousands of copies makes one task large, and
no pairs of documents are formed. The texts are shuffled once, and all three passes read that
shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.byte_text import TextBlock, combined, covered, joined_words, mixed, repeated, sums_between, text_blocks

WINDOW_WORDS = 13
BLOCK_BYTES = 4 << 20

_COVER, _PERIOD = (0, 1, 3), 7
_IN_COVER = np.isin(np.arange(_PERIOD), _COVER)
_NO_ID = np.iinfo(np.int64).max
_WINDOW = np.dtype([("first", np.uint64), ("second", np.uint32), ("id", np.int64)])
_PACKED = "part int, block long, first binary, second binary, ids binary"


class Block:
    """The documents of one block: their words' hashes, and the windows that lie within a document."""

    def __init__(self, table: pa.Table, window: int):
        ids = table.column("id").combine_chunks()
        self.ids = ids.fill_null(_NO_ID).to_numpy(zero_copy_only=False).astype(np.int64)
        text = next(text_blocks(table.column("text"), most=1 << 62), None)
        self.text = text if text is not None else TextBlock(np.empty(0, np.uint8), np.zeros(1, np.int64))
        self.words, self.window = self.text.words(), window
        self.owners, self.hashes = self.words.owners(), self.words.hashes()

    def starts(self, length: int) -> np.ndarray:
        """The words with which ``length`` consecutive words of one document begin."""
        return np.flatnonzero(self.owners[: max(0, len(self.owners) - length + 1)] == self.owners[length - 1 :])

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """The first words and the hashes of all anchors."""
        length = self.window - _PERIOD + 1
        at = self.starts(length)
        at = at[_IN_COVER[(at - self.words.first[self.owners[at]]) % _PERIOD]]
        return at, combined(self.hashes, length)[at]

    def windows(self, at: np.ndarray) -> np.ndarray:
        """A 96-bit hash, in two parts, of each window that begins at one of the words ``at``, and its document's id."""
        found = np.empty(len(at), _WINDOW)
        found["first"] = combined(self.hashes, self.window)[at]
        found["second"] = combined(mixed(self.hashes + np.uint64(1)), self.window)[at] >> np.uint64(32)
        found["id"] = self.ids[self.owners[at]]
        return found


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                             window: int = WINDOW_WORDS) -> DataFrame:
    """``<key>, n_words, n_removed, kept``: each document without the words of passages that a smaller key has.

    Words are separated by ASCII white space and compared as they are. A word goes if any
    window around it also begins in a document with a smaller key; windows are judged on the
    input, not on what is left of it. ``kept`` holds the other words, joined by one space.

    Null and empty texts, and those shorter than a window, lose nothing. Rows that repeat a key
    count as one document with that key: they don't remove each other's passages. Null keys rank
    behind all others. A document of any length is held whole by one task.
    """
    if window < _PERIOD + 1:
        raise ValueError(f"a window needs at least {_PERIOD + 1} words")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BLOCK_BYTES))
    blocks = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"),
                         F.pmod(F.xxhash64(key, text), F.lit(parts)).alias("block"))

    def anchors(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return _packed(key[0].as_py(), parts, np.unique(Block(table, window).anchors()[1]))

    def around_anchors(key: tuple[pa.Scalar, ...], table: pa.Table, shared: pa.Table) -> pa.Table:
        """The windows around shared anchors, each with the smallest id that it has in the block."""
        block = Block(table, window)
        at, found = block.anchors()
        in_common = np.zeros(len(block.hashes) + _PERIOD, np.int64)
        in_common[at] = np.isin(found, _unpacked(shared, "first", np.uint64)) | repeated(found)
        before = np.concatenate([[0], np.cumsum(in_common)])
        at = block.starts(window)
        rows = _with_least_id(block.windows(at[before[at + _PERIOD] > before[at]]))
        return _packed(key[0].as_py(), parts, rows["first"], rows["second"], rows["id"])

    def without_passages(key: tuple[pa.Scalar, ...], table: pa.Table, earlier: pa.Table) -> pa.Table:
        block = Block(table, window)
        at = block.starts(window)
        rows = block.windows(at)
        first, second = _unpacked(earlier, "first", np.uint64), _unpacked(earlier, "second", np.uint32)
        near = np.flatnonzero(repeated(rows["first"]) | np.isin(rows["first"], first))
        known = np.empty(len(first), rows.dtype)
        known["first"], known["second"], known["id"] = first, second, np.iinfo(np.int64).min
        both = np.concatenate([known, rows[near]])
        order, group = _grouped(both)
        least = both["id"][order][np.flatnonzero(np.diff(group, prepend=-1))][group]
        again = order[both["id"][order] > least] - len(known)
        return _kept_words(block, at[near[again]])

    grouped = blocks.groupBy("block")
    sent = grouped.applyInArrow(anchors, _PACKED)
    shared = sent.groupBy("part").applyInArrow(_in_several_blocks, _PACKED)
    sent = grouped.cogroup(shared.groupBy("block")).applyInArrow(around_anchors, _PACKED)
    earlier = sent.groupBy("part").applyInArrow(_with_smaller_id_elsewhere, _PACKED)
    return (grouped.cogroup(earlier.groupBy("block"))
            .applyInArrow(without_passages, "id long, n_words long, n_removed long, kept string")
            .withColumnRenamed("id", key))


def _grouped(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of windows by hashes and id, and the number of each one's group of equal hashes."""
    order = np.lexsort((rows["id"], rows["second"], rows["first"]))
    first, second = rows["first"][order], rows["second"][order]
    new = np.ones(len(rows), bool)
    new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    return order, np.cumsum(new) - 1


def _with_least_id(rows: np.ndarray) -> np.ndarray:
    """One window of each group of equal hashes, sorted by hash."""
    order, group = _grouped(rows)
    return rows[order[np.flatnonzero(np.diff(group, prepend=-1))]]


def _binary(cells: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Values as binary cells with ``counts`` values each."""
    ends = (np.concatenate([[0], np.cumsum(counts)]) * cells.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(cells))])


def _rows(part, block, counts: np.ndarray, columns: list[np.ndarray]) -> pa.Table:
    cells = [_binary(c, counts) for c in columns]
    cells += [pa.nulls(len(counts), pa.binary())] * (3 - len(cells))
    return pa.table([pa.array(part, pa.int32()), pa.array(block, pa.int64()), *cells],
                    ["part", "block", "first", "second", "ids"])


def _packed(block: int, parts: int, *columns: np.ndarray) -> pa.Table:
    """Sorted hashes and what belongs to them, a row for each of ``parts`` ranges of hashes."""
    part = (columns[0] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    numbers, counts = np.unique(part, return_counts=True)
    return _rows(numbers.astype(np.int32), np.full(len(numbers), block), counts, list(columns))


def _unpacked(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).drop_null().to_pylist()), kind)


def _answer(table: pa.Table, chosen: np.ndarray, *columns: np.ndarray) -> pa.Table:
    """The chosen ones of a part's hashes, sent back to the blocks that they came from."""
    lengths = np.array([len(x) // 8 for x in table.column("first").to_pylist()], np.int64)
    counts = np.bincount(np.repeat(np.arange(len(lengths)), lengths)[chosen], minlength=len(lengths))
    some = np.flatnonzero(counts)
    return _rows(table.column("part").to_numpy()[some], table.column("block").to_numpy()[some], counts[some],
                 [c[chosen] for c in columns])


def _in_several_blocks(table: pa.Table) -> pa.Table:
    first = _unpacked(table, "first", np.uint64)
    return _answer(table, repeated(first), first)


def _with_smaller_id_elsewhere(table: pa.Table) -> pa.Table:
    first = _unpacked(table, "first", np.uint64)
    rows = np.empty(len(first), _WINDOW)
    rows["first"], rows["second"], rows["id"] = first, _unpacked(table, "second", np.uint32), _unpacked(table, "ids", np.int64)
    order, group = _grouped(rows)
    least = rows["id"][order][np.flatnonzero(np.diff(group, prepend=-1))][group]
    later = np.zeros(len(rows), bool)
    later[order] = rows["id"][order] > least
    return _answer(table, later, rows["first"], rows["second"])


def _kept_words(block: Block, removed: np.ndarray) -> pa.Table:
    """The block's documents without the words of the windows that begin at the words ``removed``."""
    words = block.words
    gone = covered(removed, block.window, len(words))
    return pa.table([pa.array(block.ids, mask=block.ids == _NO_ID), pa.array(words.counts()),
                     pa.array(sums_between(gone, words.first)), joined_words(words, ~gone)],
                    ["id", "n_words", "n_removed", "kept"])
