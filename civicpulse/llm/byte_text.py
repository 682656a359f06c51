"""Whole Arrow text columns as numpy byte arrays.

Scanning a text word by word in Python costs microseconds a word. These helpers treat a
block of texts as one UTF-8 byte array, so that splitting, hashing and counting run as a
few array passes over the block. A text is never cut: a block holds whole texts, and one
text longer than the block size forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
WHITESPACE = b" \t\n\x0b\x0c\r"

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


class TextBlock:
    """Consecutive texts: ``data`` holds their bytes, text i lies in bounds[i]:bounds[i + 1]."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def runs(self, classes: np.ndarray) -> Runs:
        """The maximal stretches of equal non-zero class within a text; ``classes`` has 256 entries."""
        kind = classes[self.data]
        edge = np.empty(len(kind) + 1, dtype=bool)
        edge[0] = edge[-1] = True
        np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
        edge[self.bounds] = True
        at = np.flatnonzero(edge)
        starts, ends = at[:-1], at[1:]
        kept = kind[starts] != 0 if len(starts) else np.empty(0, dtype=bool)
        return Runs(self, starts[kept], ends[kept])

    def words(self) -> Runs:
        """Stretches without ASCII white space."""
        return self.runs(_word_classes())


class Runs:
    """Byte ranges within a block; those of text i are numbered first[i]:first[i + 1]."""

    def __init__(self, block: TextBlock, starts: np.ndarray, ends: np.ndarray):
        self.block, self.starts, self.ends = block, starts, ends
        self.first = np.searchsorted(starts, block.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The number of the text that each range belongs to."""
        return np.repeat(np.arange(len(self.block)), self.counts())

    def texts(self, chosen: np.ndarray) -> pa.Array:
        """The text of each of the chosen ranges, which rise."""
        starts, ends = self.starts[chosen], self.ends[chosen]
        inside = np.zeros(len(self.block.data) + 1, np.int8)
        inside[starts] += 1
        inside[ends] -= 1
        data = self.block.data[np.cumsum(inside[:-1], dtype=np.int8) > 0]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        return pa.Array.from_buffers(pa.string(), len(chosen), [None, pa.py_buffer(offsets), pa.py_buffer(data)])

    def hashes(self, lengths: int | None = None) -> np.ndarray:
        """64-bit hashes of the ranges, or of their first ``lengths`` bytes."""
        sums = _prefix_sums(_byte_values()[self.block.data])
        ends = self.ends if lengths is None else np.minimum(self.ends, self.starts + lengths)
        return mixed((sums[ends] - sums[self.starts]) * _powers(_INVERSE, len(sums))[self.starts])


def text_blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut an Arrow string column into blocks of whole texts, in order; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, "right")) - 1)
        to = min(to, len(texts))
        yield TextBlock(data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at])
        at = to


def joined_words(words: Runs, kept: np.ndarray) -> pa.Array:
    """Each text's words that ``kept`` marks, joined by one space."""
    block, chosen = words.block, np.flatnonzero(kept)
    starts, ends, owners = words.starts[chosen], words.ends[chosen], words.owners()[chosen]
    inside = np.zeros(len(block.data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    spaced = np.flatnonzero(owners[1:] == owners[:-1])
    data = np.insert(block.data[np.cumsum(inside[:-1], dtype=np.int8) > 0], np.cumsum(ends - starts)[spaced], ord(" "))
    sizes = sums_between(ends - starts, np.searchsorted(owners, np.arange(len(block) + 1))) + np.bincount(owners[spaced], minlength=len(block))
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(block), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def sums_between(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The sum of values[edges[i]:edges[i + 1]] for each i; empty ranges give 0."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    total = np.concatenate([np.zeros(1, kind), np.cumsum(values, dtype=kind)])
    return total[edges[1:]] - total[edges[:-1]]


def combined(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every ``length`` consecutive entries; the result is length - 1 entries shorter."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    sums = _prefix_sums(hashes)
    return mixed((sums[length:] - sums[:-length]) * _powers(_INVERSE, len(sums))[: len(sums) - length])


def repeated(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order, found = np.argsort(values), np.zeros(len(values), bool)
    same = values[order][1:] == values[order][:-1]
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found


def covered(starts: np.ndarray, lengths: int | np.ndarray, count: int) -> np.ndarray:
    """Which of ``count`` places lie in a stretch that begins at one of ``starts``."""
    edges = np.bincount(starts, minlength=count + 1) - np.bincount(starts + lengths, minlength=count + 1)
    return np.cumsum(edges[:count]) > 0


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def classes(**groups: bytes) -> np.ndarray:
    """A table from byte to class 1, 2, ... in the order given; other bytes are class 0."""
    table = np.zeros(256, np.uint8)
    for number, members in enumerate(groups.values(), 1):
        table[list(members)] = number
    return table


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_FACTOR, len(values) + 1)[: len(values)], out=out[1:])
    return out


def _powers(factor: int, count: int) -> np.ndarray:
    return _power_table(factor, 1 << max(20, count.bit_length()))[:count]


@lru_cache(maxsize=4)
def _power_table(factor: int, count: int) -> np.ndarray:
    table = np.full(count, factor, np.uint64)
    table[0] = 1
    return np.cumprod(table, out=table)


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))


@lru_cache(maxsize=1)
def _word_classes() -> np.ndarray:
    return classes(word=bytes(set(range(256)) - set(WHITESPACE)))
