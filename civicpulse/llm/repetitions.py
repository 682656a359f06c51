"""Periodic runs of words within a text, found from Lyndon words.

A run is a stretch of words that repeats with some period, at least twice over, and that no
neighbouring word extends. Under one of the two orders of the alphabet, natural or reversed,
a whole period of every run is the longest Lyndon word that begins at its place. The first
phase of Baier's suffix sorter groups suffixes by just these words, so it runs once under
each order, without the phase that would finish the sorting. Each Lyndon word found is then
extended: the words that it shares with the text one period on, in both directions, are its
run. Common lengths come from names of all sequences of 2^k words, which compare exactly.

A run of n words repeats at least half of them within the text. So only stretches covered by
repeated sequences of half the least length are sorted; no run reaches beyond them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from civicpulse.llm.byte_text import Runs, combined, covered, joined_words, mixed, repeated, text_blocks

LEAST_LENGTH = 12

_RESULT = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word that begins at each place, by grouping suffixes.

    Groups lie in ``order`` from the smallest to the largest and are taken from the end. A
    suffix goes to the one before it that belongs to a smaller group: the word of that one
    grows by the word of this group, once for each suffix that it is reached from, and it
    moves to a group of its own, right behind the one it was in.
    """
    count = len(symbols)
    order = np.argsort(symbols, kind="stable")
    _, first, inverse, sizes = np.unique(symbols, return_index=True, return_inverse=True, return_counts=True)
    begins = np.cumsum(sizes) - sizes
    place = np.empty(count, np.int64)
    place[order] = np.arange(count)
    group, order, place = begins[inverse].tolist(), order.tolist(), place.tolist()
    size = [0] * (count + 1)
    for at, n in zip(begins.tolist(), sizes.tolist()):
        size[at] = n
    length, before = [1] * count, [-1] * count
    end = count
    while end:
        start = group[order[end - 1]]
        members = order[start:end]
        if len(members) > 1:
            members.sort()
        own, reached = length[members[0]], {}
        for i in members:
            p = i - 1
            while p >= 0 and group[p] >= start:
                p = before[p]
            before[i] = p
            if p >= 0:
                reached[p] = reached.get(p, 0) + 1
        by_times: dict[int, list[int]] = {}
        for p, times in reached.items():
            by_times.setdefault(times, []).append(p)
        for times in sorted(by_times, reverse=True):
            moved = by_times[times]
            for p in moved:  # to the end of its group
                g = group[p]
                size[g] -= 1
                to, at = g + size[g], place[p]
                other = order[to]
                order[at], order[to], place[other], place[p] = other, p, at, to
            behind = [group[p] + size[group[p]] for p in moved]
            for p, new in zip(moved, behind):
                length[p] += times * own
                group[p] = new
                size[new] += 1
        end = start
    return np.array(length, np.int64)


class SequenceNames:
    """Names of all sequences of 1, 2, 4, ... symbols, equal only for equal sequences; the last symbol occurs once."""

    def __init__(self, symbols: np.ndarray):
        self.levels, last, at = [np.unique(symbols, return_inverse=True)[1]], len(symbols) - 1, np.arange(len(symbols))
        while (names := self.levels[-1]).max() < last:  # until no sequence occurs twice
            pairs = names * len(symbols) + names[np.minimum(at + (1 << len(self.levels) - 1), last)]
            self.levels.append(np.unique(pairs, return_inverse=True)[1])

    def shared_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from place a on equal those from the later place b on."""
        done = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.levels))):
            inside = b + done < len(self.levels[k])
            same = inside.copy()
            same[inside] = self.levels[k][(a + done)[inside]] == self.levels[k][(b + done)[inside]]
            done[same] += 1 << k
        return done

    def shared_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols before place a equal those before the later place b."""
        done = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.levels))):
            left = a - done - (1 << k)
            same = left >= 0
            same[same] = self.levels[k][left[same]] == self.levels[k][(b - a + left)[same]]
            done[same] += 1 << k
        return done


def runs(symbols: np.ndarray, least: int = 2) -> np.ndarray:
    """``start, length, period`` of every run of at least ``least`` symbols; the last symbol must occur only once."""
    names, found = SequenceNames(symbols), []
    for ordered in (symbols, -symbols):
        period = lyndon_lengths(ordered)
        at = np.arange(len(symbols))
        start = at - names.shared_before(at, at + period)
        length = at + period + names.shared_after(at, at + period) - start
        kept = length >= np.maximum(least, 2 * period)
        found.append(np.stack([start, length, period], axis=1)[kept])
    return np.unique(np.concatenate(found), axis=0)


def word_runs(words: Runs, least: int = LEAST_LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """``start, length, period`` of each run in the texts, start being a word of the block, and its text's number."""
    hashes, owners, half = words.hashes(), words.owners(), (least + 1) // 2
    at = np.flatnonzero(owners[: max(0, len(owners) - half + 1)] == owners[half - 1 :])
    again = repeated(combined(hashes, half)[at] ^ mixed(owners[at].astype(np.uint64) + np.uint64(1)))
    inside = np.flatnonzero(covered(at[again], half, len(owners)))
    if not len(inside):
        return np.empty((0, 3), np.int64), np.empty(0, np.int64)
    # A symbol of its own ends each stretch, so that nothing reaches from one into the next.
    last = np.append((np.diff(inside) > 1) | (np.diff(owners[inside]) > 0), True)
    ends = np.flatnonzero(last) + 1
    symbols = np.unique(hashes[inside], return_inverse=True)[1]
    found = runs(np.insert(symbols, ends, len(inside) + np.arange(len(ends))), least)
    found[:, 0] = np.insert(inside, ends, -1)[found[:, 0]]
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    return found, owners[found[:, 0]]


def repetitions(text: str | Column, least: int = LEAST_LENGTH) -> Column:
    """A struct of ``n_words``, ``runs`` and ``collapsed`` of a text.

    ``runs`` lists start, length and smallest period of each run of at least ``least`` words, by
    start, then period; words count from 0 and are compared as they are. ``collapsed`` is the
    text's words, joined by one space, without those that any run has after its first period.

    Null and empty texts have no runs and collapse to an empty text. A text of any length is
    searched as a whole, by one task.
    """
    if least < 2:
        raise ValueError("a run has at least 2 words")

    @F.arrow_udf(_RESULT)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = []
            for block in text_blocks(texts):
                words = block.words()
                found, owners = word_runs(words, least)
                kept = ~covered(found[:, 0] + found[:, 2], found[:, 1] - found[:, 2], len(words))
                found[:, 0] -= words.first[owners]
                offsets = pa.array(np.searchsorted(owners, np.arange(len(block) + 1)), pa.int32())
                fields = pa.StructArray.from_arrays([pa.array(x) for x in found.T], ["start", "length", "period"])
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(words.counts()), pa.ListArray.from_arrays(offsets, fields), joined_words(words, kept)],
                    ["n_words", "runs", "collapsed"]))
            if parts:
                yield pa.concat_arrays(parts)

    return find(text)
