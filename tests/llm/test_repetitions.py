"""Periodic runs against a search of every period at every place."""

import re

import numpy as np
import pytest

from civicpulse.llm.repetitions import lyndon_lengths, repetitions, runs


def _all_runs(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [i + period < len(words) and words[i] == words[i + period] for i in range(len(words))]
        start = 0
        while start < len(words):
            end = start
            while same[end]:
                end += 1
            if end - start >= period and end + period - start >= least:
                found.setdefault((start, end + period - start), period)  # a stretch's smallest period
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items()
                  if not any(a <= s and a + m >= s + n and q < p for (a, m), q in found.items()))


def _expected(text, least):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    found = _all_runs(words, least)
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return (len(words), sorted(found, key=lambda r: (r[0], r[2])), " ".join(w for i, w in enumerate(words) if i not in gone))


def test_grouping_finds_the_longest_lyndon_words():
    random = np.random.default_rng(2)
    for _ in range(200):
        word = random.integers(0, random.integers(1, 4), random.integers(1, 25)).tolist()
        longest = [max(j - i for j in range(i + 1, len(word) + 1) if all(word[i:j] < word[k:j] for k in range(i + 1, j)))
                   for i in range(len(word))]
        assert lyndon_lengths(np.array(word)).tolist() == longest


def test_runs_of_any_length_and_of_a_whole_sequence():
    assert runs(np.array([1, 1, 2, 1, 1, 2, 1, 9])).tolist() == [[0, 2, 1], [0, 7, 3], [3, 2, 1]]


@pytest.mark.parametrize("least", [2, 5, 12])
def test_equals_a_search_of_all_periods(spark, least):
    random = np.random.default_rng(least)
    texts = [None, "", " \n ", "one", "a " * 12, "é\x1c ü\t" * 30, "漢字 かな\n漢字 かな", "a b " * 2_000,
             # The Thue-Morse word, whose halves deceive simple polynomial hashes.
             " ".join("ab"[bin(i).count("1") % 2] for i in range(256))]
    for _ in range(150):
        period = [str(x) for x in random.integers(0, 6, random.integers(1, 9))]
        before, after = ([str(x) for x in random.integers(0, 6, random.integers(0, 12))] for _ in range(2))
        texts.append(" ".join(before + (period * 6)[: random.integers(2, 45)] + after))
    docs = spark.createDataFrame([(t,) for t in texts * 2], "text string")
    found = docs.select("text", repetitions("text", least).alias("r")).select("text", "r.*").collect()
    assert len(found) == 2 * len(texts)
    short = [r for r in found if len(r["text"] or "") < 3_000]
    for row in short:
        assert (row["n_words"], [(r["start"], r["length"], r["period"]) for r in row["runs"]], row["collapsed"]) == _expected(row["text"], least)
    long = next(r for r in found if len(r["text"] or "") >= 3_000)
    assert [tuple(r) for r in long["runs"]] == [(0, 4_000, 2)] and long["collapsed"] == "a b"


def test_a_table_without_rows_gives_none(spark):
    assert spark.createDataFrame([], "text string").select(repetitions("text")).count() == 0
