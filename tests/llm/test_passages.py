"""Repeated passages against a comparison of all windows."""

import re

import numpy as np
import pytest

from civicpulse.llm.passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, block string, part int"


def _expected(rows, window):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows]
    first = {}
    for i, found in words:
        for k in range(len(found) - window + 1):
            key = tuple(found[k : k + window])
            first[key] = min(first.get(key, np.inf), np.inf if i is None else i)
    for i, found in words:
        gone = set()
        for k in range(len(found) - window + 1):
            if first[tuple(found[k : k + window])] < (np.inf if i is None else i):
                gone.update(range(k, k + window))
        yield i, len(found), len(gone), " ".join(w for k, w in enumerate(found) if k not in gone)


def _same(spark, rows, window):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = [tuple(r) for r in remove_repeated_passages(docs, window=window).collect()]
    assert sorted(found, key=str) == sorted(_expected(rows, window), key=str)


@pytest.mark.parametrize("window", [8, 13])
def test_equals_a_comparison_of_all_windows(spark, window):
    random = np.random.default_rng(window)
    passages = [" ".join(random.choice(list("abcdefgh"), random.integers(5, 40))) for _ in range(12)]
    rows = [(i, "\n".join(random.choice(passages + ["é", "x\x1cy", ""], random.integers(0, 7)))) for i in range(150)]
    _same(spark, rows, window)


def test_odd_rows(spark):
    long = " ".join(map(str, range(30)))
    texts = [None, "", " \n", "word", "漢字 " * 12, "漢字 " * 13, "漢字 " * 14, "same " * 3_000, long, f"a {long} b", long.replace(" ", "\n")]
    rows = [(i, t) for i, t in enumerate(texts * 2)]
    # Repeated rows, a key with two texts, and documents without a key.
    _same(spark, [*rows, *rows, (3, long), (None, long), (None, f"{long} {long}"), (None, "new " * 20), (None, "new " * 20)], 13)


def test_a_table_without_rows_gives_none(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
