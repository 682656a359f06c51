"""Collocations against a count of every phrase in plain Python."""

import re
from collections import Counter, defaultdict

import numpy as np

from civicpulse.llm.phrases import collocations, sequence_counts


def _expected(rows, least, most):
    counts, totals = defaultdict(Counter), Counter()
    for text, language in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[language or "und"] += len(words)
            for n in (1, 2, 3):
                counts[language or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    for language, found in counts.items():
        candidates, ranked = {p: n for p, n in found.items() if len(p) > 1 and n >= least}, []
        for phrase, n in candidates.items():
            if any(len(q) > len(phrase) and 2 * m >= n and phrase in (q[:2], q[1:]) for q, m in candidates.items()):
                continue
            score, _, left, right = min((1_000_000 * n * n // (found[phrase[:k]] * found[phrase[k:]]), k, found[phrase[:k]], found[phrase[k:]])
                                        for k in range(1, len(phrase)))
            ranked.append((-score, -n, " ".join(phrase).encode(), left, right))
        for rank, (score, n, phrase, left, right) in enumerate(sorted(ranked)[:most], 1):
            yield language, rank, phrase.decode(), -n, left, right, totals[language], -score


def test_equals_a_count_of_all_phrases(spark):
    random = np.random.default_rng(5)
    words = ["a", "B", "of", "the", "é", "漢字", "x\x1cy", "new york city", "New York", "the the the", "#", "d."]
    rows = [("".join(random.choice(words) + random.choice([" ", "  ", "\t", "\n", ", ", "! "], p=[.6, .1, .1, .1, .05, .05])
                     for _ in range(random.integers(0, 60))), random.choice(["en", "de", None])) for _ in range(400)]
    # One text in a third of the rows, one very long text, and texts without words.
    rows += [("The quick brown fox", "en")] * 200 + [("a b c " * 20_000, "xx"), (None, "en"), ("", None), (" ,.", "zz")]
    docs = spark.createDataFrame([(t, str(x) if x else None, "k", 1) for t, x in rows], "text string, lang string, key string, count int")
    for least, most in ((10, 2000), (3, 7)):
        assert sorted(map(tuple, collocations(docs, least=least, most=most).collect())) == sorted(_expected(rows, least, most))


def test_partitions_count_sequences_of_weighted_pointers():
    random = np.random.default_rng(1)
    keys = [random.integers(0 if d else 1, 6, 3_000).astype(np.uint64) for d in range(3)]
    weights = random.integers(1, 4, 3_000)
    plain = Counter()
    for *key, n in zip(*keys, weights.tolist()):
        for d in (1, 2, 3):
            if key[d - 1] == 0:
                break
            plain[tuple(map(int, key[:d]))] += n
    found = {tuple(int(keys[k][p]) for k in range(d)): n for d, at, counts in sequence_counts(keys, weights, 20) for p, n in zip(at, counts.tolist())}
    assert found == {k: n for k, n in plain.items() if n >= 20}


def test_a_table_without_rows_gives_none(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
