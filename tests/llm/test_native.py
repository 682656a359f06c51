"""Source mixing and licence scan against plain Python on small rows."""

import re
from collections import defaultdict

from civicpulse.llm import licences, mixing

# Invented texts; the licence lines are the sentences to find.
TEXTS = [
    None, "", " \n\t", "All rights reserved. all RIGHTS-reserved!", "cc by cc by", "cc\nby é cc, by nc 4.0",
    "Licensed under CC BY-NC 4.0.", "Released under the MIT License.", "released within the mit license now",
    "This work is licensed under the GNU General Public License, version 3.", "rights reserved all", "mit licence",
    "word " * 30_000 + "general public license",
]


def test_mix_reaches_the_targets_without_taking_too_much(spark):
    rows = [(i, "w " * (1 + i % 37), f"s{i % 5}" if i % 11 else None, i) for i in range(900)]
    rows += [(900, None, "s1", 0), (901, "", "empty", 0), (902, "w " * 20_000, "long", 0), (902, "w " * 20_000, "long", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    mix = mixing.mix_sources(docs, (3, 1, 2), 1.5)
    first, again = (sorted(map(tuple, mix.collect())) for mix in (mix, mixing.mix_sources(docs, (3, 1, 2), 1.5)))
    assert first == again and len(first) == len(rows)
    taken, targets, total = defaultdict(int), {}, 0
    sources = {(i, len((text or "").split())): source for i, text, source, _ in rows}
    for doc, size, source_size, target, copies, words in first:
        assert words == copies * size <= 2 * size
        source = sources[doc, size]
        taken[source] += words
        targets[source] = target
        assert target <= 2 * source_size + 1e-6
        total += size
    assert abs(sum(targets.values()) - 1.5 * total) < 1e-3
    assert all(abs(taken[s] - targets[s]) <= (20_000 if s == "long" else 37) / 2 + 1e-6 for s in targets)


def test_mix_of_an_empty_table_is_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_sources(docs, (1,), 1.0).count() == 0


def test_phrases_are_found_at_every_place(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "'x' AS words", "0 AS places")
    found = {r["doc_id"]: r for r in licences.find_licences(docs).collect()}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for number, text in enumerate(TEXTS):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        expected = sorted((i, t.label) for t in licences.PHRASES for i in range(len(words))
                          if words[i : i + len(t.words.split())] == t.words.split())
        assert found[number]["n_words"] == len(words)
        assert sorted((p["start"], p["label"]) for p in found[number]["places"] if p["phrase"]) == expected


def test_templates_allow_other_words_outside_the_key_phrase(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    labels = {r["doc_id"]: {p["label"] for p in r["places"] if not p["phrase"]} for r in licences.find_licences(docs).collect()}
    assert [labels[i] for i in (6, 7, 8, 9, 11)] == [{"cc-by-nc-4.0"}, {"mit"}, {"mit"}, {"gpl-3.0"}, set()]


def test_titles_and_usual_headers_of_licences_are_found(spark):
    header = "under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License"
    texts = {
        "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991": {"gpl-2.0"},
        "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": {"gpl-3.0"},
        "under the terms of the GNU General Public License version 3": {"gpl-3.0"},
        "the GNU General Public License (GPL), version 2": {"gpl-2.0"},
        header.format("", 3): {"gpl-3.0"}, header.format("", 2): {"gpl-2.0"}, header.format("Lesser ", 3): set(),
        "Apache License\nVersion 2.0, January 2004": {"apache-2.0"},
        "Mozilla Public License Version 2.0": {"mpl-2.0"}, "Mozilla Public License Version 1.1": set(),
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: {p["label"] for p in r["places"] if not p["phrase"]} for r in licences.find_licences(docs).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())
