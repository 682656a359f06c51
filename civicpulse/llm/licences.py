"""Licence scan with a positional index of rare words.

Every known licence notice (template) has a key phrase that must be there; between the parts
of the phrase a few other words may stand. The phrase is indexed through several of its words,
those that the fewest documents contain. Wherever a text holds the rarest word of the first
part, the others are looked up at their distance from it, give or take the words that may be
inserted. Only where all are found is the phrase compared word by word, and that decides. As
all of these words are mandatory, no template is missed.

Words are stretches of digits, letters a to z (A to Z are lower-cased) and non-ASCII
characters. Everything is DataFrame code. Null and empty texts have no words and no labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


# Words that may be inserted between two parts of a key phrase.
MOST_INSERTED = 3


@dataclass(frozen=True)
class Template:
    """``words``: a notice as it usually reads; ``key``: the phrase that decides, in one part or two with `` ... `` between."""

    label: str
    words: str
    key: str

    def parts(self) -> tuple[list[str], list[str]]:
        first, _, second = self.key.partition(" ... ")
        return first.split(), second.split()


# Phrases that count wherever they stand in full.
PHRASES = (
    Template("cc-by", "cc by", "cc by"),
    Template("gpl", "general public license", "general public license"),
    Template("reserved", "all rights reserved", "all rights reserved"),
)


def _gpl(version: int) -> tuple[Template, ...]:
    """The title of a version of the GNU General Public License, and the ways in which notices name it."""
    name, label = "gnu general public license", f"gpl-{version}.0"
    return (
        Template(label, f"licensed under the {name} version {version}", f"{name} ... version {version}"),
        Template(label, f"licensed under the {name} v{version}", f"{name} v{version}"),
        Template(label, f"licensed under version {version} of the {name}", f"version {version} of the {name}"),
        Template(label, f"under the terms of the {name} as published by the free software foundation either version {version} of the license",
                 f"{name} as published by the free software foundation ... version {version} of the license"),
    )


# Titles and sentences of licence texts and notices, as words.
TEMPLATES = (
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    Template("apache-2.0", "licensed under the apache license 2 0", "apache license 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "redistribution and use in source and binary forms"),
    Template("cc-by-4.0", "licensed under cc by 4 0", "cc by 4"),
    Template("cc-by-4.0", "creative commons attribution 4 0 international", "creative commons attribution 4 0"),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4"),
    Template("cc-by-nc-4.0", "creative commons attribution noncommercial 4 0 international", "attribution noncommercial 4 0"),
    Template("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4"),
    Template("cc-by-sa-4.0", "creative commons attribution sharealike 4 0 international", "attribution sharealike 4 0"),
    *_gpl(2),
    *_gpl(3),
    Template("isc", "isc license", "isc license"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose",
             "permission to use copy modify ... distribute this software for any purpose"),
    Template("mit", "released under the mit license", "mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             "permission is hereby granted free of charge to any person obtaining a copy"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license ... 2 0"),
)


def words_of(text: Column) -> Column:
    """The words of a text, A to Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # lower() is much faster than translate(); only the Kelvin sign would turn into an ASCII letter.
    lower = F.when(F.contains(text, F.lit("\u212a")), F.translate(text, upper, upper.lower())).otherwise(F.lower(text))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), SEPARATORS), "")


def document_frequencies(docs: DataFrame, text: str, vocabulary: Sequence[str]) -> dict[str, int]:
    """In how many of all documents each word of the fixed vocabulary occurs."""
    found = docs.select(F.explode(F.array_intersect(words_of(F.col(text)), F.array(*map(F.lit, vocabulary)))).alias("word"))
    return {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}


def find_licences(docs: DataFrame, key: str = "doc_id", text: str = "text", phrases: Sequence[Template] = PHRASES,
                  templates: Sequence[Template] = TEMPLATES) -> DataFrame:
    """``<key>, n_words, places``: for every document, where each phrase and template stands.

    ``places`` has structs of ``label``, ``start`` (of the key phrase, in words from 0), ``agreement``
    (share of the template's words that stand there or around) and ``phrase`` (whether it comes
    from ``phrases``).
    """
    known = [*phrases, *templates]
    frequency = document_frequencies(docs, text, sorted({w for t in known for part in t.parts() for w in part}))

    def rarest(part: list[str]) -> list[int]:
        return sorted(range(len(part)), key=lambda i: (frequency.get(part[i], 0), i))

    # Rarest word -> its templates, with the other rare words and their distances.
    postings: dict[str, list[Column]] = {}
    for template in known:
        first, second = template.parts()
        anchor, *others = rarest(first)
        near = [(first[i], i - anchor, 1) for i in others[:1]]
        near += [(second[i], len(first) + i - anchor, 1 + MOST_INSERTED) for i in rarest(second)[:1]]
        usual = template.words.split()
        postings.setdefault(first[anchor], []).append(F.struct(
            F.lit(template.label).alias("label"), F.lit(anchor).alias("offset"), _words(first).alias("first"), _words(second).alias("second"),
            F.array(*(F.struct(F.lit(w).alias("word"), F.lit(at).alias("distance"), F.lit(n).alias("places")) for w, at, n in near)).alias("near"),
            _words(sorted(set(usual))).alias("words"), F.lit(usual.index(first[0])).alias("before"), F.lit(len(usual) + MOST_INSERTED).alias("length"),
            F.lit(template in phrases).alias("phrase")))
    index = F.create_map(*(x for word, entries in postings.items() for x in (F.lit(word), F.array(*entries))))

    words = F.col("words")
    anchors = F.filter(F.transform(words, lambda w, i: F.when(w.isin(*postings), i)), lambda i: i.isNotNull())
    # Most texts hold none of these words and need no closer look.
    anchors = F.when(F.arrays_overlap(words, F.array(*map(F.lit, postings))), anchors).otherwise(F.array().cast("array<int>"))
    places = F.transform(anchors, lambda at: F.transform(
        F.element_at(index, F.get(words, at)), lambda t: _place(words, at, t)))
    return (docs.select(F.col(key), words_of(F.col(text)).alias("words"))
            .select(key, F.size("words").alias("n_words"), F.filter(F.flatten(places), lambda p: p.isNotNull()).alias("places")))


def _words(words: Sequence[str]) -> Column:
    return F.array(*map(F.lit, words)).cast("array<string>")


def _from(words: Column, start: Column, length: Column | int) -> Column:
    """``length`` words from ``start``, which counts from 0; from the first word if it is negative."""
    return F.slice(words, F.greatest(start, F.lit(0)) + 1, length)


def _place(words: Column, at: Column, template: Column) -> Column:
    """The template's place if its rarest word is the one at ``at``, else null."""
    start = at - template["offset"]
    near = F.forall(template["near"], lambda n: F.array_contains(_from(words, at + n["distance"], n["places"]), n["word"]))
    after, second = start + F.size(template["first"]), template["second"]
    named = (_from(words, start, F.size(template["first"])) == template["first"]) & F.exists(
        F.array(*map(F.lit, range(MOST_INSERTED + 1))), lambda n: _from(words, after + n, F.size(second)) == second)
    around = _from(words, start - template["before"], template["length"])
    agreement = F.size(F.array_intersect(template["words"], around)) / F.size(template["words"])
    return F.when((start >= 0) & near & named,
                  F.struct(template["label"].alias("label"), start.alias("start"), agreement.alias("agreement"),
                           template["phrase"].alias("phrase")))
