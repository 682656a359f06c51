"""Language identification by hierarchical discrimination.

A text is described by the square roots of its letter-trigram shares, hashed into a fixed
number of slots. A first group of linear support vector machines, one for each pair of
language families, votes for the family; within it, machines for each pair of its languages
vote for the language, so each of them only has to tell close relatives apart.

Every language of the labelled texts is learned, however rare. Spark fits the machines of each
family, and those between families, in tasks of their own; only the weights reach the driver.

Null and empty texts, and those without a letter, are unknown. Repeated rows teach as often as
they occur, and long texts are read whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.batches import bound_text_batches
from civicpulse.llm.byte_text import TextBlock, mixed, text_blocks
from civicpulse.plans.scratch import checkpointed

SLOT_BITS = 12
SLOTS = 1 << SLOT_BITS
ROWS_PER_LANGUAGE = 1_500
# Texts from which the families are told apart, over all of them.
FAMILY_ROWS = 20_000
# Families that languages without a listed one form among themselves.
OTHER_FAMILIES = 24
UNKNOWN = "und"

# ISO 639-1 codes by family; other codes join those with similar texts.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt rm ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "bn gu hi mr ne pa sd si ur",
    "turkic": "az kk ky tk tr tt uz",
    "uralic": "et fi hu",
    "celtic": "br cy ga gd",
    "baltic": "lt lv",
    "semitic": "am ar he mt",
}
_FAMILY = {code: name for name, codes in FAMILIES.items() for code in codes.split()}

# Letters in lower case, everything else a space.
_LETTERS = np.array([c if c >= 128 or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256)], np.uint8)


@dataclass
class PairwiseMachines:
    """A linear support vector machine for each pair of classes."""

    classes: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray  # a column for each pair, the last row is the constant

    def vote(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the class with the most votes (ties: the larger summed margin), and a confidence in it."""
        if not self.pairs:
            return np.zeros(len(x), int), np.ones(len(x))
        margins = x @ self.weights[:-1] + self.weights[-1]
        votes, strength = np.zeros((len(x), len(self.classes))), np.full((len(x), len(self.classes)), np.inf)
        for k, (a, b) in enumerate(self.pairs):
            for side, sign in ((a, 1), (b, -1)):
                votes[:, side] += (sign * margins[:, k] > 0) + np.tanh(sign * margins[:, k]) / (4 * len(self.classes))
                strength[:, side] = np.minimum(strength[:, side], sign * margins[:, k])
        best = votes.argmax(axis=1)
        return best, 1 / (1 + np.exp(-np.clip(3 * strength[np.arange(len(x)), best], -30, 30)))


@dataclass
class LanguageModel:
    families: PairwiseMachines
    members: list[PairwiseMachines]


def trigram_shares(block: TextBlock, rows: int = 256) -> Iterator[np.ndarray]:
    """Matrices with a unit-length row for each text, for ``rows`` texts at a time."""
    letters = _LETTERS[block.data].astype(np.uint64)
    codes = letters[:-2] << np.uint64(16) | letters[1:-1] << np.uint64(8) | letters[2:] if len(letters) > 2 else letters[:0]
    slots = (mixed(codes + np.uint64(1)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    for at in range(0, len(block), rows):
        bounds = block.bounds[at : at + rows + 1]
        count = len(bounds) - 1
        lengths = np.maximum(np.diff(bounds) - 2, 0)
        owner = np.repeat(np.arange(count), lengths)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + bounds[owner]
        found = np.bincount(owner * SLOTS + slots[inside], minlength=count * SLOTS).reshape(count, SLOTS)
        yield np.sqrt(found / np.maximum(lengths, 1)[:, None]).astype(np.float32)


def fit_machine(x: np.ndarray, side: np.ndarray, penalty: float = 1e-4, rounds: int = 150) -> np.ndarray:
    """Minimise the squared hinge loss by accelerated gradient steps; ``side`` is 1 or -1. The last weight is the constant."""
    weight = 1 / np.where(side > 0, (side > 0).mean(), (side < 0).mean()) / 2  # classes count alike
    w, ahead = np.zeros(x.shape[1] + 1), np.zeros(x.shape[1] + 1)
    for k in range(rounds):
        short = np.maximum(0, 1 - side * (x @ ahead[:-1].astype(np.float32) + ahead[-1])) * side * weight
        gradient = np.append(-(short.astype(np.float32) @ x), -short.sum()) * 2 / len(x) + penalty * ahead
        before, w = w, ahead - 0.2 * gradient
        ahead = w + k / (k + 3) * (w - before)
    return w


def fit_pairwise(x: np.ndarray, labels: np.ndarray) -> PairwiseMachines:
    names = sorted(set(labels))
    pairs = list(combinations(range(len(names)), 2))
    columns = []
    for a, b in pairs:
        rows = (labels == names[a]) | (labels == names[b])
        columns.append(fit_machine(x[rows].astype(np.float32), np.where(labels[rows] == names[a], 1.0, -1.0)))
    return PairwiseMachines(names, pairs, np.array(columns, np.float32).T)


def listed_family(code: str) -> str | None:
    return _FAMILY.get(code.lower()[:2]) if len(code) in (2, 5) else None


def families_by_likeness(centres: dict[str, np.ndarray], most: int = OTHER_FAMILIES) -> dict[str, str]:
    """At most ``most`` families of similar languages, each named after its first one.

    ``centres`` has the mean trigram shares of each language. A chain leads from each language to
    the most similar one left, and is cut into equal parts.
    """
    names = sorted(centres)
    x = np.array([centres[name] for name in names])
    chain, left = [0] if names else [], np.arange(1, len(names))
    while len(left):
        at = int((x[left] @ x[chain[-1]]).argmax())
        chain.append(int(left[at]))
        left = np.delete(left, at)
    size = -(-len(names) // most)
    return {names[k]: names[chain[at - at % size]] for at, k in enumerate(chain)}


def by_name(values: dict, name: str) -> Column:
    """The value for the name in a column."""
    return F.element_at(F.create_map(*(F.lit(v) for pair in values.items() for v in pair)), F.col(name))


def train_language_model(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
                         rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on about ``rows_per_language`` texts of each language; of rarer ones, on all.

    Rows without a language, or without text, teach nothing. None if no row is left.
    """
    bound_text_batches(labelled.sparkSession)
    labelled = labelled.where(F.col(language).isNotNull() & (F.length(text) > 0)).select(key, text, language)
    counts = {r[0]: r["count"] for r in labelled.groupBy(language).count().collect()}
    if not counts:
        return None

    chance = F.pmod(F.xxhash64(F.lit("language"), key), F.lit(1 << 30)) / (1 << 30)
    taken = by_name({name: min(1.0, rows_per_language / count) for name, count in counts.items()}, language)

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.astype(np.float16).tobytes() for b in text_blocks(batch.column(1)) for part in trigram_shares(b) for row in part]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(2).cast(pa.string()), batch.column(0).cast(pa.string()),
                                              batch.column(3)], ["shares", "language", "key", "place"])

    sample = checkpointed(labelled.where(chance < taken).withColumn("place", chance / taken)
                          .mapInArrow(featurise, "shares binary, language string, key string, place double"))
    families = {name: listed_family(name) for name in counts}
    others = [name for name, family in families.items() if family is None]
    families |= families_by_likeness(_centres(sample.where(F.col("language").isin(others))) if others else {})
    return _fit_in_tasks(sample, families, {name: min(count, rows_per_language) for name, count in counts.items()})


def _matrix(rows: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_pylist()), np.float16).reshape(-1, SLOTS)


def _centres(sample: DataFrame) -> dict[str, np.ndarray]:
    def mean(table: pa.Table) -> pa.Table:
        centre = _matrix(table["shares"]).mean(axis=0, dtype=np.float32)
        return pa.table({"language": table["language"][:1], "centre": pa.array([centre.tobytes()], pa.binary())})

    found = sample.groupBy("language").applyInArrow(mean, "language string, centre binary").collect()
    return {r["language"]: np.frombuffer(r["centre"], np.float32) for r in found}


def _fit_in_tasks(sample: DataFrame, families: dict[str, str], texts: dict[str, int]) -> LanguageModel:
    """A task for each family, and one for the machines between families, which sees about FAMILY_ROWS texts.

    ``texts`` has the number of each language's texts in ``sample``.
    """
    sizes = Counter(families.values())
    shares = {name: min(1.0, FAMILY_ROWS / len(sizes) / sizes[family] / texts[name]) for name, family in families.items()}
    rows = sample.withColumn("family", by_name(families, "language"))
    rows = (rows.where(F.col("place") < by_name(shares, "language"))
            .select("key", "shares", F.lit(None).cast("string").alias("within"), F.col("family").alias("label"))
            .union(rows.select("key", "shares", "family", "language")))

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        found = fit_pairwise(_matrix(table["shares"]), np.array(table["label"].to_pylist(), object))
        return pa.table({"within": table["within"][:1], "classes": pa.array([found.classes], pa.list_(pa.string())),
                         "weights": pa.array([found.weights.tobytes()], pa.binary())})

    fitted = {}
    for r in rows.groupBy("within").applyInArrow(fit, "within string, classes array<string>, weights binary").collect():
        pairs = list(combinations(range(len(r["classes"])), 2))
        weights = np.frombuffer(r["weights"], np.float32).reshape(-1, len(pairs)) if pairs else np.empty(0, np.float32)
        fitted[r["within"]] = PairwiseMachines(r["classes"], pairs, weights)
    return LanguageModel(fitted[None], [fitted[name] for name in fitted[None].classes])


def has_letter(text: str | None) -> bool:
    return bool(text) and (any(c.isalpha() for c in text[:200]) or any(c.isalpha() for c in text))


def predicted_language(frame: DataFrame, model: LanguageModel | None, text: str | Column = "text") -> Column:
    """A struct of ``language`` and ``score`` (0 to 1); texts that are null or without a letter are ``und`` with 0."""
    bound_text_batches(frame.sparkSession)
    shared = frame.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        known, names, scores = shared.value, [], []
        for part in (part for block in text_blocks(texts) for part in trigram_shares(block)) if known else ():
            family, sure = known.families.vote(part)
            name = np.empty(len(part), object)
            for number in np.unique(family):
                rows = family == number
                which, surer = known.members[number].vote(part[rows])
                name[rows] = np.array(known.members[number].classes, object)[which]
                sure[rows] *= surer
            names.extend(name)
            scores.extend(sure)
        if not known:
            names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        for at, text in enumerate(texts):
            if not has_letter(text.as_py()):
                names[at], scores[at] = UNKNOWN, 0.0
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["language", "score"])

    return predict(text)
