"""Toxicity: a classifier chain over toxicity categories.

The categories have an order. Each has a logistic regression on hashed words and word
beginnings; from the second on, a model also sees the probabilities of the categories
before it. In training those come from models that never saw the document (out-of-fold),
so that a later model learns how far an earlier one can be trusted on new texts.

Null and empty texts have no features and get the probabilities of the biases alone.
A category without a single positive example, as when there are no labels at all, can't be
learned: its probability is 0 for every text, so nothing counts as toxic.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.batches import bound_text_batches
from civicpulse.llm.byte_text import TextBlock, classes, text_blocks
from civicpulse.llm.linear import SparseLogistic, fit_ftrl
from civicpulse.llm.quality import distinct_features
from civicpulse.llm.sampling import about

FEATURE_BITS = 20
TRAINING_ROWS = 9_000
FOLDS = 3
# Word beginnings, in bytes, that stand for a word's stem in any inflection.
STEMS = (4, 5)
# Earlier probabilities enter a later model as one of so many levels.
LEVELS = 10

_LETTERS = classes(letter=bytes(c for c in range(256) if c >= 128 or chr(c).isalpha()))
_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)


@dataclass
class ToxicityModel:
    categories: tuple[str, ...]
    links: list[SparseLogistic]


def word_features(texts: pa.Array, bits: int = FEATURE_BITS) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For each block of texts: feature numbers, the text each belongs to, and the count of texts."""
    for block in text_blocks(texts):
        words = TextBlock(_LOWER[block.data], block.bounds).runs(_LETTERS)
        found = [words.hashes(), *(words.hashes(n) + np.uint64(n << 40) for n in STEMS)]
        yield ((np.concatenate(found) >> np.uint64(64 - bits)).astype(np.int64),
               np.tile(words.owners(), len(found)), len(block))


def _level(probabilities: np.ndarray, link: int, size: int) -> np.ndarray:
    """The feature that tells a later model the probability of category number ``link``."""
    return size + link * LEVELS + np.minimum((probabilities * LEVELS).astype(np.int64), LEVELS - 1)


def fit_chain(examples: list[np.ndarray], labels: np.ndarray, categories: Sequence[str],
              bits: int = FEATURE_BITS, folds: int = FOLDS) -> ToxicityModel:
    """``labels`` has a row for each example and a column for each category, in chain order."""
    size, links = 1 << bits, []
    width = size + LEVELS * len(categories)
    for link in range(len(categories)):
        target = labels[:, link]
        if not target.any():
            links.append(SparseLogistic(np.zeros(width, np.float32), -np.inf))
            continue
        links.append(fit_ftrl(examples, target, width))
        if link + 1 < len(categories):
            unseen = np.zeros(len(examples))
            for fold in range(folds):
                held = np.arange(fold, len(examples), folds)
                rest = np.setdiff1d(np.arange(len(examples)), held)
                model = fit_ftrl([examples[i] for i in rest], target[rest], width)
                unseen[held] = model.probabilities(np.array([model.weights[examples[i]].sum() for i in held]))
            examples = [np.append(x, at) for x, at in zip(examples, _level(unseen, link, size))]
    return ToxicityModel(tuple(categories), links)


def chain_probabilities(blocks: Iterator[tuple[np.ndarray, np.ndarray, int]], model: ToxicityModel) -> np.ndarray:
    """A row for each text and a column for each category."""
    size = len(model.links[0].weights) - LEVELS * len(model.links)
    used = np.any([link.weights[:size] != 0 for link in model.links], axis=0)
    out = [np.empty((0, len(model.links)))]
    for found, owner, count in blocks:
        kept = used[found]
        keys = np.unique(owner[kept] * size + found[kept])
        owner, found = keys // size, keys % size
        rows, levels = np.empty((count, len(model.links))), []
        for number, link in enumerate(model.links):
            margin = np.bincount(owner, link.weights[found], count) + sum(link.weights[at] for at in levels)
            rows[:, number] = link.probabilities(margin)
            levels.append(_level(rows[:, number], number, size))
        out.append(rows)
    return np.concatenate(out)


def train_toxicity_model(labelled: DataFrame, categories: Sequence[str], text: str = "text", key: str = "doc_id",
                         training_rows: int = TRAINING_ROWS, bits: int = FEATURE_BITS) -> ToxicityModel:
    """Fit the chain on about ``training_rows`` rows; ``categories`` name 0/1 columns, rows with a null in one are left out."""
    bound_text_batches(labelled.sparkSession)
    for name in categories:
        labelled = labelled.where(F.col(name).isNotNull())
    sample = about(labelled.select(key, text, *categories), key, training_rows)

    def featurise(batches):
        for batch in batches:
            parts = [x.astype(np.uint32).tobytes() for x in distinct_features(word_features(batch.column(1), bits), 1 << bits)]
            marks = np.column_stack([batch.column(2 + i).cast(pa.float64()).to_numpy() for i in range(len(categories))])
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary()), pa.array(marks.tolist(), pa.list_(pa.float64())),
                                              batch.column(0).cast(pa.string())], ["found", "labels", "key"])

    rows = sample.mapInArrow(featurise, "found binary, labels array<double>, key string").toArrow().sort_by("key")
    examples = [np.frombuffer(x, np.uint32).astype(np.int64) for x in rows["found"].to_pylist()]
    labels = np.array(rows["labels"].to_pylist(), float).reshape(len(examples), len(categories))
    return fit_chain(examples, labels, categories, bits)


def toxicity_probabilities(frame: DataFrame, model: ToxicityModel, text: str | Column = "text") -> Column:
    """A struct with the probability of each category, as a column of ``frame``."""
    bound_text_batches(frame.sparkSession)
    shared = frame.sparkSession.sparkContext.broadcast(model)
    bits = (len(model.links[0].weights) - LEVELS * len(model.links)).bit_length() - 1
    names = model.categories

    @F.arrow_udf(", ".join(f"`{name}` double" for name in names))
    def probabilities(texts: pa.Array) -> pa.Array:
        rows = chain_probabilities(word_features(texts, bits), shared.value)
        return pa.StructArray.from_arrays([pa.array(x) for x in rows.T], list(names))

    return probabilities(text)
