"""Quality classifier: logistic regression on hashed word n-grams, scored as sparse dot products.

A text is cut into tokens: runs of letters, digits and non-ASCII characters, and runs of
punctuation. Its features are the distinct tokens and pairs of neighbouring tokens, hashed
into a fixed number of slots. A pair is hashed by the difference of its tokens' hashes, so
that every immediate repetition of a token, whichever it is, is one and the same feature.

Null and empty texts have no features; their probability is that of the bias alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.batches import bound_text_batches
from civicpulse.llm.byte_text import WHITESPACE, classes, mixed, text_blocks
from civicpulse.llm.linear import SparseLogistic, fit_ftrl
from civicpulse.llm.sampling import about

FEATURE_BITS = 20
TRAINING_ROWS = 8_000

_PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_TOKENS = classes(word=bytes(set(range(256)) - set(WHITESPACE) - set(_PUNCTUATION)), mark=_PUNCTUATION)


def token_features(texts: pa.Array, bits: int = FEATURE_BITS) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For each block of texts: feature numbers, the text each belongs to, and the count of texts."""
    for block in text_blocks(texts):
        tokens = block.runs(_TOKENS)
        one, owner = tokens.hashes(), tokens.owners()
        inside = owner[1:] == owner[:-1]
        two = mixed(one[1:] - one[:-1])[inside]
        found = np.concatenate([one, two]) >> np.uint64(64 - bits)
        yield found.astype(np.int64), np.concatenate([owner, owner[1:][inside]]), len(block)


def distinct_features(blocks: Iterator[tuple[np.ndarray, np.ndarray, int]], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct feature numbers of each text."""
    for found, owner, count in blocks:
        keys = np.unique(owner * size + found)
        for part in np.split(keys % size, np.searchsorted(keys, np.arange(1, count) * size)):
            yield part


def margins(blocks: Iterator[tuple[np.ndarray, np.ndarray, int]], weights: np.ndarray) -> np.ndarray:
    """The summed weights of each text's distinct features."""
    out = []
    used = weights != 0
    for found, owner, count in blocks:
        kept = used[found]
        keys = np.unique(owner[kept] * len(weights) + found[kept])
        out.append(np.bincount(keys // len(weights), weights[keys % len(weights)], count))
    return np.concatenate(out) if out else np.empty(0)


def train_quality_model(labelled: DataFrame, text: str = "text", label: str = "label", key: str = "doc_id",
                        training_rows: int = TRAINING_ROWS, bits: int = FEATURE_BITS) -> SparseLogistic:
    """Fit on about ``training_rows`` rows of ``labelled`` whose 0/1 label is not null.

    Features are computed where the texts lie; only feature numbers of the bounded sample
    reach the driver. Without any labelled row every text gets probability 0.5.
    """
    bound_text_batches(labelled.sparkSession)
    sample = about(labelled.where(F.col(label).isNotNull()).select(key, text, label), key, training_rows)

    def featurise(batches):
        for batch in batches:
            parts = [x.astype(np.uint32).tobytes() for x in distinct_features(token_features(batch.column(1), bits), 1 << bits)]
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary()), batch.column(2).cast(pa.float64()), batch.column(0).cast(pa.string())],
                                             ["found", "label", "key"])

    rows = sample.mapInArrow(featurise, "found binary, label double, key string").toArrow().sort_by("key")
    examples = [np.frombuffer(x, np.uint32).astype(np.int64) for x in rows["found"].to_pylist()]
    return fit_ftrl(examples, rows["label"].to_numpy(), 1 << bits)


def quality_probability(frame: DataFrame, model: SparseLogistic, text: str | Column = "text") -> Column:
    """The probability that a text is of good quality, as a column of ``frame``."""
    bound_text_batches(frame.sparkSession)
    shared = frame.sparkSession.sparkContext.broadcast(model)
    bits = len(model.weights).bit_length() - 1

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        known = shared.value
        return pa.array(known.probabilities(margins(token_features(texts, bits), known.weights)))

    return probability(text)
