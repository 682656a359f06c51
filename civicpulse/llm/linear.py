"""Sparse logistic regression on hashed features, trained with follow-the-regularised-leader updates."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class SparseLogistic:
    """Probability = sigmoid(bias + sum of the weights of the features present)."""

    weights: np.ndarray
    bias: float

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(margins + self.bias, -40, 40)))


def fit_ftrl(examples: list[np.ndarray], labels: np.ndarray, size: int, *, rate: float = 0.2,
             smooth: float = 1.0, l1: float = 0.5, l2: float = 1.0, epochs: int = 3,
             least: int = 3, seed: int = 7) -> SparseLogistic:
    """Fit on examples given as arrays of distinct feature numbers below ``size``.

    Per coordinate the update keeps the summed gradient z and the summed squared gradient n;
    a weight is non-zero only once |z| exceeds ``l1``, which leaves weak features out.
    Features that occur in fewer than ``least`` examples are not learned at all.
    """
    if examples:
        common = np.bincount(np.concatenate(examples).astype(np.int64), minlength=size) >= least
        examples = [x[common[x]] for x in examples]
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    order = np.random.default_rng(seed)

    def weight(at: np.ndarray) -> np.ndarray:
        lead = z[at]
        # The last coordinate is the bias, which is not held towards zero.
        pull = np.where(at == size, 0.0, l1)
        return np.where(np.abs(lead) <= pull, 0.0,
                        (np.sign(lead) * pull - lead) / ((smooth + np.sqrt(n[at])) / rate + l2))

    for _ in range(epochs):
        for k in order.permutation(len(examples)):
            at = np.append(examples[k], size)
            w = weight(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -40, 40))) - labels[k]
            squared = gradient * gradient
            z[at] += gradient - (np.sqrt(n[at] + squared) - np.sqrt(n[at])) / rate * w
            n[at] += squared
    w = weight(np.arange(size + 1))
    return SparseLogistic(w[:size].astype(np.float32), float(w[size]))
