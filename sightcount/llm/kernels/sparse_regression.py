"""Multinomial logistic regression on binary word n-gram features."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sightcount.llm.kernels.arrays import is_run_start
from sightcount.llm.kernels.descent import optimize_adam, softmax
from sightcount.llm.kernels.words import tokenize_alphanumeric

_NGRAM_ORDERS = (1, 2)
_PREFILTER_BITS = 18
_STEPS, _RATE, _WEIGHT_DECAY = 150, 0.3, 1e-5


class Features(NamedTuple):
    """A sparse binary text-by-n-gram matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    texts: int

    def without(self, other: Features) -> Features:
        mask = ~np.isin(
            self.rows << 32 | self.columns, other.rows << 32 | other.columns
        )
        return Features(self.rows[mask], self.columns[mask], self.texts)

    def row_means(self, values: np.ndarray) -> np.ndarray:
        """Return the mean of ``values`` over each row's nonzero columns, or 0 for an empty row."""
        sums = np.bincount(self.rows, values[self.columns], self.texts)
        return sums / np.maximum(np.bincount(self.rows, minlength=self.texts), 1)


class Vocabulary:
    """Maps the word n-grams of a corpus to features. Out-of-vocabulary n-grams are ignored."""

    def __init__(self, texts: pa.Array):
        self.hashes = np.unique(_hash_ngrams(texts)[0])
        self._sieve = np.zeros(2**_PREFILTER_BITS, bool)
        self._sieve[self.hashes >> (64 - _PREFILTER_BITS)] = True

    def features(self, texts: pa.Array) -> Features:
        hashes, rows = _hash_ngrams(texts)
        candidates = np.flatnonzero(
            self._sieve[(hashes >> (64 - _PREFILTER_BITS)).view(np.int64)]
        )
        columns = np.searchsorted(self.hashes[:-1], hashes[candidates])
        in_vocab = self.hashes[columns] == hashes[candidates]
        flat_idx = np.sort(
            rows[candidates[in_vocab]] * len(self.hashes) + columns[in_vocab]
        )
        return Features(
            *np.divmod(flat_idx[is_run_start(flat_idx)], len(self.hashes)), len(texts)
        )


class Classifier:
    """A multinomial logistic regression classifier. Class 0 is the background ("other") class."""

    def __init__(self, vocabulary: Vocabulary, num_classes: int):
        self.vocabulary = vocabulary
        self.weights = np.zeros((len(vocabulary.hashes), num_classes), np.float32)
        self.bias = np.zeros(num_classes, np.float32)

    def fit(self, texts: pa.Array, labels: np.ndarray) -> None:
        features = self.vocabulary.features(texts)
        order = np.argsort(features.columns, kind="stable")
        transposed = Features(
            features.columns[order], features.rows[order], len(self.weights)
        )
        targets = np.eye(len(self.bias), dtype=np.float32)[labels]

        def compute_gradients() -> dict[str, np.ndarray]:
            errors = (self.probabilities(features) - targets) / len(labels)
            decay = _WEIGHT_DECAY * self.weights
            return {
                "weights": _sparse_matmul(transposed, errors) + decay,
                "bias": errors.sum(axis=0),
            }

        optimize_adam(
            {"weights": self.weights, "bias": self.bias},
            compute_gradients,
            _STEPS,
            _RATE,
        )

    def calibrate(self, texts: pa.Array, labels: np.ndarray) -> None:
        """Fit temperature scaling and a class 0 offset on texts held out from ``fit``."""
        logits = (
            _sparse_matmul(self.vocabulary.features(texts), self.weights) + self.bias
        )
        targets = np.eye(len(self.bias))[labels]
        background_mask = np.eye(len(self.bias))[0]
        params = {"scale": np.ones(1), "offset": np.zeros(1)}

        def compute_gradients() -> dict[str, np.ndarray]:
            errors = (
                softmax(logits * params["scale"] + background_mask * params["offset"])
                - targets
            )
            return {"scale": (errors * logits).sum(), "offset": errors[:, 0].sum()}

        optimize_adam(params, compute_gradients, _STEPS, rate=0.02)
        self.weights *= params["scale"]
        self.bias[:] = self.bias * params["scale"] + background_mask * params["offset"]

    def probabilities(self, features: Features) -> np.ndarray:
        return softmax(_sparse_matmul(features, self.weights) + self.bias)


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = tokenize_alphanumeric(texts)
    hashes, rows, _ = zip(*map(words.ngrams, _NGRAM_ORDERS), strict=True)
    return np.concatenate(hashes), np.concatenate(rows)


def _sparse_matmul(sparse: Features, dense: np.ndarray) -> np.ndarray:
    product = np.zeros((sparse.texts, dense.shape[1]), dense.dtype)
    starts = np.flatnonzero(is_run_start(sparse.rows))
    product[sparse.rows[starts]] = np.add.reduceat(
        dense.take(sparse.columns, axis=0), starts
    )
    return product
