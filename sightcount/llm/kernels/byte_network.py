"""A byte-level convolutional network for text classification.

Each chunk passes through a byte embedding, a convolution, global max pooling and a hidden layer to
produce a logit. A text's logit is the mean over its chunks.

The filters are too narrow to detect repeated words, so a byte that continues a repeat of recent
bytes is replaced with a special repeat token, whose embedding is learned like any other.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from sightcount.llm.kernels.arrays import expand_counts
from sightcount.llm.kernels.descent import Weights, optimize_adam, sigmoid

CHUNK_SIZE = 128
_KERNEL_WIDTH = 8
_EMBEDDING_DIM = 8
_NUM_FILTERS = 48
_HIDDEN_DIM = 32
_PADDING, _ECHO, _SYMBOLS = 256, 257, 258
_REPEAT_LOOKBACK = 32

# Minimum overlap between chunks, so every filter window is fully contained in some chunk.
_OVERLAP = _KERNEL_WIDTH
_CHUNKS_PER_BATCH = 32
_TEXTS_PER_STEP = 32
_CHUNKS_PER_STEP = 4


def chunk_starts(
    lengths: np.ndarray, count: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and start offset of evenly spaced chunks.

    Each text gets ``count`` chunks, or enough to cover it if ``count`` is None.
    """
    max_start = np.maximum(lengths - CHUNK_SIZE, 0)
    counts = (
        1 - (-max_start // (CHUNK_SIZE - _OVERLAP))
        if count is None
        else np.full(len(lengths), count)
    )
    text_idx, chunk_idx = expand_counts(counts)
    return text_idx, max_start[text_idx] * chunk_idx // np.maximum(
        counts[text_idx] - 1, 1
    )


def extract_chunks(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Extract ``CHUNK_SIZE`` tokens from each start, marking repeats and padding past the end."""
    positions = starts[:, None] + np.arange(CHUNK_SIZE)
    in_bounds = positions < ends[:, None]
    chunks = np.zeros(positions.shape, np.uint8)
    chunks[in_bounds] = data[positions[in_bounds]]

    byte_ngrams = np.ascontiguousarray(
        sliding_window_view(chunks, 8, 1).view(np.uint64)[..., 0].T
    )
    is_repeat = np.zeros((CHUNK_SIZE, len(chunks)), bool)
    for lag in range(1, _REPEAT_LOOKBACK + 1):
        is_repeat[7 + lag :] |= byte_ngrams[lag:] == byte_ngrams[:-lag]
    return np.where(
        in_bounds, np.where(is_repeat.T, np.int16(_ECHO), chunks), np.int16(_PADDING)
    )


class ByteNetwork:
    """Binary text classifier with about 7,000 parameters, regardless of the training data."""

    def __init__(self, seed: int = 0):
        self._random = np.random.default_rng(seed)
        self.prior_logit = 0.0
        self.weights: Weights = {
            "embedding": self._normal(_SYMBOLS, _EMBEDDING_DIM, scale=0.5),
            "filters": self._normal(
                _KERNEL_WIDTH * _EMBEDDING_DIM, _NUM_FILTERS, scale=0.1
            ),
            "hidden": self._normal(_NUM_FILTERS, _HIDDEN_DIM, scale=0.1),
            "hidden_bias": np.zeros(_HIDDEN_DIM, np.float32),
            "output": np.zeros(_HIDDEN_DIM, np.float32),
        }

    @property
    def is_fitted(self) -> bool:
        """Whether any output weight is nonzero, so that predictions depend on the input."""
        return bool(self.weights["output"].any())

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each text, using chunks that cover all of it."""
        text_idx, starts = chunk_starts(np.diff(offsets))
        starts = starts + offsets[text_idx]
        ends = offsets[text_idx + 1]
        logits = np.empty(len(text_idx))
        for batch_start in range(0, len(text_idx), _CHUNKS_PER_BATCH):
            batch = slice(batch_start, batch_start + _CHUNKS_PER_BATCH)
            pooled = self._responses(
                extract_chunks(data, starts[batch], ends[batch])
            ).max(axis=0)
            logits[batch] = self._hidden(pooled) @ self.weights["output"]
        return sigmoid(
            np.bincount(text_idx, logits) / np.bincount(text_idx) + self.prior_logit
        )

    def fit(self, negatives: np.ndarray, positives: np.ndarray, steps: int) -> None:
        """Train on class-balanced mini-batches from arrays of shape (texts, chunks, tokens)."""
        texts_per_class = _TEXTS_PER_STEP // 2
        labels = np.repeat(np.float32([0, 1]), texts_per_class)

        def compute_batch_gradients() -> Weights:
            texts = [
                self._random.choice(examples, texts_per_class)
                for examples in (negatives, positives)
            ]
            batch = self._random.choice(np.concatenate(texts), _CHUNKS_PER_STEP, axis=1)
            return self.gradients(batch, labels)

        optimize_adam(self.weights, compute_batch_gradients, steps, rate=0.01)

    def gradients(self, texts: np.ndarray, labels: np.ndarray) -> Weights:
        """Compute mean log loss gradients. Only each filter's max-pooled window contributes."""
        weights = self.weights
        chunks = texts.reshape(-1, CHUNK_SIZE)
        chunks_per_text = texts.shape[1]
        activations = self._responses(chunks)
        pooled = activations.max(axis=0)
        hidden = self._hidden(pooled)
        logits = (hidden @ weights["output"]).reshape(-1, chunks_per_text).mean(axis=1)

        grad_logits = np.repeat(sigmoid(logits) - labels, chunks_per_text) / len(chunks)
        grad_hidden = np.outer(grad_logits, weights["output"]) * (1 - hidden**2)
        grad_pooled = grad_hidden @ weights["hidden"].T

        max_positions = (activations == pooled).argmax(axis=0)
        tokens = sliding_window_view(chunks, _KERNEL_WIDTH, 1)[
            np.arange(len(chunks))[:, None], max_positions
        ]
        # Accumulate the gradient for each (token, filter, kernel position).
        flat_idx = (
            tokens.astype(np.intp) * _NUM_FILTERS + np.arange(_NUM_FILTERS)[:, None]
        ) * _KERNEL_WIDTH
        flat_idx = (flat_idx + np.arange(_KERNEL_WIDTH)).ravel()
        grad_by_token = np.bincount(
            flat_idx, np.repeat(grad_pooled, _KERNEL_WIDTH), _SYMBOLS * tokens[0].size
        )
        grad_by_token = grad_by_token.astype(pooled.dtype).reshape(
            -1, _NUM_FILTERS, _KERNEL_WIDTH
        )
        filters = weights["filters"].reshape(
            _KERNEL_WIDTH, _EMBEDDING_DIM, _NUM_FILTERS
        )
        grad_filters = np.einsum(
            "sfw,se->wef", grad_by_token, weights["embedding"], optimize=True
        )
        return {
            "embedding": np.einsum(
                "sfw,wef->se", grad_by_token, filters, optimize=True
            ),
            "filters": grad_filters.reshape(-1, _NUM_FILTERS),
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_logits @ hidden,
        }

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution outputs, with shape (positions, chunks, filters)."""
        embedded = (
            self.weights["embedding"].take(chunks, axis=0).reshape(len(chunks), -1)
        )
        windows = sliding_window_view(embedded, _KERNEL_WIDTH * _EMBEDDING_DIM, 1)[
            :, ::_EMBEDDING_DIM
        ]
        windows = windows.swapaxes(0, 1).reshape(-1, _KERNEL_WIDTH * _EMBEDDING_DIM)
        return (windows @ self.weights["filters"]).reshape(
            -1, len(chunks), _NUM_FILTERS
        )

    def _hidden(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.weights["hidden"] + self.weights["hidden_bias"])

    def _normal(self, *shape: int, scale: float) -> np.ndarray:
        return scale * self._random.standard_normal(shape, np.float32)
