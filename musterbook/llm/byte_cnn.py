"""A small convolutional classifier over windows of bytes (Kim, 2014), in NumPy."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW = 128
WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16

_EMBEDDING_DIM = 8
_PAD = 256
_MAX_FILTER_WIDTH = max(WIDTHS)
_BATCH_SIZE = 64
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.01


def extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return one row of bytes per window, padded so that every filter fits at every position."""
    positions = np.arange(WINDOW + _MAX_FILTER_WIDTH - 1)
    windows = data.take(starts[:, None] + positions, mode="clip").astype(np.intp)
    windows[positions >= lengths[:, None]] = _PAD
    return windows


class ByteCnn:
    """A CNN with byte embeddings, filters of several widths, max pooling, ReLU and softmax."""

    def __init__(
        self, n_classes: int, filters_per_width: int = FILTERS_PER_WIDTH, seed: int = 0
    ):
        self._random = np.random.default_rng(seed)
        widths = np.repeat(WIDTHS, filters_per_width)
        # Zero-pad the narrower filters so that all filters run in one matrix multiplication.
        self._mask = (
            np.repeat(np.arange(_MAX_FILTER_WIDTH), _EMBEDDING_DIM)[:, None] < widths
        )
        weights = [
            self._random.normal(0, 1, (_PAD + 1, _EMBEDDING_DIM)),
            self._random.normal(0, 1, self._mask.shape)
            * self._mask
            / np.sqrt(widths * _EMBEDDING_DIM),
            np.zeros(len(widths)),
            self._random.normal(0, 0.01, (len(widths), n_classes)),
            np.zeros(n_classes),
        ]
        self.weights = [param.astype(np.float32) for param in weights]

    def probabilities(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        """Predict class probabilities per window of ``data``, in batches that fit the CPU cache."""
        result = np.empty((len(starts), len(self.weights[-1])))
        for batch_start in range(0, len(starts), _BATCH_SIZE):
            batch = slice(batch_start, batch_start + _BATCH_SIZE)
            _, feature_maps = self._convolve(
                extract_windows(data, starts[batch], lengths[batch])
            )
            result[batch] = self._classify(feature_maps.max(axis=0))[1]
        return result

    def fit(
        self, data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int
    ) -> None:
        """Train with Adam on random windows of the labelled rows, truncating about half of them."""
        first_moments = [np.zeros_like(param) for param in self.weights]
        second_moments = [np.zeros_like(param) for param in self.weights]
        sizes = np.diff(offsets)
        for step in range(1, steps + 1):
            rows = self._random.integers(len(labels), size=_BATCH_SIZE)
            max_lengths = self._random.integers(
                _MAX_FILTER_WIDTH, 2 * WINDOW, size=_BATCH_SIZE
            ).clip(max=WINDOW)
            lengths = np.minimum(sizes[rows], max_lengths)
            starts = offsets[rows] + self._random.integers(sizes[rows] - lengths + 1)
            gradients = self.gradients(
                extract_windows(data, starts, lengths), labels[rows]
            )
            learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
            for param, m, v, gradient in zip(
                self.weights, first_moments, second_moments, gradients
            ):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                scale = np.sqrt(v / (1 - 0.99**step)) + 1e-8
                param -= learning_rate * (
                    m / (1 - 0.9**step) / scale + _WEIGHT_DECAY * param
                )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss for each array in ``weights``."""
        embedding, filters, _, output_weights, _ = self.weights
        patches, feature_maps = self._convolve(windows)
        features, logit_gradient = self._classify(feature_maps.max(axis=0))
        rows = np.arange(len(labels))
        logit_gradient[rows, labels] -= 1
        logit_gradient /= len(labels)
        pooled_gradient = (logit_gradient @ output_weights.T) * (features > 0)
        # Max pooling backpropagates only to each filter's argmax position.
        max_positions = feature_maps.argmax(axis=0)
        filter_gradient = np.einsum(
            "nfk,nf->kf", patches[max_positions, rows[:, None]], pooled_gradient
        )
        patch_bytes = windows[
            rows[:, None, None],
            max_positions[:, :, None] + np.arange(_MAX_FILTER_WIDTH),
        ]
        patch_gradient = (pooled_gradient[:, :, None] * filters.T).reshape(
            -1, _EMBEDDING_DIM
        )
        embedding_gradient = np.stack(
            [
                np.bincount(patch_bytes.ravel(), column, len(embedding))
                for column in patch_gradient.T
            ],
            axis=1,
        )
        return [
            embedding_gradient,
            filter_gradient * self._mask,
            pooled_gradient.sum(axis=0),
            features.T @ logit_gradient,
            logit_gradient.sum(axis=0),
        ]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patches and feature maps, both indexed by position and then window."""
        embedding, filters = self.weights[:2]
        embedded = embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(filters), axis=1)[
            :, ::_EMBEDDING_DIM
        ]
        patches = np.ascontiguousarray(patches.swapaxes(0, 1))
        feature_maps = patches.reshape(-1, len(filters)) @ filters
        return patches, feature_maps.reshape(WINDOW, len(windows), -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bias, output_weights, output_bias = self.weights[2:]
        features = np.maximum(pooled + bias, 0)
        logits = features @ output_weights + output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
