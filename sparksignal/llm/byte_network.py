"""A small convolutional classifier for byte windows, with multiple filter widths, max pooling and softmax."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Token ID used to pad a window past the end of its text.
PAD_ID = 256

_WINDOW_BATCH_SIZE = 32


class ByteNetwork:
    """Byte-level CNN whose filters are stored in one weight matrix, zero-padded to the widest filter."""

    def __init__(
        self,
        classes: int,
        widths: Sequence[int],
        filters: int,
        embedding_dim: int = 8,
        seed: int = 42,
    ):
        self._random = np.random.default_rng(seed)
        self.reach = max(widths)
        fan_in = np.repeat(widths, filters) * embedding_dim
        self._in_use = np.arange(self.reach * embedding_dim)[:, None] < fan_in
        weights = {
            "embedding": self._random.normal(size=(PAD_ID + 1, embedding_dim)),
            "filters": self._random.normal(size=self._in_use.shape)
            * self._in_use
            / np.sqrt(fan_in),
            "filter_bias": np.zeros(len(fan_in)),
            "output": self._random.normal(size=(len(fan_in), classes)) / len(fan_in),
            "output_bias": np.zeros(classes),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class log probabilities for each window of token IDs, computed in batches that fit the CPU cache."""
        batches = (
            windows[start : start + _WINDOW_BATCH_SIZE]
            for start in range(0, len(windows), _WINDOW_BATCH_SIZE)
        )
        pooled = np.concatenate(
            [self._convolve(batch)[1].max(axis=0) for batch in batches]
        )
        return self._classify(pooled)[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        patches, feature_maps = self._convolve(windows)
        max_indices = feature_maps.argmax(axis=0)[None]
        features, log_probabilities = self._classify(
            np.take_along_axis(feature_maps, max_indices, axis=0)[0]
        )

        d_logits = np.exp(log_probabilities)
        d_logits[np.arange(len(labels)), labels] -= 1
        d_logits /= len(labels)
        d_pooled = d_logits @ self.weights["output"].T * (features > 0)
        d_feature_maps = np.zeros_like(feature_maps)
        np.put_along_axis(d_feature_maps, max_indices, d_pooled[None], axis=0)
        d_feature_maps = d_feature_maps.reshape(len(patches), -1)

        nonzero_rows = np.flatnonzero(d_feature_maps.any(axis=1))
        token_ids = (
            sliding_window_view(windows.T, self.reach, axis=0)
            .reshape(len(patches), -1)[nonzero_rows]
            .ravel()
        )
        d_embeddings = (
            d_feature_maps[nonzero_rows] @ self.weights["filters"].T
        ).reshape(-1, self.weights["embedding"].shape[1])
        return {
            "embedding": np.column_stack(
                [
                    np.bincount(token_ids, column, PAD_ID + 1)
                    for column in d_embeddings.T
                ]
            ),
            "filters": patches[nonzero_rows].T
            @ d_feature_maps[nonzero_rows]
            * self._in_use,
            "filter_bias": d_pooled.sum(axis=0),
            "output": features.T @ d_logits,
            "output_bias": d_logits.sum(axis=0),
        }

    def fit(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        batch_size: int = 32,
        learning_rate: float = 0.01,
    ) -> None:
        """Train with RMSProp and linear learning rate decay, randomly truncating windows to cover short texts."""
        mean_squared_grads = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        window_size = windows.shape[1]
        for step in range(steps):
            batch_indices = self._random.integers(len(windows), size=batch_size)
            lengths = self._random.integers(
                window_size // 8, 3 * window_size, size=(batch_size, 1)
            )
            truncated_windows = np.where(
                np.arange(window_size) < lengths, windows[batch_indices], PAD_ID
            )
            for name, gradient in self.gradients(
                truncated_windows, labels[batch_indices]
            ).items():
                mean_squared_grads[name] += (
                    gradient**2 - mean_squared_grads[name]
                ) * max(0.01, 1 / (step + 1))
                self.weights[name] -= (
                    learning_rate
                    * (1 - step / steps)
                    * gradient
                    / (np.sqrt(mean_squared_grads[name]) + 1e-8)
                )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return input patches, one row per position and window, and feature maps shaped (position, window, filter)."""
        embeddings = self.weights["embedding"].take(windows, axis=0)
        patch_size = len(self.weights["filters"])
        patches = sliding_window_view(
            embeddings.reshape(len(windows), -1), patch_size, axis=1
        )[:, :: embeddings.shape[2]]
        patches = patches.transpose(1, 0, 2).reshape(-1, patch_size)
        return patches, (patches @ self.weights["filters"]).reshape(
            -1, len(windows), self._in_use.shape[1]
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        return features, log_softmax(
            features @ self.weights["output"] + self.weights["output_bias"]
        )


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Compute the numerically stable log-softmax of each row."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
