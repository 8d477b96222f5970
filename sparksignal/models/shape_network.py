"""Distributed training and inference for the convolutional network."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from sparksignal.functions.arrays import to_list_array, to_matrix
from sparksignal.functions.numeric import argmax_class
from sparksignal.models import convnet
from sparksignal.models.training import Schedule, initial_state, train_steps, weights_of
from sparksignal.operators.splits import SEED
from sparksignal.sources.parameters import Tensors


def score_windows(
    windows_df: DataFrame, channels: Sequence[str], weights: Tensors
) -> DataFrame:
    """Replace the equal-length array columns ``channels`` with the network's ``probabilities`` and ``prediction``.

    Each channel is first standardized to zero mean and unit variance within its window; constant channels become zeros.
    """

    def standardize(*columns: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        inputs = np.stack([to_matrix(values) for values in columns], axis=2)
        has_variance = np.ptp(inputs, axis=1, keepdims=True) > 0
        centered = inputs - inputs.mean(axis=1, keepdims=True)
        inputs = centered / np.where(
            has_variance, inputs.std(axis=1, keepdims=True), np.inf
        )
        return inputs.reshape(-1, len(columns)), np.full(*inputs.shape[:2])

    return _score(windows_df, channels, weights, standardize)


def score_paths(paths: DataFrame, weights: Tensors) -> DataFrame:
    """Replace variable-length ``inputs`` with ``probabilities`` and ``prediction`` using :func:`train_network` weights."""
    return _score(paths, ["inputs"], weights, _flatten_paths)


def train_network(
    examples_df: DataFrame,
    key: str,
    classes: int,
    epochs: int = 6,
    learning_rate: float = 0.002,
    batch_size: int = 32,
) -> Tensors:
    """Train on single-channel, variable-length ``inputs`` and their ``label``, averaging across shards every epoch."""

    def compute_gradients(
        weights: Tensors, inputs: pa.Array, labels: np.ndarray
    ) -> tuple[float, Tensors]:
        return convnet.gradients(weights, *_flatten_paths(inputs), labels)

    schedule = Schedule.of(examples_df, key, epochs, batch_size)
    state = initial_state(convnet.init_weights(1, classes, SEED))
    steps_per_epoch = max(1, schedule.steps // epochs)
    for start in range(0, schedule.steps, steps_per_epoch):
        state, _ = train_steps(
            schedule,
            range(start, start + steps_per_epoch),
            state,
            compute_gradients,
            learning_rate,
        )
    return weights_of(state)


def _flatten_paths(paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each path.

    Values are transformed with ``asinh`` so that one outlier path cannot dominate the batch statistics.
    """
    return (
        np.arcsinh(paths.flatten().to_numpy()).astype(np.float32)[:, None],
        paths.value_lengths().to_numpy(),
    )


def _score(
    df: DataFrame, columns: Sequence[str], weights: Tensors, preprocess: Callable
) -> DataFrame:
    weights_bc = df.sparkSession.sparkContext.broadcast(weights)

    def predict_batch(*arrays):
        return to_list_array(
            convnet.predict_proba(weights_bc.value, *preprocess(*arrays))
        )

    scored_df = df.withColumn(
        "probabilities", arrow_udf(predict_batch, "array<double>")(*columns)
    )
    return scored_df.withColumn("prediction", argmax_class("probabilities")).drop(
        *columns
    )
