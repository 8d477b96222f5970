"""A convolutional classifier of multi-channel sequences, as run inside tasks.

Three unpadded convolutions, each followed by ReLU and batch normalisation, with max pooling by two after the
second; then the mean over steps and a softmax layer. The input needs at least ``MIN_STEPS`` steps.

The sequences of a batch lie end to end as ``(steps, channels)``, so each keeps its own length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from sparksignal.models import layers
from sparksignal.sources.parameters import Tensors

# Filters and width of each convolution, by layer number.
CONV_LAYERS = {1: (64, 3), 2: (128, 5), 3: (256, 7)}
POOLED_LAYER = 2
MIN_STEPS = 20
# Added to the variance in batch normalisation.
NORM_EPSILON = 0.001

_PER_FILTER_INIT = {
    "conv{}.bias": 0,
    "norm{}.gamma": 1,
    "norm{}.beta": 0,
    "norm{}.mean": 0,
    "norm{}.variance": 1,
}
TENSOR_NAMES = (
    *(
        name.format(layer)
        for layer in CONV_LAYERS
        for name in ("conv{}.kernel", *_PER_FILTER_INIT)
    ),
    "dense.kernel",
    "dense.bias",
)
# The weight of each training example in the running statistics.
_NORM_MOMENTUM = 0.005
_SCORING_BATCH_SIZE = 64


class _LayerCache(NamedTuple):
    """What a layer keeps from the forward pass for the backward pass."""

    starts: np.ndarray
    patches: np.ndarray
    active: np.ndarray
    standardised: np.ndarray
    deviation: np.ndarray
    outputs: np.ndarray
    lengths: np.ndarray


def init_weights(channels: int, classes: int, seed: int) -> Tensors:
    """An untrained network."""
    random, weights = np.random.default_rng(seed), {}
    for layer, (filters, width) in CONV_LAYERS.items():
        weights[f"conv{layer}.kernel"] = layers.initial_kernel(
            random, width, channels, filters
        )
        weights |= {
            name.format(layer): np.full(filters, start, np.float32)
            for name, start in _PER_FILTER_INIT.items()
        }
        channels = filters
    weights["dense.kernel"] = layers.initial_kernel(random, channels, classes)
    weights["dense.bias"] = np.zeros(classes, np.float32)
    return weights


def predict_proba(
    weights: Tensors, steps: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Class probabilities for sequences of these lengths."""
    cuts = np.arange(_SCORING_BATCH_SIZE, len(lengths), _SCORING_BATCH_SIZE)
    batches = zip(
        np.split(steps, np.cumsum(lengths)[cuts - 1]), np.split(lengths, cuts)
    )
    means = np.concatenate(
        [_forward(weights, *batch, training=False)[0] for batch in batches],
        dtype=np.float64,
    )
    return layers.softmax(layers.dense(weights, "dense", means))


def gradients(
    weights: Tensors, steps: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> tuple[float, Tensors]:
    """A batch's mean log loss and its gradients. The running statistics in ``weights`` move towards the batch's."""
    means, traces = _forward(weights, steps, lengths, training=True)
    loss, errors = layers.cross_entropy(layers.dense(weights, "dense", means), labels)
    flow, found = layers.dense_gradients(weights, "dense", means, errors)
    lengths = traces[len(CONV_LAYERS)].lengths
    flow = np.repeat(flow / lengths[:, None].astype(flow.dtype), lengths, axis=0)
    for layer, trace in reversed(traces.items()):
        if layer == POOLED_LAYER:
            flow = _max_pool_backward(trace, flow)
        shift = flow.sum(axis=0)
        stretch = np.multiply(flow, trace.standardised, out=trace.outputs).sum(axis=0)
        found[f"norm{layer}.beta"], found[f"norm{layer}.gamma"] = shift, stretch
        through_statistics = np.multiply(
            trace.standardised, stretch, out=trace.standardised
        )
        through_statistics += shift
        through_statistics *= _step_weights(trace.lengths, flow.dtype)[:, None]
        flow -= through_statistics
        flow *= trace.active
        flow *= weights[f"norm{layer}.gamma"] / trace.deviation
        kernel = weights[f"conv{layer}.kernel"]
        found[f"conv{layer}.kernel"] = (trace.patches.T @ flow).reshape(kernel.shape)
        found[f"conv{layer}.bias"] = flow.sum(axis=0)
        if layer > min(CONV_LAYERS):
            flow = _conv_input_gradient(trace, kernel, flow)
    return loss, found


def _forward(
    weights: Tensors, values: np.ndarray, lengths: np.ndarray, training: bool
) -> tuple[np.ndarray, dict[int, _LayerCache]]:
    """Each sequence's mean of the last layer's outputs and, in training, what the backward pass needs."""
    traces = {}
    for layer in CONV_LAYERS:
        width, channels, filters = weights[f"conv{layer}.kernel"].shape
        starts, lengths = _window_starts(lengths, width, stride=1)
        patches = sliding_window_view(values.ravel(), width * channels)[
            starts * channels
        ]
        values = patches @ weights[f"conv{layer}.kernel"].reshape(-1, filters)
        values += weights[f"conv{layer}.bias"]
        np.maximum(values, np.zeros(filters, values.dtype), out=values)
        mean, variance = running = (
            weights[f"norm{layer}.mean"],
            weights[f"norm{layer}.variance"],
        )
        if training:
            shares = _step_weights(lengths, values.dtype)
            active = values > 0
            mean = shares @ values
        values -= mean
        outputs = values
        if training:
            outputs = np.square(values)
            variance = shares @ outputs
            for statistic, observed in zip(running, (mean, variance)):
                statistic += (1 - (1 - _NORM_MOMENTUM) ** len(lengths)) * (
                    observed - statistic
                )
        deviation = np.sqrt(variance + NORM_EPSILON)
        values /= deviation
        np.multiply(values, weights[f"norm{layer}.gamma"], out=outputs)
        outputs += weights[f"norm{layer}.beta"]
        if training:
            traces[layer] = _LayerCache(
                starts, patches, active, values, deviation, outputs, lengths
            )
        values = outputs
        if layer == POOLED_LAYER:
            pairs, lengths = _window_starts(lengths, 2, stride=2)
            values = outputs[pairs]
            np.maximum(values, outputs[pairs + 1], out=values)
    return (
        np.stack(
            [own.mean(axis=0) for own in np.split(values, np.cumsum(lengths)[:-1])]
        ),
        traces,
    )


def _conv_input_gradient(
    trace: _LayerCache, kernel: np.ndarray, upstream: np.ndarray
) -> np.ndarray:
    """The gradient of a convolution's inputs: each step adds up that of the patches it is in."""
    width, channels, _ = kernel.shape
    downstream, part = np.zeros((2, trace.starts[-1] + width, channels), upstream.dtype)
    of_patches = np.matmul(
        upstream, kernel.reshape(width * channels, -1).T, out=trace.patches
    )
    for offset, own in enumerate(np.split(of_patches, width, axis=1)):
        part[trace.starts] = own
        downstream[offset:] += part[: len(part) - offset]
    return downstream


def _window_starts(
    lengths: np.ndarray, width: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of ``width`` steps start that lie within one sequence, and how many each sequence has."""
    counts = (lengths - width) // stride + 1
    unused = lengths - stride * counts
    return (
        stride * np.arange(counts.sum())
        + np.repeat(np.cumsum(unused) - unused, counts),
        counts,
    )


def _step_weights(lengths: np.ndarray, kind: np.dtype) -> np.ndarray:
    """Each step's weight in a batch's statistics. Sequences count equally, so a very long one doesn't swamp them."""
    return np.repeat(1 / (lengths * len(lengths)), lengths).astype(kind)


def _max_pool_backward(trace: _LayerCache, upstream: np.ndarray) -> np.ndarray:
    """Send each pair's gradient to the step that held the maximum."""
    pairs = _window_starts(trace.lengths, 2, stride=2)[0]
    downstream = np.zeros_like(trace.outputs)
    first_won = trace.outputs[pairs] >= trace.outputs[pairs + 1]
    downstream[pairs], downstream[pairs + 1] = (
        upstream * first_won,
        upstream * ~first_won,
    )
    return downstream
