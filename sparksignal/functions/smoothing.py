"""Exponentially weighted moving averages (EWMA), and MACD over short windows of closing prices."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import arrow_udf
from pyspark.sql.internal import InternalFunction

from sparksignal.functions.arrays import to_matrix

# Weights under this threshold, fourteen orders of magnitude below double precision, can be ignored.
_NEGLIGIBLE_WEIGHT = 1e-30


@dataclass(frozen=True)
class MacdSpans:
    """EWMA spans for the fast and slow averages of the closing price, and for the signal line."""

    fast: float = 12
    slow: float = 26
    signal: float = 9


def decay_factor(span: float) -> float:
    """Return the per-row weight decay factor (``1 - alpha``) for the given span."""
    if span < 1:
        raise ValueError(f"A span must be at least 1, not {span}.")
    return 1 - 2 / (span + 1)


def decay_horizon(span: float) -> int:
    """Return the number of rows after which a value's weight is negligible."""
    return (
        math.ceil(math.log(_NEGLIGIBLE_WEIGHT, decay_factor(span)))
        if decay_factor(span)
        else 0
    )


def ewm_mean(value: Column, span: float, window: WindowSpec) -> Column:
    """Compute the normalised exponentially weighted mean from the start of the partition to the current row.

    Uses the internal window function behind ``ewm`` in the pandas API on Spark, which has no public DataFrame
    equivalent. It evaluates the recurrence in the JVM in a single pass, whereas a closed form built from public
    functions needs two extra sorts per mean.
    """
    expanding_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return InternalFunction.ewm(value, 1 - decay_factor(span), False).over(
        expanding_window
    )


def window_macd(
    closes: Column, window_size: int, spans: MacdSpans = MacdSpans()
) -> Column:
    """Compute the latest ``macd`` and ``macd_signal``, treating each array of closing prices as a complete series.

    Missing prices are represented as NaN, and arrays whose length is not ``window_size`` yield NULLs. Each row needs
    the EWMAs at every step of its own window, and matrix multiplication over an Arrow batch computes them several
    times faster than Spark's ``aggregate``.
    """
    lags = np.arange(window_size) - np.arange(window_size)[:, None]
    fast, slow, signal = (
        np.triu(decay_factor(span) ** np.abs(lags))
        for span in (spans.fast, spans.slow, spans.signal)
    )

    def compute_ewma(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
        valid_mask = ~np.isnan(values)
        with np.errstate(invalid="ignore"):
            return np.where(valid_mask, values, 0) @ weights / (valid_mask @ weights)

    def compute_latest_macd(windows):
        is_complete = windows.value_lengths().fill_null(0).to_numpy() == window_size
        values = np.full((len(windows), window_size), np.nan)
        values[is_complete] = to_matrix(windows.filter(is_complete), window_size)
        macd = compute_ewma(values, fast) - compute_ewma(values, slow)
        results = [
            pa.array(result, from_pandas=True)
            for result in (macd[:, -1], compute_ewma(macd, signal[:, -1]))
        ]
        return pa.StructArray.from_arrays(results, ["macd", "macd_signal"])

    return arrow_udf(compute_latest_macd, "macd double, macd_signal double")(closes)
