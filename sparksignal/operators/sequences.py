"""Feature extraction for short sequences, stored one per row in the ``points`` array. No operator here shuffles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, expr, lit, size

from sparksignal.functions.arrays import group_by_length, to_list_array
from sparksignal.functions.numeric import Moments, evaluate_once

TIME_DOMAIN_FEATURES = ("n", "mean", "variance", "skewness", "kurtosis")
SHAPE_FEATURES = ("n_peaks", "n_troughs", "n_crossings")
FREQUENCIES = 8
# Chart pattern names, in label order.
SHAPES = ("rally", "slide", "dip", "peak", "double bottom", "head and shoulders")

# Center on the first point so that the mean of a constant sequence is exact.
_MEAN_EXPR = "points[0] + aggregate(points, 0D, (total, x) -> total + (x - points[0])) / size(points)"
# Points within this distance of the mean are ignored when counting crossings.
_MEAN_CROSSING_TOLERANCE = 1e-9


def pack_sequence(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Replace ``value_cols`` with a ``points`` array, preserving their order and values."""
    return df.withColumn("points", array(*value_cols)).drop(*value_cols)


def union_classes(dfs_by_label: Mapping[int, DataFrame]) -> DataFrame:
    """Union the per-class DataFrames, tagging each with its ``label``. Duplicates are preserved."""
    return reduce(
        DataFrame.unionByName,
        [df.withColumn("label", lit(label)) for label, df in dfs_by_label.items()],
    )


def filter_valid_sequences(df: DataFrame) -> DataFrame:
    """Keep rows whose ``points`` array is non-null, non-empty and contains only finite values."""
    return df.where("size(points) > 0 and forall(points, x -> abs(x) < double('inf'))")


def time_domain_features(df: DataFrame) -> DataFrame:
    """Add the ``TIME_DOMAIN_FEATURES``. A moment is NULL if the sequence is too short to compute it."""
    central_moments = {
        f"_m{power}": expr(
            f"aggregate(points, 0D, (total, x) -> total + {'*'.join(['(x - mean)'] * power)}) / n"
        )
        for power in (2, 3, 4)
    }
    moments = Moments(*map(col, ("n", "mean", *central_moments)))
    statistics = {
        "variance": moments.variance(),
        "skewness": moments.skewness(),
        "kurtosis": moments.kurtosis(0.0),
    }
    df = df.withColumn("n", size("points")).withColumn(
        "mean", evaluate_once(expr(_MEAN_EXPR))
    )
    return (
        df.withColumns(central_moments).withColumns(statistics).drop(*central_moments)
    )


def spectral_features(df: DataFrame, n_frequencies: int = FREQUENCIES) -> DataFrame:
    """Add ``spectrum``: the first Fourier coefficients, up to the Nyquist frequency, as ``(k, re, im, power)``."""

    def compute_fft(points):
        coefficients = np.zeros((len(points), n_frequencies), complex)
        for row_indices, matrix in group_by_length(points):
            group_coefficients = np.fft.rfft(matrix)[:, :n_frequencies]
            coefficients[row_indices, : group_coefficients.shape[1]] = (
                group_coefficients
            )
        return pa.StructArray.from_arrays(
            [to_list_array(coefficients.real), to_list_array(coefficients.imag)],
            ["re", "im"],
        )

    valid_coefficients = (
        "slice(arrays_zip(_fourier.re, _fourier.im), 1, int(size(points) div 2) + 1)"
    )
    with_power = "(c, k) -> struct(k as k, c.re as re, c.im as im, (c.re * c.re + c.im * c.im) / size(points) as power)"
    return (
        df.withColumn(
            "_fourier",
            arrow_udf(compute_fft, "re array<double>, im array<double>")("points"),
        )
        .withColumn(
            "spectrum",
            evaluate_once(expr(f"transform({valid_coefficients}, {with_power})")),
        )
        .drop("_fourier")
    )


def shape_features(df: DataFrame) -> DataFrame:
    """Add the counts of strict peaks, strict troughs and mean crossings."""

    def count_extrema(comparison_op: str) -> str:
        return f"size(filter(points, (x, t) -> x {comparison_op} get(points, t - 1) and x {comparison_op} get(points, t + 1)))"

    above_mean_expr = f"transform(filter(points, x -> abs(x - _level) > {_MEAN_CROSSING_TOLERANCE}), x -> x > _level)"
    counts = {
        "n_peaks": expr(count_extrema(">")),
        "n_troughs": expr(count_extrema("<")),
        "n_crossings": expr(
            "size(filter(_above, (side, t) -> side != get(_above, t - 1)))"
        ),
    }
    df = df.withColumn("_level", evaluate_once(expr(_MEAN_EXPR))).withColumn(
        "_above", evaluate_once(expr(above_mean_expr))
    )
    return df.withColumns(counts).drop("_level", "_above")


def feature_matrix(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add time-domain, spectral and shape features as scalar columns.

    Returns the DataFrame and the feature names. Frequencies that a sequence is too short for are filled with 0.
    """
    spectral_cols = {
        f"{component}_{k}": expr(f"coalesce(get(spectrum, {k}).{component}, 0)")
        for k in range(FREQUENCIES)
        for component in ("re", "im", "power")
    }
    features_df = (
        spectral_features(shape_features(time_domain_features(df)))
        .withColumns(spectral_cols)
        .drop("spectrum")
    )
    return features_df, [*TIME_DOMAIN_FEATURES, *spectral_cols, *SHAPE_FEATURES]
