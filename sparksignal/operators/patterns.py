"""Sliding-window search for library patterns in price histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from sparksignal.functions.distances import DistanceMeasure, DynamicTimeWarping
from sparksignal.functions.numeric import evaluate_once
from sparksignal.operators.matching import SearchSpec, find_nearest_matches
from sparksignal.operators.rolling import strided_windows
from sparksignal.operators.series import Series


def scan_for_patterns(
    prices: Series,
    shapes: DataFrame,
    max_distance: float,
    window_size: int = 60,
    stride: int = 20,
    measure: DistanceMeasure = DynamicTimeWarping(),
) -> DataFrame:
    """Match each z-normalised window of closes to its nearest shape, keeping only matches within ``max_distance``."""
    stddev_sql = f"sqrt(aggregate(points, 0D, (total, x) -> total + (x - mean) * (x - mean)) / {window_size})"
    windows = (
        strided_windows(prices, {"points": "close"}, window_size, stride)
        .where("array_min(points) < array_max(points)")
        .withColumn(
            "mean",
            evaluate_once(
                expr(f"aggregate(points, 0D, (total, x) -> total + x) / {window_size}")
            ),
        )
        .withColumn("deviation", evaluate_once(expr(stddev_sql)))
        .withColumn(
            "points", expr("transform(points, x -> try_divide(x - mean, deviation))")
        )
        .drop("mean", "deviation")
    )
    matches_df = find_nearest_matches(
        windows,
        shapes,
        SearchSpec({"matches": measure}, nearest=1, within=max_distance),
    )
    return matches_df.select(*prices.keys, "start_ts", "end_ts", inline("matches"))
