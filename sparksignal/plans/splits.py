"""Queries for lag features, train/test splits and baseline evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparksignal.operators import baselines, metrics, splits, supervised
from sparksignal.operators.bars import BAR_KEY, price_series
from sparksignal.operators.labels import HORIZON
from sparksignal.operators.samples import two_class_samples
from sparksignal.operators.series import Series
from sparksignal.sources.tables import load_table

# Boundaries of the four test quarters used by the calendar folds.
TEST_QUARTERS = ("2024-01-01", "2024-04-01", "2024-07-01", "2024-10-01", "2025-01-01")


def _load_lag_features(spark: SparkSession, input_dir: str) -> Series:
    return supervised.lag_feature_table(
        supervised.build_walk_series(load_table(spark, input_dir, "walk_points"))
    )


def lag_feature_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute seven lag, difference and rolling features and the next-step target for each observation."""
    return _load_lag_features(spark, input_dir).rows(
        "value", *supervised.LAG_FEATURES, "target"
    )


def chronological_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign the first 80% of each series' feature rows to the training set and the rest to the test set."""
    return splits.chronological_split(
        _load_lag_features(spark, input_dir).keep()
    ).select("series_id", "idx", "row_no", "role")


def split_class_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the row count and class balance of each series, per split and overall."""
    split_df = splits.chronological_split(
        _load_lag_features(spark, input_dir).keep("target")
    ).withColumnRenamed("target", "label")
    return metrics.split_summary(split_df, ["series_id"], supervised.LAG_FEATURES)


def blocked_folds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Divide each series into five disjoint, contiguous blocks and split each block chronologically."""
    series = supervised.build_walk_series(load_table(spark, input_dir, "walk_points"))
    return splits.blocked_folds(series).select("series_id", "idx", "fold", "role")


def expanding_folds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build five walk-forward folds of each symbol's bars with an expanding training window."""
    return splits.expanding_folds(
        price_series(load_table(spark, input_dir, "bars"))
    ).select(*BAR_KEY, "fold", "role")


def calendar_folds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build quarterly folds shared by all symbols, with a train/test gap to prevent market-state label leakage."""
    return splits.calendar_folds(
        price_series(load_table(spark, input_dir, "bars")), TEST_QUARTERS, gap=HORIZON
    )


def random_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign a reproducible random 20% of the labelled samples to the test set."""
    samples_df = two_class_samples(load_table(spark, input_dir, "sample_rows"))
    return splits.random_split(samples_df.select("sample_id", "label"), "sample_id")


def momentum_baseline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the next-bar directional accuracy of five-bar momentum on the last 20% of each symbol's bars."""
    scores_df = baselines.momentum_baseline(
        price_series(load_table(spark, input_dir, "bars"), "close")
    )
    return scores_df.withColumnRenamed("n_rows", "n_test")
