"""Queries on monthly time series parsed from the ``monthly_file_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparksignal.models.logistic import fit_series_coefficients
from sparksignal.operators import baselines, splits
from sparksignal.operators.series import Series
from sparksignal.operators.supervised import (
    monthly_feature_names,
    monthly_supervised_table,
)
from sparksignal.runtime import repartition_to_cores
from sparksignal.sources.monthly_files import (
    audit_files,
    count_lines_by_month,
    build_month_grid,
    to_monthly_series,
    parse_monthly_lines,
)
from sparksignal.sources.tables import load_table


def _load_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_lines_by_month(
        parse_monthly_lines(
            repartition_to_cores(load_table(spark, data_dir, "monthly_file_lines"))
        )
    )


def _load_monthly_series(spark: SparkSession, data_dir: str) -> Series:
    return to_monthly_series(build_month_grid(_load_month_counts(spark, data_dir)))


def file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed lines, duplicate and missing months, and validation status per file."""
    return audit_files(_load_month_counts(spark, data_dir))


def head_and_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 5 and last 36 months of each series."""
    head_tail_df = splits.head_and_tail(_load_monthly_series(spark, data_dir))
    return head_tail_df.select(
        "file_name", "month", "row_no", "value", "in_head", "in_tail"
    )


def supervised_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lag features, calendar features and next-month direction labels, keeping only complete rows."""
    return monthly_supervised_table(_load_monthly_series(spark, data_dir)).rows(
        "y", *monthly_feature_names(), "y_next", "up"
    )


def scaled_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the features in each walk-forward fold using statistics from that fold's training rows."""
    folds_df = splits.expanding_folds(
        monthly_supervised_table(_load_monthly_series(spark, data_dir))
    )
    scaled_df = splits.standard_scale(
        folds_df, ["file_name", "fold"], monthly_feature_names()
    )
    return scaled_df.select("file_name", "fold", "month", "role", "scaled")


def seasonal_naive_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the seasonal naive baseline (same direction as a year earlier) on the classifier's test rows."""
    scores_df = baselines.seasonal_naive_baseline(
        monthly_supervised_table(_load_monthly_series(spark, data_dir))
    )
    return scores_df.selectExpr(
        "file_name", "n_rows as n_test", "n_up", "n_correct", "accuracy"
    )


def logistic_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one logistic direction model per series on its full history and return the coefficients."""
    return fit_series_coefficients(
        monthly_supervised_table(_load_monthly_series(spark, data_dir)),
        monthly_feature_names(),
        "up",
    )
