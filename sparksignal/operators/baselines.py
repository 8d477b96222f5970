"""Naive baselines that provide a hold-out accuracy benchmark for trained models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sparksignal.functions.numeric import flag
from sparksignal.operators.labels import label_next_direction
from sparksignal.operators.metrics import accuracy
from sparksignal.operators.rolling import add_lags
from sparksignal.operators.series import Series
from sparksignal.operators.splits import (
    TEST,
    chronological_split,
    has_role,
    walk_forward_blocks,
)


def momentum_baseline(
    prices: Series, periods: int = 5, train_fraction: float = 0.8
) -> DataFrame:
    """Compute per-series test accuracy of predicting that the next bar continues the trend of the last ``periods``."""
    prices = add_lags(
        prices.forward_fill({"last_close": col("close")}),
        "last_close",
        {"earlier_close": periods},
    )
    predictions = (
        label_next_direction(prices, "close", "next_close")
        .where(col("label_known") & col("earlier_close").isNotNull())
        .with_columns({"prediction": flag(col("last_close") > col("earlier_close"))})
        .keep("label", "prediction")
    )
    return accuracy(
        chronological_split(predictions, train_fraction).where(has_role(TEST)),
        prices.keys,
    )


def seasonal_naive_baseline(
    series: Series, season_length: int = 12, folds: int = 5
) -> DataFrame:
    """Compute per-series walk-forward test accuracy of predicting the same direction as one season earlier."""
    test_df = walk_forward_blocks(series, folds).where("tested_in > 0")
    eval_cols = {
        "label": col("up"),
        "prediction": flag(col(f"lag{season_length - 1}") > col(f"lag{season_length}")),
    }
    return accuracy(
        test_df.withColumns(eval_cols), series.keys, F.sum("up").alias("n_up")
    )
