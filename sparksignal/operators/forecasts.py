"""Evaluation of logged forecasts against realised price moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from sparksignal.functions.numeric import (
    all_not_null,
    flag,
    positive_or_null,
    probability_or_null,
    threshold_predict,
)
from sparksignal.operators.bars import BAR_KEY, price_series
from sparksignal.operators.keyed import get_latest_records
from sparksignal.operators.rolling import relative_change
from sparksignal.operators.series import Series

STRATEGY_KEY = ("model", "symbol")


def get_latest_scores(scores: DataFrame) -> DataFrame:
    """Return the latest forecast for each model and bar, with ``p_up`` set to NULL if it is not a valid probability."""
    return get_latest_records(scores, [*STRATEGY_KEY, "ts"], "score_id").withColumn(
        "p_up", probability_or_null("p_up")
    )


def realised_returns(feed: DataFrame) -> DataFrame:
    """Compute ``returns`` between consecutive valid closes of each symbol."""
    valid_closes = price_series(feed, "close").where(all_not_null("close"))
    return (
        relative_change(valid_closes, "close", 1, "returns")
        .rows("returns")
        .where(all_not_null("returns"))
    )


def score_outcomes(
    scores: DataFrame, feed: DataFrame, *carried: str, with_gap: bool = False
) -> Series:
    """Match valid forecasts to their outcomes, returning one series per model and symbol.

    A forecast is included only if both its target bar and an earlier bar have a valid close.
    Rows have ``p_up``, ``returns``, ``label``, ``prediction``, ``correct`` and the ``carried`` score columns.
    ``with_gap`` adds ``opening_gap``, the return from the previous close to the bar's open, if the open is valid.

    Forecasts are interleaved with their symbol's bars and sort just before their target bar. A single shuffle by
    symbol then deduplicates both inputs, looks up the closes and leaves the result partitioned for the ledger.
    """
    return_sources = (
        {"returns": "close", "opening_gap": "open"}
        if with_gap
        else {"returns": "close"}
    )
    price_cols = [
        positive_or_null(name).alias(name) for name in return_sources.values()
    ]
    bars_df = feed.select(
        *BAR_KEY,
        lit(True).alias("is_bar"),
        col("bar_id").alias("_version"),
        *price_cols,
    )
    forecasts_df = scores.select(
        *BAR_KEY,
        lit(False).alias("is_bar"),
        "model",
        col("score_id").alias("_version"),
        probability_or_null("p_up").alias("p_up"),
        *carried,
    )
    events_df = bars_df.unionByName(forecasts_df, allowMissingColumns=True).where(
        all_not_null("ts")
    )
    history = Series.of(
        events_df, ["symbol"], ["ts", "is_bar", "model"], version="_version"
    )

    def match_forecasts_to_bars(df: DataFrame) -> DataFrame:
        bar_prices = {
            name: F.max(name).over(Window.partitionBy(*BAR_KEY))
            for name in return_sources.values()
        }
        return df.withColumns(bar_prices).where(
            all_not_null("p_up", "close", "previous_close")
        )

    return (
        history.forward_fill({"previous_close": col("close")})
        .regroup(STRATEGY_KEY, ["ts"], match_forecasts_to_bars)
        .with_columns(
            {
                **{
                    return_col: col(price_col) / col("previous_close") - 1
                    for return_col, price_col in return_sources.items()
                },
                "label": flag(col("close") > col("previous_close")),
                "prediction": threshold_predict("p_up"),
            }
        )
        .with_columns({"correct": col("label") == col("prediction")})
        .keep(*carried, "p_up", *return_sources, "label", "prediction", "correct")
    )


def look_ahead_audit(outcomes_df: DataFrame) -> DataFrame:
    """Check for look-ahead bias: compare each model's accuracy on forecasts made before vs. at or after their bar."""
    symbol_counts_df = outcomes_df.groupBy(*STRATEGY_KEY).agg(
        expr("count_if(scored_at < ts) as timely"),
        expr("count_if(scored_at >= ts) as late"),
        expr("count_if(scored_at < ts and correct) as timely_correct"),
        expr("count_if(scored_at >= ts and correct) as late_correct"),
    )
    return symbol_counts_df.groupBy("model").agg(
        expr("sum(timely) as n_timely"),
        expr("sum(late) as n_late"),
        expr("try_divide(sum(timely_correct), sum(timely)) as accuracy_timely"),
        expr("try_divide(sum(late_correct), sum(late)) as accuracy_late"),
        expr("count_if(late > 0) as n_late_symbols"),
    )
