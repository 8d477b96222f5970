"""Forward-looking labels and the training sets that pair them with features.

A label defaults to 0 when future data is unavailable; ``label_known`` distinguishes this from a true 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, lit, struct, when

from sparksignal.functions.numeric import all_not_null, flag
from sparksignal.operators.indicators import (
    FEATURES,
    financial_features,
    simple_returns,
)
from sparksignal.operators.rolling import add_lags
from sparksignal.operators.series import Series

# Class names for labels 0 and 1.
DIRECTIONS = ("Down", "Up")
MARKET_STATES = ("Bearish", "Bullish")
# Number of future bars used to compute a market-state label.
HORIZON = 20
# Returns that sum to within this tolerance of zero are treated as flat.
_FLAT_RETURN_TOLERANCE = 1e-12
_STATE_LABEL_COLUMNS = ("label", "label_known", "label_end")


def label_next_direction(
    series: Series, value_col: str, next_col: str, label_col: str = "label"
) -> Series:
    """Add the next row's value, the label (1 if the next value is strictly greater) and ``label_known``."""
    is_up = col(next_col) > col(value_col)
    return add_lags(series, value_col, {next_col: -1}).with_columns(
        {label_col: flag(is_up), "label_known": is_up.isNotNull()}
    )


def label_market_state(series: Series, horizon: int = HORIZON) -> Series:
    """Label each bar by the sum of ``returns`` over the next ``horizon`` bars.

    Adds ``forward_sum``, ``label``, ``label_known`` and ``label_end``, the time at which the label becomes available.
    Labels are unknown for the first ``horizon - 1`` bars (warm-up) and the last ``horizon`` bars of a series.
    """
    ts_col = series.order[0]

    def build_forward_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1, horizon)
        is_known = (count("returns").over(frame) == horizon) & lag(
            ts_col, horizon - 1
        ).over(window).isNotNull()
        return {
            "forward_sum": when(is_known, F.sum("returns").over(frame)),
            "label_end": lead(ts_col, horizon).over(window),
        }

    forward_sum = col("forward_sum")
    labels = {
        "label": flag(forward_sum > _FLAT_RETURN_TOLERANCE),
        "label_known": forward_sum.isNotNull(),
    }
    return series.over(build_forward_columns, horizon - 1, horizon).with_columns(labels)


def market_state_training_set(prices: Series, horizon: int = HORIZON) -> Series:
    """Return the features and market-state label of each bar where all nine features are non-null."""
    return _with_features(
        label_market_state(simple_returns(prices), horizon).drop("forward_sum"),
        *_STATE_LABEL_COLUMNS,
    )


def training_sets_by_horizon(prices: Series, horizons: Sequence[int]) -> DataFrame:
    """Return :func:`market_state_training_set` rows with one label struct per horizon: ``ahead0``, ``ahead1``, etc."""
    labelled = simple_returns(prices)
    struct_cols = [f"ahead{i}" for i in range(len(horizons))]
    for name, horizon in zip(struct_cols, horizons):
        label_struct = struct(lit(horizon).alias("horizon"), *_STATE_LABEL_COLUMNS)
        labelled = label_market_state(labelled, horizon).with_columns(
            {name: label_struct}
        )
    return _with_features(
        labelled.drop("forward_sum", *_STATE_LABEL_COLUMNS), *struct_cols
    ).rows(*FEATURES, *struct_cols)


def _with_features(labelled: Series, *label_cols: str) -> Series:
    """Add features from complete bars only, so a gap doesn't null out later windows. Labels still use every bar."""
    features = financial_features(
        labelled.where(all_not_null("close", "volume", "returns"))
    )
    return features.keep(*FEATURES, *label_cols).where(all_not_null(*FEATURES))


def is_label_known_before(cutoff: Column) -> Column:
    """Return a predicate for training rows whose label was available before ``cutoff``."""
    return col("label_known") & (col("label_end") < cutoff)
