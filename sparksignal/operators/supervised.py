"""Build lag-feature tables from raw series for next-step classification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from sparksignal.functions.clock import cyclical_month
from sparksignal.functions.numeric import all_not_null, finite
from sparksignal.operators.labels import label_next_direction
from sparksignal.operators.rolling import add_lags, trailing_moments
from sparksignal.operators.series import Series

# Input features of the next-step model, in feature matrix order.
LAG_FEATURES = (
    "lag_1",
    "lag_2",
    "lag_3",
    "rate_of_change",
    "acceleration",
    "rolling_mean_5",
    "rolling_std_5",
)


def build_walk_series(points_df: DataFrame) -> Series:
    """Build ordered, deduplicated series from ``(series_id, idx, value)`` rows, with non-finite values as NULL."""
    cleaned_df = points_df.select(
        "series_id", "idx", finite("value").alias("value"), lit(0).alias("_copy")
    )
    return Series.of(cleaned_df, ["series_id"], ["idx"], version="_copy")


def lag_feature_table(series: Series) -> Series:
    """Add ``LAG_FEATURES`` and ``target`` (1 if the next ``value`` is greater), dropping rows with missing features.

    The rolling statistics cover the five rows preceding the current row.
    """
    series = trailing_moments(
        series,
        "value",
        5,
        lambda moments: {
            "rolling_mean_5": moments.mean,
            "rolling_std_5": moments.deviation(),
        },
        1,
    )
    series = label_next_direction(
        add_lags(series, "value", {"lag_1": 1, "lag_2": 2, "lag_3": 3}),
        "value",
        "_next",
        "target",
    )
    change = col("value") - col("lag_1")
    series = series.with_columns(
        {
            "rate_of_change": change,
            "acceleration": change - (col("lag_1") - col("lag_2")),
        }
    )
    return series.keep("value", *LAG_FEATURES, "target").where(
        all_not_null("value", "rolling_mean_5")
    )


def monthly_feature_names(max_lag: int = 12) -> list[str]:
    """Return the feature names of the monthly up/down model, in feature matrix order."""
    return [
        *(f"lag{lag}" for lag in range(1, max_lag + 1)),
        "season_lag",
        "sin12",
        "cos12",
    ]


def monthly_feature_table(
    series: Series, max_lag: int = 12, seasonal_period: int = 12
) -> Series:
    """Return each month's value ``y``, the features in ``monthly_feature_names``, next value ``y_next`` and label ``up``.

    The input must have one row per time step, with no gaps, so that row offsets correspond to time offsets.
    """
    offsets = {
        **{f"lag{lag}": lag for lag in range(1, max_lag + 1)},
        "season_lag": seasonal_period,
    }
    series = series.with_columns({"y": col("value"), **cyclical_month("month")})
    series = label_next_direction(add_lags(series, "y", offsets), "y", "y_next", "up")
    return series.keep("y", *monthly_feature_names(max_lag), "y_next", "up")


def monthly_supervised_table(
    series: Series, max_lag: int = 12, seasonal_period: int = 12
) -> Series:
    """Return the rows of :func:`monthly_feature_table` that contain no nulls."""
    return monthly_feature_table(series, max_lag, seasonal_period).where(
        all_not_null("y", "y_next", *monthly_feature_names(max_lag))
    )
