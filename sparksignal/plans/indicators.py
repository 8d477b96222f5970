"""Queries that compute returns, indicators and labels from the latest version of each bar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from sparksignal.functions.clock import period_start
from sparksignal.jobs import market_state
from sparksignal.operators import indicators, labels, rolling
from sparksignal.operators.autocorrelation import autocorrelation
from sparksignal.operators.bars import price_series
from sparksignal.operators.distributions import approx_quantiles
from sparksignal.operators.indicators import FEATURES, simple_returns
from sparksignal.operators.series import Series
from sparksignal.runtime import new_output_location
from sparksignal.sources.tables import load_table, table_path


def _load_prices(spark: SparkSession, data_dir: str) -> Series:
    """Load the cleaned close and volume from each symbol's deduplicated bars."""
    return price_series(load_table(spark, data_dir, "bars"), "close", "volume")


def bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple returns, log returns and 20-bar volatility."""
    series = indicators.returns_and_volatility(_load_prices(spark, data_dir))
    return series.rows("close", "returns", "log_returns", "volatility")


def rolling_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar rolling z-score of the close."""
    return indicators.rolling_zscore(_load_prices(spark, data_dir)).rows("norm_price")


def rolling_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar rolling skewness and excess kurtosis of returns."""
    return indicators.rolling_moments(
        simple_returns(_load_prices(spark, data_dir))
    ).rows("skewness", "kurtosis")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index."""
    return indicators.rsi(_load_prices(spark, data_dir)).rows("rsi")


def ewm_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted moving averages of the close for spans 12 and 26."""
    spans = {"ewm_12": 12, "ewm_26": 26}
    return rolling.ewm_means(_load_prices(spark, data_dir), "close", spans).rows(*spans)


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD line and its signal line."""
    return indicators.macd(_load_prices(spark, data_dir)).rows("macd", "macd_signal")


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-bar Bollinger bands and the close's position relative to them (%B)."""
    return indicators.bollinger_bands(_load_prices(spark, data_dir)).rows(
        "lower_band", "upper_band", "bb_position"
    )


def momentum_and_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5-bar momentum and notional volume at the 20-bar mean close."""
    series = indicators.notional_volume(
        indicators.momentum(simple_returns(_load_prices(spark, data_dir)))
    )
    return series.rows("price_momentum", "volume_vwap")


def financial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all nine features for each bar."""
    return indicators.financial_features(
        simple_returns(_load_prices(spark, data_dir))
    ).rows(*FEATURES)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine features for each bar using only the preceding 60 bars."""
    return indicators.point_in_time_features(
        simple_returns(_load_prices(spark, data_dir))
    ).rows(*FEATURES)


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each feature by calendar quarter."""
    features_df = financial_features(spark, data_dir).withColumn(
        "quarter", period_start("ts", "quarter")
    )
    return approx_quantiles(features_df, FEATURES, ["quarter"])


def trailing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the preceding 60 closes and volumes into arrays for each bar."""
    array_cols = {"closes": "close", "volumes": "volume"}
    return rolling.trailing_windows(
        _load_prices(spark, data_dir), array_cols, indicators.LOOKBACK
    ).rows("window_start", *array_cols)


def return_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation and partial autocorrelation of each symbol's returns at lags 1 to 12."""
    return autocorrelation(simple_returns(_load_prices(spark, data_dir)), "returns")


def next_direction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar by whether the next close is higher."""
    labelled = labels.label_next_direction(
        _load_prices(spark, data_dir), "close", "next_close"
    )
    return labelled.rows("close", "next_close", "label", "label_known")


def market_state_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar as bullish or bearish based on the next 20 bars."""
    return market_state.label_states(
        spark, table_path(data_dir, "bars"), new_output_location(spark, "market-states")
    )


def market_state_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training set of complete feature vectors and their market-state labels."""
    training_set = labels.market_state_training_set(_load_prices(spark, data_dir))
    return training_set.rows(
        array(*FEATURES).alias("features"), "label", "label_known", "label_end"
    )
