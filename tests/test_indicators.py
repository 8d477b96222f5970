"""Tests for indicators and labels against hand-computed values and pandas."""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from sparksignal.functions.clock import epoch_micros, in_market_hours
from sparksignal.operators import indicators, labels
from sparksignal.operators.autocorrelation import autocorrelation
from sparksignal.operators.indicators import FEATURES, simple_returns
from sparksignal.operators.rolling import ewm_means
from sparksignal.plans import indicators as queries
from tests.support import (
    assert_same_rows,
    override_block_size,
    data_folder,
    collect_ordered_values,
    make_single_series,
    random_closes,
    records,
)


def test_market_hours_are_weekdays_from_nine_until_four(spark):
    friday = [
        datetime(2024, 1, 5, *hour_minute)
        for hour_minute in ((8, 59), (9, 0), (15, 59), (16, 0))
    ]
    timestamps = [*friday, datetime(2024, 1, 6, 10)]
    df = spark.createDataFrame([(ts,) for ts in timestamps], "ts timestamp_ntz")
    assert (
        collect_ordered_values(df.where(in_market_hours("ts")), "ts") == timestamps[1:3]
    )


def test_epoch_micros_ignores_session_daylight_saving(spark):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 0, 7)
    df = spark.createDataFrame([(dst_gap_ts,)], "ts timestamp_ntz").select(
        epoch_micros("ts").alias("micros")
    )
    assert df.first().micros == 1_710_037_800_000_007


def test_simple_returns_forward_fill_nulls_but_log_returns_do_not(spark):
    series = indicators.returns_and_volatility(
        make_single_series(spark, close=[1, None, 2, 4])
    )
    assert collect_ordered_values(series, "returns") == [None, 0, 1, 1]
    assert collect_ordered_values(series, "log_returns") == [
        None,
        None,
        None,
        approx(math.log(2)),
    ]


def test_zscore_and_bollinger_bands(spark):
    series = indicators.bollinger_bands(
        indicators.rolling_zscore(make_single_series(spark, close=[1, 2, 3, 3, 3]), 3),
        3,
    )
    assert collect_ordered_values(series, "norm_price")[::2] == [None, approx(1), None]
    assert collect_ordered_values(series, "bb_position")[::2] == [
        None,
        approx(0.75),
        None,
    ]
    assert collect_ordered_values(series, "upper_band")[::2] == [None, approx(4), 3]


def test_zscore_is_numerically_stable_for_large_values(spark):
    series = indicators.rolling_zscore(
        make_single_series(spark, close=[1e12 + step for step in (1, 2, 3)]), 3
    )
    assert collect_ordered_values(series, "norm_price")[-1] == approx(1, abs=1e-12)


def test_skewness_and_kurtosis_of_constant_returns(spark):
    series = indicators.rolling_moments(make_single_series(spark, returns=[0.1] * 20))
    assert [
        collect_ordered_values(series, name)[-2:] for name in ("skewness", "kurtosis")
    ] == [[None, 0], [None, -3]]


def test_rsi(spark):
    series = indicators.rsi(
        make_single_series(spark, close=[10, 11, 13, 12, 12, 12, 12]), window=3
    )
    assert collect_ordered_values(series, "rsi") == [
        None,
        None,
        100,
        75,
        approx(200 / 3),
        0,
        None,
    ]


def test_ewm_skips_nulls_but_still_decays_earlier_weights(spark):
    series = ewm_means(
        make_single_series(spark, x=[None, 1, 2, None, 4]), "x", {"mean": 3, "same": 1}
    )
    assert collect_ordered_values(series, "mean") == [
        None,
        1,
        approx(5 / 3),
        approx(5 / 3),
        approx(37 / 11),
    ]
    assert collect_ordered_values(series, "same") == [None, 1, 2, 2, 4]


@pytest.mark.parametrize("block_rows", [700, 100_000])
def test_macd_matches_pandas_on_long_series_with_large_gap(spark, block_rows):
    closes = random_closes(3000, 1) + [None] * 12_000 + random_closes(3000, 2)
    with override_block_size(spark, block_rows):
        actual = (
            indicators.macd(make_single_series(spark, close=closes))
            .rows()
            .toArrow()
            .sort_by("ts")
        )
    prices = pd.Series(closes, dtype=float)
    expected_macd = prices.ewm(span=12).mean() - prices.ewm(span=26).mean()
    np.testing.assert_allclose(actual["macd"], expected_macd, atol=1e-10)
    np.testing.assert_allclose(
        actual["macd_signal"], expected_macd.ewm(span=9).mean(), atol=1e-10
    )


def test_rolling_moments_match_pandas(spark):
    returns = pd.Series(np.random.default_rng(1).standard_t(3, 200) / 100)
    actual = (
        indicators.rolling_moments(make_single_series(spark, returns=returns))
        .rows()
        .toArrow()
        .sort_by("ts")
    )
    for name, statistic in {
        "volatility": "std",
        "skewness": "skew",
        "kurtosis": "kurt",
    }.items():
        np.testing.assert_allclose(
            actual[name].to_numpy(), returns.rolling(20).agg(statistic), atol=1e-9
        )


def _make_bar_series(spark, closes):
    return simple_returns(
        make_single_series(spark, close=closes, volume=[10] * len(closes))
    )


def test_features_have_no_lookahead_bias(spark):
    closes = random_closes(120, 3)
    prefix_df, full_df = (
        indicators.financial_features(_make_bar_series(spark, prices)).rows(*FEATURES)
        for prices in (closes[:90], closes)
    )
    assert_same_rows(full_df.where("ts < 90"), prefix_df, tolerance=0)


def test_point_in_time_features_use_only_lookback_window(spark):
    closes = random_closes(100, 4)
    closes[39] = closes[50] = None
    actual = records(
        indicators.point_in_time_features(_make_bar_series(spark, closes)).rows(), "ts"
    )
    expected = records(
        indicators.financial_features(_make_bar_series(spark, closes[39:99])).rows(),
        "ts",
    )[-1]
    assert len(actual) == 40
    assert [actual[-1][name] for name in FEATURES] == approx(
        [expected[name] for name in FEATURES]
    )


def test_unknown_next_value_is_labelled_down(spark):
    series = labels.label_next_direction(
        make_single_series(spark, x=[1, 2, 2, 1]), "x", "next"
    )
    assert collect_ordered_values(series, "label") == [1, 0, 0, 0]
    assert collect_ordered_values(series, "label_known") == [True, True, True, False]


def test_market_state_is_unknown_at_series_boundaries(spark):
    series = labels.label_market_state(
        make_single_series(spark, returns=[1, 1, 1, -3, 1, 1]), horizon=2
    )
    assert collect_ordered_values(series, "label") == [0, 0, 0, 1, 0, 0]
    assert collect_ordered_values(series, "label_known") == [
        False,
        True,
        True,
        True,
        False,
        False,
    ]
    assert collect_ordered_values(series, "label_end") == [2, 3, 4, 5, None, None]


def test_autocorrelation_requires_nonzero_variance_and_enough_observations(spark):
    assert autocorrelation(make_single_series(spark, x=[0.1] * 30), "x").isEmpty()
    actual = records(autocorrelation(make_single_series(spark, x=[1, None, 3]), "x"))
    assert actual == [{"key": "a", "lag": 1, "acf": -0.5, "pacf": -0.5}]


def test_feature_quantiles_are_within_rank_error(spark):
    folder = data_folder("sf0.01")
    features = queries.financial_features(spark, folder).toArrow().to_pandas()
    quarter = features["ts"].dt.to_period("Q").dt.start_time.dt.date
    actual = records(queries.feature_quantiles(spark, folder))
    assert len(actual) == len(FEATURES) * quarter.nunique()
    for row in actual:
        values = np.sort(
            features.loc[quarter == row["quarter"], row["feature"]].dropna()
        )
        assert row["n"] == len(values)
        for percentile in (1, 25, 50, 75, 99):
            min_rank = (percentile / 100 - 0.002) * len(values)
            max_rank = (percentile / 100 + 0.002) * len(values)
            assert (
                values[max(math.floor(min_rank) - 1, 0)]
                <= row[f"p{percentile:02}"]
                <= values[math.ceil(max_rank) - 1]
            )
