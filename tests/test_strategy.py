from __future__ import annotations

import math

import pytest
from pytest import approx

from sparksignal.functions.trading import RiskLimits, TradingRules
from sparksignal.operators import strategy
from tests.support import collect_ordered_values, make_single_series, records

ZERO_COST_RULES = TradingRules(cost=0)


def _always_long_ledger(spark, returns):
    return strategy.trade_ledger(
        make_single_series(spark, p_up=[1] * len(returns), returns=returns)
    )


def test_thresholds_are_exclusive_and_null_forecast_takes_no_position(spark):
    ledger = strategy.trade_ledger(
        make_single_series(spark, p_up=[0.61, 0.6, 0.4, 0.39, None], returns=[0] * 5)
    )
    assert collect_ordered_values(ledger, "position") == [1, 0, 0, -1, 0]


def test_position_changes_incur_fixed_cost_except_initial_position(spark):
    ledger = strategy.trade_ledger(
        make_single_series(
            spark, p_up=[1, 1, 0, 0.5], returns=[0.01, 0.02, -0.01, 0.03]
        )
    )
    assert collect_ordered_values(ledger, "net_return") == approx(
        [0.01, 0.02, 0.009, -0.001]
    )
    (metrics,) = records(strategy.trading_performance(ledger))
    assert (
        metrics["turnover"],
        metrics["win_rate"],
        metrics["profit_factor"],
    ) == approx((0.75, 0.75, 39))


def test_sharpe_ratio_uses_population_stddev(spark):
    (metrics,) = records(
        strategy.trading_performance(
            _always_long_ledger(spark, [0.01, 0.03]), risk_free_rate=0
        )
    )
    assert metrics["sharpe_ratio"] == approx(2 * math.sqrt(252))


def test_near_zero_returns_produce_null_sharpe_ratio_and_no_losses(spark):
    (metrics,) = records(
        strategy.trading_performance(_always_long_ledger(spark, [0, 1e-13, -1e-13]))
    )
    assert (metrics["sharpe_ratio"], metrics["profit_factor"], metrics["win_rate"]) == (
        None,
        math.inf,
        0,
    )


@pytest.mark.parametrize(
    "returns, drawdowns",
    [
        ([-0.5, 0.1], [0, 0]),
        ([0.1, -0.5, 0.2], [0, -0.5, -0.4]),
        ([-1, 0.5], [None, None]),
        ([0, -3, 1], [0, -3, -5]),
    ],
)
def test_drawdown(spark, returns, drawdowns):
    assert collect_ordered_values(
        strategy.equity_drawdown(_always_long_ledger(spark, returns)), "drawdown"
    ) == approx(drawdowns)


def test_trading_stops_permanently_after_drawdown_breach(spark):
    series = make_single_series(
        spark, p_up=[1] * 6, returns=[0, -0.02, -0.001, 0.5, 0.5, 0.5]
    )
    ledger = strategy.risk_gated_ledger(series)
    assert collect_ordered_values(ledger, "stopped") == [
        False,
        False,
        False,
        True,
        True,
        True,
    ]
    assert collect_ordered_values(ledger, "net_return") == approx(
        [0, -0.02, -0.001, -0.001, 0, 0]
    )


def test_position_size_scales_with_confidence_up_to_limit(spark):
    ledger = strategy.risk_gated_ledger(
        make_single_series(spark, p_up=[0.2, 0.5, 1], returns=[0] * 3),
        ZERO_COST_RULES,
        RiskLimits(0.5),
    )
    assert collect_ordered_values(ledger, "size") == approx([0.3, 0, 0.5])


def test_allowed_size_uses_supplied_drawdown_and_is_null_without_forecast(spark):
    cases = [(0.2, -0.02), (0.2, -0.021), (None, 0.0), (7.0, 0.0)]
    df = spark.createDataFrame(cases, "p_up double, drawdown double")
    sizes = [
        size for (size,) in df.select(RiskLimits().allowed_size(df.drawdown)).collect()
    ]
    assert sizes == [approx(0.6), 0, None, 1]


def test_trade_is_not_reentered_after_stop_loss(spark):
    series = make_single_series(
        spark, p_up=[1, 1, 1, 0, 0.5, 0], returns=[0.01, -0.05, 0.5, 0.02, 0.1, -0.01]
    )
    trades = records(
        strategy.stop_loss_trades(strategy.trade_ledger(series)), "entry_ts"
    )
    exits = [(row["entry_ts"], row["exit_ts"], row["stopped"]) for row in trades]
    assert exits == [(0, 1, True), (3, 3, False), (5, 5, False)]
    assert trades[0]["trade_return"] == approx(1.01 * 0.95 - 1)
    assert trades[0]["unstopped_return"] == approx(1.01 * 0.95 * 1.5 - 1)
