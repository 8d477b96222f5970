"""Convert predicted probabilities into positions, net returns and trading metrics.

Positions depend only on the forecast, never on earlier profit, so a backtest needs only a few windows and an
aggregation. The input is a series with ``p_up`` (the forecast for a bar) and ``returns`` (its realized return).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    lag,
    lit,
    product,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from sparksignal.functions.clock import period_start
from sparksignal.functions.numeric import class_name
from sparksignal.functions.trading import LIMIT_SLACK, RiskLimits, TradingRules
from sparksignal.operators.indicators import (
    LOOKBACK,
    RESUME_ROWS,
    point_in_time_features,
)
from sparksignal.operators.labels import MARKET_STATES
from sparksignal.operators.metrics import exact_median
from sparksignal.operators.rolling import add_lags
from sparksignal.operators.series import Series
from sparksignal.runtime import checkpoint

# Adds ``p_up`` to a DataFrame with the nine features, preserving all rows and columns.
Scorer = Callable[[DataFrame], DataFrame]

# Trading days per year and annual risk-free rate for the Sharpe ratio.
TRADING_DAYS = 252
RISK_FREE_RATE = 0.02
# Net returns and their standard deviations are treated as floating-point noise up to this magnitude.
_ZERO_TOLERANCE = 1e-12


def trade_ledger(series: Series, rules: TradingRules = TradingRules()) -> Series:
    """Add ``position``, ``traded`` (the position change), ``cost`` and ``net_return`` for full-size positions."""
    return _apply_transaction_costs(
        series.with_columns({"position": rules.position(), "size": lit(1.0)}), rules
    ).drop("size")


def _apply_transaction_costs(series: Series, rules: TradingRules) -> Series:
    """Charge a flat cost for every change in ``position``, regardless of size. The first row incurs no cost."""
    series = series.over(
        lambda window: {"traded": col("position") - lag("position").over(window)}, 1
    )
    cost = when(col("traded") != 0, rules.cost).otherwise(0.0)
    return series.with_columns(
        {
            "cost": cost,
            "net_return": F.expr("position * size * coalesce(returns, 0)") - cost,
        }
    )


def backtest(
    prices: Series,
    scorer: Scorer,
    rules: TradingRules = TradingRules(),
    lookback: int = LOOKBACK,
    start: Column | None = None,
) -> Series:
    """Score each bar using features from the preceding ``lookback`` bars and return the trade ledger.

    ``simple_returns`` must already have been applied to ``prices``. Bars before ``start`` serve only as history, so
    those outside the lookback of every traded bar are dropped before features are computed.
    """
    if start is not None:
        prices_with_lead = add_lags(
            prices, prices.order[0], {"_seen_until": -max(lookback, RESUME_ROWS)}
        )
        prices = prices_with_lead.where(
            col("_seen_until").isNull() | (col("_seen_until") >= start)
        ).drop("_seen_until")
    features = point_in_time_features(prices, lookback)
    if start is not None:
        features = features.where(col(prices.order[0]) >= start)
    return trade_ledger(features.map(scorer).keep("returns", "p_up"), rules)


def drawdown() -> Column:
    """Return the fractional change of ``equity`` from its ``peak``, or NULL if the peak is 0."""
    return F.expr("try_divide(equity - peak, peak)")


def equity_drawdown(ledger: Series) -> Series:
    """Add compounded ``equity``, its running ``peak`` and ``drawdown``. Initial capital doesn't count as a peak."""
    return ledger.compound(1 + col("net_return"), "equity", "peak").with_columns(
        {"drawdown": drawdown()}
    )


def trading_performance(
    ledger: Series, risk_free_rate: float = RISK_FREE_RATE, sums: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_bars``, Sharpe ratio, maximum drawdown, win rate, profit factor and turnover for each series.

    The Sharpe ratio treats every bar as a trading day. The profit factor is infinite if there are no losing bars.
    The columns named in ``sums`` are summed in the same pass.
    """
    cleaned_return = F.expr(f"if(abs(net_return) <= {_ZERO_TOLERANCE}, 0, net_return)")
    equity_curve = equity_drawdown(
        ledger.keep("traded", "net_return", *sums).with_columns(
            {"net_return": cleaned_return}
        )
    )
    return_stddev = stddev_pop("net_return")
    scaled_excess_return = math.sqrt(TRADING_DAYS) * (
        avg("net_return") - risk_free_rate / TRADING_DAYS
    )
    profit_factor = F.expr(
        "try_divide(sum(greatest(net_return, 0)), sum(greatest(-net_return, 0)))"
    )
    return (
        equity_curve.rows()
        .groupBy(*ledger.keys)
        .agg(
            count("*").alias("n_bars"),
            when(
                return_stddev >= _ZERO_TOLERANCE,
                try_divide(scaled_excess_return, return_stddev),
            ).alias("sharpe_ratio"),
            F.min("drawdown").alias("max_drawdown"),
            F.expr("count_if(net_return > 0) / count(*) as win_rate"),
            coalesce(profit_factor, lit(math.inf)).alias("profit_factor"),
            F.expr("coalesce(sum(abs(traded)), 0) / count(*) as turnover"),
            *[F.sum(name).alias(name) for name in sums],
        )
    )


def risk_gated_ledger(
    series: Series,
    rules: TradingRules = TradingRules(),
    limits: RiskLimits = RiskLimits(),
) -> Series:
    """Build the ledger and drawdown for confidence-sized positions, halting permanently at the first limit breach.

    The stop looks like a circular dependency, but the gated and ungated strategies are identical until the first
    breach, after which only the cost of closing the last position is paid. Every row can therefore be derived from
    the ungated equity curve and its state at the first breach, without recursion or a second curve.
    """
    sized_positions = series.keep("p_up", "returns").with_columns(
        {"position": rules.position(), "size": limits.size()}
    )
    ungated_ledger = equity_drawdown(
        _apply_transaction_costs(sized_positions.numbered("_row"), rules)
    )
    closing_cost = (
        when(col("position") != 0, rules.cost).otherwise(0.0).alias("closing_cost")
    )
    breach_state = when(
        limits.breached(col("drawdown")), struct("_row", closing_cost, "equity", "peak")
    )
    is_stopped = F.expr("coalesce(_row > _breach._row, false)")
    post_stop_exprs = {
        "position": "0",
        "size": "0D",
        "net_return": "if(_row = _breach._row + 1, 0 - _breach.closing_cost, 0)",
        "drawdown": "try_divide(_breach.equity * (1 - _breach.closing_cost) - _breach.peak, _breach.peak)",
    }
    gated_cols = {
        name: when(is_stopped, F.expr(expr)).otherwise(col(name))
        for name, expr in post_stop_exprs.items()
    }
    ledger = ungated_ledger.accumulate({"_breach": (F.min, breach_state)}).with_columns(
        {"stopped": is_stopped, **gated_cols}
    )
    return ledger.keep("returns", "stopped", *gated_cols)


def portfolio_days(ledger_df: DataFrame) -> Series:
    """Compute each model's daily portfolio return, equally weighting the symbols it has ledger rows for that day.

    Orders fill at the bar's open, so a position change misses the ``opening_gap``. ``net_return`` is the daily
    return after that slippage, and ``slippage_cost`` is the return lost to it.
    """
    slippage = F.expr("coalesce(traded * opening_gap, 0)")
    holdings_df = ledger_df.groupBy(
        "model", "symbol", period_start("ts", "day").alias("day")
    ).agg(
        product(1 + col("net_return") - slippage).alias("filled"),
        product(1 + col("net_return")).alias("ideal"),
    )
    daily_returns_df = holdings_df.groupBy("model", "day").agg(
        count("*").alias("n_symbols"),
        F.expr("avg(filled - 1) as net_return"),
        F.expr("avg(ideal - filled) as slippage_cost"),
    )
    return Series.bounded(daily_returns_df, ["model"], ["day"])


def stop_loss_trades(ledger: Series, max_loss: float = 0.02) -> DataFrame:
    """Return one row per trade, exiting early at the first bar where its cumulative loss exceeds ``max_loss``.

    A trade is a run of consecutive bars with the same non-zero position. ``trade_return`` is the compounded return
    at exit and ``unstopped_return`` is the return without the stop-loss, both before costs.
    """
    entry_ts = F.expr("if(traded = 0, null, ts)")
    trades = (
        ledger.keep("position", "traded", "returns")
        .forward_fill({"entry_ts": entry_ts})
        .regroup([*ledger.keys, "entry_ts"], step=lambda df: df.where("position != 0"))
        .accumulate(
            {
                "growth": (product, F.expr("1 + position * returns")),
                "held": (F.sum, lit(1)),
            }
        )
    )
    stop_bar_expr = f"if(growth - 1 < {-max_loss - LIMIT_SLACK!r}D, held, null)"

    def get_exit_value(expr: str, output_col: str) -> Column:
        return F.expr(
            f"coalesce(min_by({expr}, {stop_bar_expr}), max_by({expr}, held)) as {output_col}"
        )

    return (
        trades.rows()
        .groupBy(*trades.keys, "position")
        .agg(
            get_exit_value("ts", "exit_ts"),
            get_exit_value("held", "n_bars"),
            F.expr(f"count({stop_bar_expr}) > 0 as stopped"),
            get_exit_value("growth - 1", "trade_return"),
            F.expr("max_by(growth - 1, held) as unstopped_return"),
        )
    )


def cost_threshold_sweep(
    series: Series, threshold_pcts: Sequence[int], cost_bps: Sequence[int]
) -> DataFrame:
    """Compute per-series performance for every combination of entry threshold (percent) and cost (basis points).

    Each combination becomes a separate series within the same task, so the input is read and shuffled once.
    """

    def explode_param_grid(df: DataFrame) -> DataFrame:
        df = df.withColumn("threshold_pct", explode(lit(list(threshold_pcts))))
        return df.withColumn("cost_bps", explode(lit(list(cost_bps))))

    grid_series = series.keep("p_up", "returns").regroup(
        [*series.keys, "threshold_pct", "cost_bps"], step=explode_param_grid
    )
    threshold_pct = col("threshold_pct")
    rules = TradingRules(
        long_above=threshold_pct / 100,
        short_below=(100 - threshold_pct) / 100,
        cost=col("cost_bps") / 10_000,
    )
    return trading_performance(trade_ledger(grid_series, rules))


def model_leaderboard(
    outcomes: Series, rules: TradingRules = TradingRules()
) -> DataFrame:
    """Rank models by median Sharpe ratio across symbols, and report accuracy, worst drawdown and mean turnover."""
    ledger = trade_ledger(
        outcomes.with_columns({"n_correct": col("correct").cast("int")}), rules
    )
    performance_df = checkpoint(trading_performance(ledger, sums=["n_correct"]))
    summary_df = performance_df.groupBy("model").agg(
        F.expr("sum(n_correct) / sum(n_bars) as accuracy"),
        count("*").alias("n_symbols"),
        F.min("max_drawdown").alias("worst_drawdown"),
        avg("turnover").alias("mean_turnover"),
    )
    medians_df = exact_median(
        performance_df, ["model"], "sharpe_ratio", "median_sharpe"
    )
    # This unpartitioned window is safe because there is only one row per model.
    rank = (
        row_number()
        .over(Window.orderBy(desc_nulls_last("median_sharpe"), "model"))
        .alias("rank")
    )
    return summary_df.join(medians_df, "model", "left").select(
        "model",
        "accuracy",
        "n_symbols",
        "median_sharpe",
        "worst_drawdown",
        "mean_turnover",
        rank,
    )


def performance_by_market_state(ledger_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate each model's exposure and performance by market state: bullish, bearish or unknown."""
    state = when(col("label_known"), class_name("label", MARKET_STATES)).otherwise(
        "Unknown"
    )
    return (
        ledger_df.join(
            labels.select("symbol", "ts", state.alias("state")), ["symbol", "ts"]
        )
        .groupBy("model", "state")
        .agg(
            count("*").alias("n_bars"),
            F.expr("count_if(position = 1) as n_long"),
            F.expr("count_if(position = -1) as n_short"),
            avg("net_return").alias("mean_net_return"),
            F.expr(f"count_if(net_return > {_ZERO_TOLERANCE}) / count(*) as win_rate"),
        )
    )
