"""Jobs that evaluate classifiers through backtests or from their logged forecasts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from sparksignal.functions.clock import timestamp_literal
from sparksignal.functions.trading import TradingRules
from sparksignal.jobs.market_state import fit_as_of
from sparksignal.models.forest import ForestEstimator, predict_direction
from sparksignal.models.logistic import load_linear_scorer
from sparksignal.operators.bars import adjust_closes, price_series, usable
from sparksignal.operators.forecasts import STRATEGY_KEY, score_outcomes
from sparksignal.operators.histories import join_bars_to_requests
from sparksignal.operators.indicators import FEATURES, LOOKBACK, simple_returns
from sparksignal.operators.keyed import Lookup
from sparksignal.operators.labels import HORIZON, market_state_training_set
from sparksignal.operators.metrics import accuracy
from sparksignal.operators.series import Series
from sparksignal.operators.strategy import (
    backtest,
    equity_drawdown,
    portfolio_days,
    trade_ledger,
    trading_performance,
)
from sparksignal.runtime import materialize
from sparksignal.sources import bar_files
from sparksignal.sources.results import Results
from sparksignal.sources.tables import read_input

ACCURACY_REPORT_SCHEMA = (
    "model string, symbol string, n_rows bigint, n_up bigint, n_correct bigint, accuracy double,"
    " first_ts timestamp_ntz, last_ts timestamp_ntz"
)
# Up to this limit, requested files are selected by name before reading. Above it, all files are read and filtered.
_MAX_EXPLICIT_FILES = 20_000


def _store_backtest(results: Results, ledger: Series) -> tuple[DataFrame, DataFrame]:
    """Write ``ledger``, then compute and write per-symbol ``performance`` from the stored rows."""
    ledger_df = results.store("ledger", ledger.rows())
    return ledger_df, results.store(
        "performance",
        trading_performance(Series.of(ledger_df, ledger.keys, ledger.order)),
    )


def backtest_linear(
    spark: SparkSession,
    bars: str,
    weights: str,
    output: str,
    cost: float = TradingRules.cost,
) -> DataFrame:
    """Backtest a saved linear scorer on every symbol. Writes the ``ledger`` and returns per-symbol ``performance``."""
    scorer = load_linear_scorer(read_input(spark, weights, "model_weights"), FEATURES)
    prices = simple_returns(
        price_series(read_input(spark, bars, "bars"), "close", "volume")
    )
    return _store_backtest(
        Results(spark, output), backtest(prices, scorer, TradingRules(cost=cost))
    )[1]


def backtest_forest(
    spark: SparkSession,
    bars: str,
    output: str,
    cutoff: str,
    cost: float = TradingRules.cost,
    depth: int = ForestEstimator.depth,
    horizon: int = HORIZON,
) -> DataFrame:
    """Train the market-state forest on the history before a cutoff, and backtest it from the cutoff onward.

    Writes per-symbol ``performance`` and returns the ``ledger``. Training never reads a bar past the cutoff.
    """
    feed_df = read_input(spark, bars, "bars")
    history = price_series(
        feed_df.where(col("ts") < timestamp_literal(cutoff)), "close", "volume"
    )
    model = fit_as_of(
        materialize(market_state_training_set(history, horizon).rows()), cutoff, depth
    )
    prices = simple_returns(price_series(feed_df, "close", "volume"))
    ledger = backtest(
        prices,
        partial(predict_direction, model),
        TradingRules(cost=cost),
        start=timestamp_literal(cutoff),
    )
    return _store_backtest(Results(spark, output), ledger)[0]


def backtest_requests(
    spark: SparkSession,
    folder: str,
    requests: str,
    actions: str,
    weights: str,
    output: str,
    cost: float = TradingRules.cost,
) -> DataFrame:
    """Backtest requested symbols and date ranges from vendor files, using split- and dividend-adjusted prices.

    Each request is a separate series. Writes ``ledger``, ``performance`` and ``requests``, which holds each request's
    metrics and status: ok, too_short (not enough bars to trade) or no_file.
    """
    results = Results(spark, output)
    requests_df = read_input(spark, requests, "load_requests")
    requests_df = requests_df.withColumn(
        "file_name", concat("symbol", lit(bar_files.SUFFIX))
    )
    lines_df = _read_requested_lines(folder, requests_df)
    feed_df = materialize(
        bar_files.get_timestamped_bars(
            bar_files.parse_bar_lines(lines_df)
        ).withColumnRenamed("line_no", "bar_id")
    )
    adjusted_df = adjust_closes(
        feed_df, read_input(spark, actions, "corporate_actions"), "volume"
    )
    adjusted_df = materialize(
        adjusted_df.selectExpr("symbol", "ts", "adjusted_close as close", "volume")
    )
    request_bars_df = materialize(
        join_bars_to_requests(adjusted_df, requests_df).select(
            "request_id", "ts", usable("close"), "volume"
        )
    )

    scorer = load_linear_scorer(read_input(spark, weights, "model_weights"), FEATURES)
    ledger = backtest(
        simple_returns(Series.of(request_bars_df, ["request_id"], ["ts"])),
        scorer,
        TradingRules(cost=cost),
    )
    performance_df = _store_backtest(results, ledger)[1].drop("n_bars")

    file_lookup = Lookup(
        lines_df.select("file_name", lit(True).alias("has_file")).distinct(),
        ["file_name"],
    )
    status_expr = f"case when has_file is null then 'no_file' when count > {LOOKBACK} then 'ok' else 'too_short' end"
    report_df = file_lookup.join(requests_df, "left").join(
        request_bars_df.groupBy("request_id").count(), "request_id", "left"
    )
    report_df = report_df.selectExpr(
        "request_id",
        "symbol",
        f"{status_expr} as status",
        "zeroifnull(count) as n_loaded",
    )
    return results.store(
        "requests", report_df.join(performance_df, "request_id", "left")
    )


def _read_requested_lines(folder: str, requests_df: DataFrame) -> DataFrame:
    symbols = [
        row.symbol
        for row in requests_df.select("symbol").distinct().take(_MAX_EXPLICIT_FILES + 1)
    ]
    if len(symbols) <= _MAX_EXPLICIT_FILES:
        return bar_files.read_bar_lines(requests_df.sparkSession, folder, symbols)
    file_lookup = Lookup(requests_df.select("file_name").distinct(), ["file_name"])
    return file_lookup.join(
        bar_files.read_bar_lines(requests_df.sparkSession, folder), "left_semi"
    )


def backtest_portfolios(
    spark: SparkSession,
    scores: str,
    bars: str,
    output: str,
    cost: float = TradingRules.cost,
) -> DataFrame:
    """Backtest each model's forecasts as a daily equal-weighted portfolio, net of costs and slippage.

    Writes ``daily_results`` and the per-model ``performance`` computed from them.
    """
    results = Results(spark, output)
    feed_df = read_input(spark, bars, "bars")
    outcomes = score_outcomes(
        read_input(spark, scores, "model_scores"), feed_df, with_gap=True
    )
    equity_curve = equity_drawdown(
        portfolio_days(trade_ledger(outcomes, TradingRules(cost=cost)).rows())
    )
    daily_return = col("net_return").alias("daily_return")
    daily_results_df = results.store(
        "daily_results",
        equity_curve.rows(
            "n_symbols", daily_return, "slippage_cost", "equity", "drawdown"
        ),
    )
    returns_df = daily_results_df.selectExpr(
        "model", "day", "daily_return as net_return", "0 as traded"
    )
    performance_df = trading_performance(Series.bounded(returns_df, ["model"], ["day"]))
    results.store(
        "performance",
        performance_df.drop("turnover").withColumnRenamed("n_bars", "n_days"),
    )
    return daily_results_df


def publish_evaluation(
    spark: SparkSession, scores: str, bars: str, output: str
) -> DataFrame:
    """Write evaluated forecasts to ``predictions``, partitioned by model, and their per-symbol ``accuracy`` as CSV."""
    results = Results(spark, output)
    outcomes = score_outcomes(
        read_input(spark, scores, "model_scores"),
        read_input(spark, bars, "bars"),
        "fold",
    )
    # Empty partition values are read back as NULL. Model names are never NULL, so restore the empty string.
    predictions_df = results.store(
        "predictions", outcomes.rows(), partition_by="model"
    ).fillna({"model": ""})
    extra_aggs = (
        F.sum("label").alias("n_up"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    report_df = accuracy(predictions_df, STRATEGY_KEY, *extra_aggs)
    results.store_csv("accuracy", report_df, ACCURACY_REPORT_SCHEMA)
    return results.read_csv("accuracy", ACCURACY_REPORT_SCHEMA)
