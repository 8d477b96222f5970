"""Queries that evaluate logged forecasts with classification metrics and trading backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from sparksignal.functions.clock import period_start
from sparksignal.functions.trading import RiskLimits, TradingRules
from sparksignal.jobs.trading import backtest_portfolios, publish_evaluation
from sparksignal.operators import forecasts, metrics, strategy
from sparksignal.operators.bars import price_series
from sparksignal.operators.indicators import simple_returns
from sparksignal.operators.labels import DIRECTIONS, label_market_state
from sparksignal.operators.series import Series
from sparksignal.runtime import new_output_location
from sparksignal.sources.tables import load_table, table_path

# Parameter grid for the sweep: entry thresholds in percent and transaction costs in basis points.
SWEPT_THRESHOLDS = (55, 60, 70)
SWEPT_COSTS = (0, 5, 10, 20)


def _load_outcomes(spark: SparkSession, data_dir: str, *extra_cols: str) -> Series:
    return forecasts.score_outcomes(
        load_table(spark, data_dir, "model_scores"),
        load_table(spark, data_dir, "bars"),
        *extra_cols,
    )


def _build_ledger(spark: SparkSession, data_dir: str) -> Series:
    return strategy.trade_ledger(
        _load_outcomes(spark, data_dir).keep("p_up", "returns")
    )


def score_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid forecast to its bar's return and flag whether it was correct."""
    return _load_outcomes(spark, data_dir, "fold").rows(
        "fold", "p_up", "returns", "label", "prediction", "correct"
    )


def published_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the evaluation report and read back the accuracy per model and symbol."""
    input_paths = table_path(data_dir, "model_scores"), table_path(data_dir, "bars")
    return publish_evaluation(
        spark, *input_paths, new_output_location(spark, "evaluation")
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's forecasts by actual and predicted direction."""
    return metrics.confusion_matrix(
        _load_outcomes(spark, data_dir).rows(), len(DIRECTIONS), ["model"]
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 per direction, plus accuracy and averages."""
    return metrics.classification_report(
        _load_outcomes(spark, data_dir).rows(), DIRECTIONS, ["model"]
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model."""
    return metrics.roc_auc(_load_outcomes(spark, data_dir).rows(), ["model"]).drop(
        "accuracy"
    )


def monthly_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC per model and month, to within 0.005."""
    outcomes_df = (
        _load_outcomes(spark, data_dir)
        .rows()
        .withColumn("month", period_start("ts", "month"))
    )
    return metrics.approx_roc_auc(outcomes_df, ["model", "month"])


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate accuracy and ROC AUC across validation folds per model and symbol."""
    return metrics.cv_summary(
        _load_outcomes(spark, data_dir, "fold").rows(), forecasts.STRATEGY_KEY
    )


def look_ahead_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for look-ahead bias by comparing each model's accuracy on forecasts scored before and after their bar."""
    return forecasts.look_ahead_audit(
        _load_outcomes(spark, data_dir, "scored_at").rows()
    )


def position_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute position size, direction and signed exposure from the latest forecast for each bar."""
    size = RiskLimits().size()
    position = TradingRules().position()
    columns = (
        size.alias("size"),
        position.alias("position"),
        zeroifnull(position * size).alias("exposure"),
    )
    return forecasts.get_latest_scores(
        load_table(spark, data_dir, "model_scores")
    ).select(*forecasts.STRATEGY_KEY, "ts", *columns)


def trade_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the position and the return net of costs for each forecast."""
    return _build_ledger(spark, data_dir).rows(
        "p_up", "returns", "position", "cost", "net_return"
    )


def equity_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the equity curve, running peak and drawdown per model and symbol."""
    return strategy.equity_drawdown(
        _build_ledger(spark, data_dir).keep("net_return")
    ).rows("equity", "peak", "drawdown")


def trading_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Sharpe ratio, max drawdown, win rate, profit factor and turnover per model and symbol."""
    return strategy.trading_performance(_build_ledger(spark, data_dir))


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest an equal-weighted portfolio per model and return daily results net of costs and slippage."""
    input_paths = table_path(data_dir, "model_scores"), table_path(data_dir, "bars")
    return backtest_portfolios(
        spark, *input_paths, new_output_location(spark, "portfolios")
    )


def risk_gated_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ledger with positions sized by confidence, halting permanently once drawdown exceeds 2%."""
    ledger = strategy.risk_gated_ledger(_load_outcomes(spark, data_dir))
    return ledger.rows("stopped", "size", "position", "net_return", "drawdown")


def stop_loss_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trade's return with and without a 2% stop-loss."""
    return strategy.stop_loss_trades(_build_ledger(spark, data_dir))


def cost_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trading metrics for twelve combinations of entry threshold and transaction cost."""
    return strategy.cost_threshold_sweep(
        _load_outcomes(spark, data_dir), SWEPT_THRESHOLDS, SWEPT_COSTS
    ).drop("n_bars")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by median Sharpe ratio."""
    return strategy.model_leaderboard(_load_outcomes(spark, data_dir))


def performance_by_market_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's trading performance on bullish and bearish bars."""
    labels = label_market_state(
        simple_returns(price_series(load_table(spark, data_dir, "bars"), "close"))
    )
    return strategy.performance_by_market_state(
        _build_ledger(spark, data_dir).rows(), labels.rows()
    )
