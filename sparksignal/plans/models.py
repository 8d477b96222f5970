"""Queries that train or apply a classifier. Reports and models are written to a new path in the shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparksignal.jobs import direction, market_state, shapes, text, trading
from sparksignal.models import convnet
from sparksignal.models.logistic import fit_pooled_coefficients
from sparksignal.models.shape_network import score_windows
from sparksignal.operators.bars import BAR_KEY, price_series
from sparksignal.operators.indicators import FEATURES, LOOKBACK
from sparksignal.operators.rolling import strided_windows
from sparksignal.plans.splits import TEST_QUARTERS
from sparksignal.runtime import new_output_location
from sparksignal.sources.parameters import read_tensors
from sparksignal.sources.results import Results
from sparksignal.sources.tables import load_table, table_path

# Training cutoff dates for the out-of-sample backtest and the saved model, and the year of quarterly retraining.
BACKTEST_FROM = "2024-07-01"
SCORING_FROM = "2024-10-01"
RETRAINING_YEAR = 2024


def market_state_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return walk-forward predictions from a market-state random forest pooled across symbols."""
    return market_state.validate_pooled(
        spark, table_path(data_dir, "bars"), new_output_location(spark, "market-state")
    )


def per_symbol_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return walk-forward predictions from one market-state random forest per symbol."""
    return market_state.validate_per_symbol(
        spark, table_path(data_dir, "bars"), new_output_location(spark, "per-symbol")
    )


def calendar_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report split sizes, accuracy and ROC AUC of a pooled logistic model per label horizon and test quarter."""
    output_path = new_output_location(spark, "calendar-validation")
    return market_state.validate_on_calendar(
        spark, table_path(data_dir, "bars"), output_path, TEST_QUARTERS
    )


def quarterly_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from a market-state random forest retrained at the start of each quarter."""
    output_path = new_output_location(spark, "quarterly")
    return market_state.retrain_quarterly(
        spark, table_path(data_dir, "bars"), output_path, RETRAINING_YEAR
    )


def saved_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join scores from the reloaded random forest to the training run's scores for the same bars."""
    bars_path = table_path(data_dir, "bars")
    output_path = new_output_location(spark, "saved-model")
    original_scores_df = market_state.train(spark, bars_path, output_path, SCORING_FROM)
    model_exists = Results(spark, output_path).has("model")
    reloaded_scores_df = (
        market_state.score(spark, bars_path, output_path, output_path, SCORING_FROM)
        if model_exists
        else original_scores_df
    )
    joined_df = reloaded_scores_df.join(
        original_scores_df.selectExpr(*BAR_KEY, "p_up as p_up_before_save"),
        list(BAR_KEY),
    )
    return joined_df.select(
        *BAR_KEY, "label", "label_known", "p_up", "p_up_before_save", "prediction"
    )


def pooled_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic market-state model pooled across symbols and return its coefficients."""
    training_df = market_state.build_training_set(
        spark, table_path(data_dir, "bars")
    ).rows()
    return fit_pooled_coefficients(training_df.where("label_known"), FEATURES)


def linear_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the supplied linear model on every bar and return trading metrics per symbol."""
    input_paths = table_path(data_dir, "bars"), table_path(data_dir, "model_weights")
    return trading.backtest_linear(
        spark, *input_paths, new_output_location(spark, "backtest")
    )


def forest_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the market-state random forest and return the out-of-sample ledger."""
    output_path = new_output_location(spark, "forest-backtest")
    ledger_df = trading.backtest_forest(
        spark, table_path(data_dir, "bars"), output_path, BACKTEST_FROM
    )
    return ledger_df.select(*BAR_KEY, "returns", "p_up", "position", "net_return")


def next_step_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next-step random forest's predictions for the last 20% of each series."""
    return direction.next_step(
        spark,
        table_path(data_dir, "walk_points"),
        new_output_location(spark, "next-step"),
    )


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the lag features by importance in the next-step random forest."""
    return direction.rank_lag_features(load_table(spark, data_dir, "walk_points"))


def text_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify samples from their text tokens."""
    input_paths = table_path(data_dir, "sample_rows"), table_path(
        data_dir, "token_vocab"
    )
    return text.classify_text(
        spark, *input_paths, new_output_location(spark, "text-classifier")
    )


def language_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the supplied language model on the sample text and classify the samples."""
    input_paths = [
        table_path(data_dir, name)
        for name in ("sample_rows", "token_vocab", "token_vectors", "encoder_weights")
    ]
    return text.finetune_language_model(
        spark, *input_paths, new_output_location(spark, "language-model")
    )


def shapes_by_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify price paths with a random forest trained on shape features."""
    return shapes.classify_by_features(
        spark,
        table_path(data_dir, "price_paths"),
        new_output_location(spark, "shape-forest"),
    )


def shapes_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify price paths with a CNN trained on their raw points."""
    return shapes.classify_by_network(
        spark,
        table_path(data_dir, "price_paths"),
        new_output_location(spark, "shape-network"),
    )


def discovered_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each price path to the nearest of 24 representative paths by dynamic time warping distance."""
    return shapes.discover_patterns(
        spark,
        table_path(data_dir, "price_paths"),
        new_output_location(spark, "patterns"),
    )


def window_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each symbol's non-overlapping 60-bar windows of close and volume with the supplied CNN."""
    weights = read_tensors(
        load_table(spark, data_dir, "model_weights"), convnet.TENSOR_NAMES
    )
    channels = {"closes": "close", "volumes": "volume"}
    prices = price_series(load_table(spark, data_dir, "bars"), *channels.values())
    return score_windows(
        strided_windows(prices, channels, LOOKBACK, LOOKBACK), list(channels), weights
    )
