"""Jobs that label bars as bullish or bearish and train classifiers on the nine indicator features."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from sparksignal.functions.clock import timestamp_literal, period_start
from sparksignal.functions.numeric import class_name, threshold_predict
from sparksignal.models.forest import (
    ForestEstimator,
    ForestModel,
    feature_importances,
    predict_direction,
)
from sparksignal.models.logistic import fit_pooled
from sparksignal.models.validation import (
    predict_walk_forward_pooled,
    predict_walk_forward_per_series,
)
from sparksignal.operators import metrics
from sparksignal.operators.bars import BAR_KEY, price_series
from sparksignal.operators.indicators import FEATURES, WARM_UP_ROWS, simple_returns
from sparksignal.operators.keyed import Lookup
from sparksignal.operators.labels import (
    HORIZON,
    MARKET_STATES,
    is_label_known_before,
    label_market_state,
    market_state_training_set,
    training_sets_by_horizon,
)
from sparksignal.operators.series import Series
from sparksignal.operators.splits import (
    GAP,
    TEST,
    TRAIN,
    assign_calendar_folds,
    has_role,
    is_training_row,
    walk_forward_blocks,
)
from sparksignal.runtime import (
    run_concurrently,
    materialize,
    materialize_and_clean_shuffle,
    scratch_scope,
)
from sparksignal.sources.results import Results, fingerprint
from sparksignal.sources.tables import read_input

_SCORE_COLUMNS = ("label", "label_known", "p_up", "prediction")


def build_training_set(
    spark: SparkSession, bars: str, horizon: int = HORIZON
) -> Series:
    """Compute features and labels from the feed at ``bars``."""
    return market_state_training_set(
        price_series(read_input(spark, bars, "bars"), "close", "volume"), horizon
    )


def fit_as_of(
    rows: DataFrame, cutoff: str | date, depth: int = ForestEstimator.depth
) -> ForestModel | None:
    """Fit a random forest on the labels known before the cutoff. ``rows`` is a materialized training set."""
    return ForestEstimator(depth=depth).fit(
        rows.where(is_label_known_before(timestamp_literal(cutoff))), BAR_KEY, FEATURES
    )


def label_states(
    spark: SparkSession, bars: str, output: str, horizon: int = HORIZON
) -> DataFrame:
    """Label each bar from its next ``horizon`` returns and write ``states``, partitioned by state."""
    labelled_series = label_market_state(
        simple_returns(price_series(read_input(spark, bars, "bars"), "close")), horizon
    )
    state_col = class_name("label", MARKET_STATES).alias("state")
    states_df = labelled_series.rows(
        "close", "forward_sum", "label", "label_known", "label_end", state_col
    )
    return Results(spark, output).store("states", states_df, partition_by="state")


def validate_pooled(
    spark: SparkSession,
    bars: str,
    output: str,
    folds: int = 5,
    depth: int = ForestEstimator.depth,
    horizon: int = HORIZON,
) -> DataFrame:
    """Run walk-forward validation of one pooled market-state forest, splitting each symbol's history into folds.

    Writes ``predictions``, ``class_counts``, ``matrix_size``, ``fold_accuracy`` and ``accuracy_summary``, plus the
    last fold's ``classification_report``, ``confusion_matrix`` and ``feature_importances``.
    """
    results = Results(spark, output)
    with scratch_scope(spark):
        blocks_df = walk_forward_blocks(
            build_training_set(spark, bars, horizon).keep(*FEATURES, "label"), folds
        )
        dataset_df = materialize_and_clean_shuffle(blocks_df.drop("row_no", "n_rows"))
        predictions_df, model = predict_walk_forward_pooled(
            dataset_df, BAR_KEY, FEATURES, ForestEstimator(depth=depth), folds
        )
        fold_accuracy_df = metrics.accuracy(predictions_df, ["fold"])
        last_fold_df = predictions_df.where(col("fold") == folds)
        results.store_all(
            predictions=predictions_df,
            class_counts=metrics.class_counts(dataset_df),
            matrix_size=metrics.matrix_size(dataset_df, FEATURES),
            fold_accuracy=fold_accuracy_df,
            accuracy_summary=metrics.accuracy_summary(fold_accuracy_df),
            classification_report=metrics.classification_report(
                last_fold_df, MARKET_STATES
            ),
            confusion_matrix=metrics.named_confusion_matrix(
                last_fold_df, MARKET_STATES
            ),
            feature_importances=feature_importances(spark, model, FEATURES),
        )
    return results.read("predictions")


def validate_per_symbol(
    spark: SparkSession,
    bars: str,
    output: str,
    folds: int = 5,
    depth: int = ForestEstimator.depth,
    horizon: int = HORIZON,
) -> DataFrame:
    """Run walk-forward validation of a separate market-state forest for each symbol.

    Writes ``predictions`` and the per-symbol ``fold_accuracy`` and ``accuracy_summary``.
    """
    results = Results(spark, output)
    predictions_df = predict_walk_forward_per_series(
        build_training_set(spark, bars, horizon),
        FEATURES,
        ForestEstimator(depth=depth),
        folds,
    )
    predictions_df = results.store("predictions", predictions_df)
    fold_accuracy_df = metrics.accuracy(predictions_df, ["symbol", "fold"])
    results.store_all(
        fold_accuracy=fold_accuracy_df,
        accuracy_summary=metrics.accuracy_summary(fold_accuracy_df, ["symbol"]),
    )
    return predictions_df


def validate_on_calendar(
    spark: SparkSession,
    bars: str,
    output: str,
    boundaries: Sequence[str],
    horizons: Sequence[int] = (5, 20, 60),
) -> DataFrame:
    """Validate a pooled logistic market-state model on calendar folds, for several label horizons.

    Each fold tests on the period between two ``boundaries`` and trains only on labels that ended before it, which
    prevents look-ahead leakage across symbols. Writes the test ``predictions``, the ``folds`` with their row counts,
    accuracy and ROC AUC, and an ``accuracy_summary`` per horizon.
    """
    results = Results(spark, output)
    fold_keys = ["horizon", "fold"]
    prices = price_series(read_input(spark, bars, "bars"), "close", "volume")
    features_df = materialize(training_sets_by_horizon(prices, horizons))
    horizon_labels = array(*[f"ahead{index}" for index in range(len(horizons))])
    labelled_df = features_df.select(*BAR_KEY, *FEATURES, inline(horizon_labels)).where(
        "label_known"
    )
    split_df = assign_calendar_folds(labelled_df, boundaries, "ts", "label_end")
    horizon_fold_pairs = product(horizons, range(1, len(boundaries)))
    fold_ids = [
        struct(lit(horizon).alias("horizon"), lit(fold).alias("fold"))
        for horizon, fold in horizon_fold_pairs
    ]

    fold_conditions = [
        (col("horizon") == fold_id["horizon"]) & (col("fold") == fold_id["fold"])
        for fold_id in fold_ids
    ]
    # Fit all models from a single row per bar, before it is exploded by horizon and fold.
    label_cols = [
        _training_label(index, test_start)
        for index, test_start in product(range(len(horizons)), boundaries[:-1])
    ]
    models = fit_pooled(features_df, FEATURES, label_cols)
    p_up_cols = [
        when(in_fold, model.p_up() if model else None).cast("double")
        for in_fold, model in zip(fold_conditions, models)
    ]

    test_df = split_df.where(has_role(TEST)).withColumn("p_up", coalesce(*p_up_cols))
    test_df = test_df.select(
        *fold_keys,
        *BAR_KEY,
        "label",
        "p_up",
        threshold_predict("p_up").alias("prediction"),
    )
    metrics_df = metrics.roc_auc(
        results.store("predictions", test_df).where("p_up is not null"), fold_keys
    )

    fold_sizes = (
        spark.tvf.inline(array(*fold_ids))
        .unionByName(split_df, allowMissingColumns=True)
        .groupBy(*fold_keys)
    )
    fold_sizes = fold_sizes.agg(
        *(count_if(has_role(role)).alias(f"n_{role}") for role in (TRAIN, GAP, TEST)),
        F.max(when(has_role(TRAIN), col("label_end"))).alias("last_label_end"),
    )
    folds_df = results.store(
        "folds",
        fold_sizes.join(
            metrics_df.select(*fold_keys, "accuracy", "auc"), fold_keys, "left"
        ),
    )
    results.store(
        "accuracy_summary",
        metrics.accuracy_summary(folds_df.where("accuracy is not null"), ["horizon"]),
    )
    return folds_df


def _training_label(horizon_index: int, start: str) -> Column:
    """Return the label for a horizon, or NULL outside the training set of the fold tested from ``start``."""
    is_training = col(f"ahead{horizon_index}.label_known") & is_training_row(
        timestamp_literal(start), "ts", f"ahead{horizon_index}.label_end"
    )
    return when(is_training, col(f"ahead{horizon_index}.label"))


def train(
    spark: SparkSession,
    bars: str,
    output: str,
    cutoff: str,
    depth: int = ForestEstimator.depth,
    horizon: int = HORIZON,
) -> DataFrame:
    """Train the market-state forest on the labels known at a cutoff and save it, with its feature names, as ``model``.

    Also writes ``holdout``, the new model's scores from the cutoff onward, and ``warm_up``, the earliest timestamp
    that scoring must read for each symbol. No model is saved if there are no training rows.
    """
    results = Results(spark, output)
    dataset_df = materialize(build_training_set(spark, bars, horizon).rows())
    model = fit_as_of(dataset_df, cutoff, depth)
    if model:
        results.store("warm_up", _get_warmup_starts(dataset_df, cutoff))
        results.store("model", model.table(spark))
    holdout_df = predict_direction(
        model, dataset_df.where(col("ts") >= timestamp_literal(cutoff))
    ).where(lit(model is not None))
    return results.store("holdout", holdout_df.select(*BAR_KEY, *_SCORE_COLUMNS))


def _get_warmup_starts(rows: DataFrame, cutoff: str) -> DataFrame:
    """Return the warm-up start per symbol with enough history. Older bars can't affect features from the cutoff on."""
    history = Series.of(
        rows.where(col("ts") < timestamp_literal(cutoff)).select(*BAR_KEY),
        ["symbol"],
        ["ts"],
    )
    warmup_starts_df = (
        history.numbered("row_no", "n_rows")
        .rows()
        .where(col("n_rows") - col("row_no") == WARM_UP_ROWS)
    )
    return warmup_starts_df.select(
        "symbol",
        col("ts").alias("read_from"),
        timestamp_literal(cutoff).alias("valid_from"),
    )


def score(
    spark: SparkSession,
    bars: str,
    trained: str,
    output: str,
    start: str,
    horizon: int = HORIZON,
) -> DataFrame:
    """Score bars from ``start`` onward with the model saved at ``trained``, and write ``scores``.

    If ``start`` is at or after the model's cutoff, features use a bounded warm-up window instead of the full history.
    """
    model_store = Results(spark, trained)
    model = ForestModel.of(model_store.read("model"))
    warmup_df = model_store.read("warm_up").where(
        (col("valid_from") <= timestamp_literal(start)) & lit(horizon < WARM_UP_ROWS)
    )
    feed_df = Lookup(warmup_df, ["symbol"]).join(
        read_input(spark, bars, "bars"), "left"
    )
    prices = price_series(
        feed_df.where("read_from is null or ts >= read_from"), "close", "volume"
    )
    features_df = (
        market_state_training_set(prices, horizon)
        .rows()
        .where(col("ts") >= timestamp_literal(start))
    )
    return Results(spark, output).store(
        "scores",
        predict_direction(model, features_df).select(*BAR_KEY, *_SCORE_COLUMNS),
    )


def retrain_quarterly(
    spark: SparkSession,
    bars: str,
    output: str,
    year: int,
    depth: int = ForestEstimator.depth,
    horizon: int = HORIZON,
) -> DataFrame:
    """Retrain the market-state forest at the start of each quarter of a year, and score that quarter.

    Writes each quarter's ``model``, ``scores`` and ``accuracy`` to a directory named after its start date. A rerun
    rescores only if the feed has changed, and refits a quarter only if the bars before it have changed.
    """
    quarter_starts = [date(year, month, 1) for month in (1, 4, 7, 10)]
    quarter_stores = {
        start: Results(spark, f"{output}/{start}") for start in quarter_starts
    }
    fingerprint_cols = "bar_id", lit(depth), lit(horizon)
    history_fingerprints = [
        fingerprint(
            *fingerprint_cols, where=col("ts") < timestamp_literal(start)
        ).alias(str(start))
        for start in quarter_starts
    ]
    fingerprints = (
        read_input(spark, bars, "bars")
        .agg(fingerprint(*fingerprint_cols).alias("feed"), *history_fingerprints)
        .first()
    )

    def retrain_quarter(start: date) -> None:
        results = quarter_stores[start]
        if results.has("model", fingerprints[str(start)]):
            model = ForestModel.of(results.read("model"))
        elif model := fit_as_of(dataset_df, start, depth):
            results.store("model", model.table(spark), source=fingerprints[str(start)])
        labelled_scores_df = results.store(
            "scores", _score_quarter(dataset_df, start, model)
        ).where("label_known")
        results.store(
            "accuracy",
            metrics.accuracy(labelled_scores_df, ["quarter"]),
            source=fingerprints.feed,
        )

    if pending_quarters := [
        start
        for start in quarter_starts
        if not quarter_stores[start].has("accuracy", fingerprints.feed)
    ]:
        with scratch_scope(spark):
            dataset_df = materialize_and_clean_shuffle(
                build_training_set(spark, bars, horizon)
                .rows()
                .where(F.year("ts") <= year)
            )
            run_concurrently(spark, retrain_quarter, pending_quarters)
    return reduce(
        DataFrame.union, [results.read("scores") for results in quarter_stores.values()]
    )


def _score_quarter(
    rows: DataFrame, start: date, model: PipelineModel | None
) -> DataFrame:
    n_train = (
        lit(rows.where(is_label_known_before(timestamp_literal(start))).count())
        .cast("long")
        .alias("n_train")
    )
    quarter_df = rows.where(period_start("ts", "quarter") == start).where(
        lit(model is not None)
    )
    return predict_direction(model, quarter_df).select(
        *BAR_KEY, lit(start).alias("quarter"), n_train, *_SCORE_COLUMNS
    )
