"""Jobs that predict the next direction (up or down) of a univariate time series from its lag features."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, lit

from sparksignal.functions.numeric import all_not_null, threshold_predict
from sparksignal.jobs.ingest import load_monthly_files
from sparksignal.models.forest import (
    ForestEstimator,
    ForestModel,
    feature_importances,
    predict_direction,
)
from sparksignal.models.logistic import logistic_predict_latest, logistic_walk_forward
from sparksignal.operators import metrics
from sparksignal.operators.labels import DIRECTIONS
from sparksignal.operators.splits import (
    TEST,
    TRAIN,
    chronological_split,
    has_role,
    head_and_tail,
)
from sparksignal.operators.supervised import (
    LAG_FEATURES,
    lag_feature_table,
    monthly_feature_table,
    monthly_feature_names,
    monthly_supervised_table,
    build_walk_series,
)
from sparksignal.runtime import materialize, scratch_scope
from sparksignal.sources.monthly_files import (
    filter_to_frequency,
    to_monthly_series,
    months_per_step,
)
from sparksignal.sources.results import Results
from sparksignal.sources.tables import read_input

_STEP_KEY = ("series_id", "idx")


def fit_next_step_forest(
    points: DataFrame, train_share: float = 0.8, depth: int = ForestEstimator.depth
) -> tuple[ForestModel | None, DataFrame]:
    """Fit one random forest on the earliest rows of every series. Return it and all feature rows with their ``role``."""
    features_df = materialize(_build_split_features(points, train_share))
    return _fit_lag_forest(features_df.where(has_role(TRAIN)), depth), features_df


def rank_lag_features(
    points: DataFrame, train_share: float = 0.8, depth: int = ForestEstimator.depth
) -> DataFrame:
    """Return the :func:`feature_importances` of the next-step random forest.

    Only the training data is materialized, and it is cleaned up after fitting.
    """
    with scratch_scope(points.sparkSession):
        train_df = _build_split_features(points, train_share).where(has_role(TRAIN))
        model = _fit_lag_forest(
            materialize(train_df.select(*_STEP_KEY, *LAG_FEATURES, "target")), depth
        )
    return feature_importances(points.sparkSession, model, LAG_FEATURES)


def _build_split_features(points: DataFrame, train_share: float) -> DataFrame:
    return chronological_split(
        lag_feature_table(build_walk_series(points)), train_share
    )


def _fit_lag_forest(train_df: DataFrame, depth: int) -> ForestModel | None:
    return ForestEstimator(depth=depth).fit(train_df, _STEP_KEY, LAG_FEATURES, "target")


def next_step(
    spark: SparkSession,
    points: str,
    output: str,
    train_share: float = 0.8,
    depth: int = ForestEstimator.depth,
) -> DataFrame:
    """Predict each series' next-step direction with a random forest and evaluate it on a chronological holdout.

    Writes ``predictions``, ``split_summary``, ``accuracy``, ``classification_report``, ``confusion_matrix`` and
    ``feature_importances``. If there is no training data, every predicted probability defaults to 0.5.
    """
    result_store = Results(spark, output)
    model, features_df = fit_next_step_forest(
        read_input(spark, points, "walk_points"), train_share, depth
    )
    scored_df = predict_direction(model, features_df.where(has_role(TEST))).fillna(
        {"p_up": 0.5, "prediction": 0}
    )
    scored_df = scored_df.select(
        "series_id", "idx", "value", "target", "p_up", "prediction"
    )
    predictions_df = result_store.store(
        "predictions",
        scored_df.withColumn("correct", col("prediction") == col("target")),
    )
    eval_df = predictions_df.withColumnRenamed("target", "label")
    result_store.store_all(
        split_summary=metrics.split_summary(
            features_df.withColumnRenamed("target", "label"), [], LAG_FEATURES
        ),
        accuracy=metrics.accuracy(eval_df),
        classification_report=metrics.classification_report(eval_df, DIRECTIONS),
        confusion_matrix=metrics.named_confusion_matrix(eval_df, DIRECTIONS),
        feature_importances=feature_importances(spark, model, LAG_FEATURES),
    )
    return predictions_df


def monthly_updown(
    spark: SparkSession,
    folder: str,
    output: str,
    folds: int = 5,
    season: int = 12,
    max_lag: int = 12,
    frequency: str = "MS",
) -> DataFrame:
    """Predict whether each series rises next month, with one logistic regression per series and walk-forward fold.

    Writes the outputs of ``load_monthly_files``, each series' mean accuracy and ROC AUC as ``scores``, and its last
    36 months as ``recent_months``. If ``frequency`` is QS or YS, ``season`` and ``max_lag`` are in quarters or years.
    """
    result_store = Results(spark, output)
    monthly_series = to_monthly_series(
        load_monthly_files(spark, folder, output, frequency)
    )
    feature_table = monthly_supervised_table(monthly_series, max_lag, season)
    scored_df = logistic_walk_forward(
        feature_table, monthly_feature_names(max_lag), "up", folds
    )
    summary_df = metrics.cv_summary(
        scored_df.withColumn("prediction", threshold_predict("p_up")),
        ["file_name", "n_rows"],
    )
    result_store.store_all(
        scores=summary_df.select(
            "file_name",
            "n_rows",
            col("n_folds").cast("int"),
            col("mean_accuracy").alias("accuracy"),
            col("mean_auc").alias("auc"),
        ),
        recent_months=head_and_tail(monthly_series, head=0).select(
            "file_name", "month", "value"
        ),
    )
    return result_store.read("scores")


def next_period_outlook(
    spark: SparkSession,
    folder: str,
    output: str,
    frequencies: Sequence[str] = ("MS", "QS"),
    season: int | None = None,
    max_lag: int | None = None,
) -> DataFrame:
    """Forecast whether each series rises in the month, quarter or year after its last observation.

    ``season`` and ``max_lag`` are measured in periods and default to one year. Writes the outputs of
    ``load_monthly_files`` and the ``forecasts`` table.
    """
    grid_df = load_monthly_files(spark, folder, output)

    def build_forecast(frequency: str) -> DataFrame:
        step_months = months_per_step(frequency)
        lag_count = max_lag or 12 // step_months
        feature_table = monthly_feature_table(
            to_monthly_series(filter_to_frequency(grid_df, frequency)),
            lag_count,
            season or 12 // step_months,
        )
        has_features = all_not_null("y", *monthly_feature_names(lag_count))
        return logistic_predict_latest(
            feature_table,
            monthly_feature_names(lag_count),
            "up",
            has_features & all_not_null("y_next"),
            has_features,
        ).select(
            "file_name",
            lit(frequency).alias("freq"),
            col("month").alias("last_date"),
            add_months("month", step_months).alias("target_date"),
            "n_train",
            "p_up",
            threshold_predict("p_up").alias("prediction"),
        )

    return Results(spark, output).store(
        "forecasts", reduce(DataFrame.union, map(build_forecast, frequencies))
    )
