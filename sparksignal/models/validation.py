"""Walk-forward validation: each fold is trained on earlier blocks and tested on the next one."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from sparksignal.models.forest import ForestEstimator, ForestModel, predict_direction
from sparksignal.models.grouped_forest import score_groups
from sparksignal.operators.series import Series
from sparksignal.operators.splits import deal_to_folds, walk_forward_blocks
from sparksignal.runtime import run_concurrently, materialize


def predict_walk_forward_pooled(
    blocks_df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    estimator: ForestEstimator = ForestEstimator(),
    folds: int = 5,
) -> tuple[DataFrame, ForestModel | None]:
    """Fit one forest per fold on the materialized ``walk_forward_blocks`` of all series, with rows keyed by ``keys``.

    Returns the scored test rows and the last fold's model.
    """

    def fit_and_score_fold(fold: int) -> tuple[DataFrame, ForestModel | None]:
        model = estimator.fit(blocks_df.where(col("tested_in") < fold), keys, features)
        test_df = blocks_df.where(col("tested_in") == fold).withColumnRenamed(
            "tested_in", "fold"
        )
        return (
            materialize(
                predict_direction(model, test_df).select(
                    *keys, "fold", "label", "p_up", "prediction"
                )
            ),
            model,
        )

    predictions, models = zip(
        *run_concurrently(
            blocks_df.sparkSession, fit_and_score_fold, range(1, folds + 1)
        )
    )
    return reduce(DataFrame.union, predictions), models[-1]


def predict_walk_forward_per_series(
    series: Series,
    features: Sequence[str],
    estimator: ForestEstimator = ForestEstimator(),
    folds: int = 5,
) -> DataFrame:
    """Fit one forest per series and fold, and return the scored test rows with their fold's ``n_train``."""
    blocks_df = materialize(walk_forward_blocks(series.keep(*features, "label"), folds))
    scored_df = score_groups(
        blocks_df,
        [*series.keys, "fold"],
        "row_no",
        features,
        estimator,
        partial(deal_to_folds, folds=folds),
    )
    prediction = expr("int(p_up > 0.5) as prediction")
    return scored_df.select(
        *series.keys, *series.order, "fold", "n_train", "label", "p_up", prediction
    )
