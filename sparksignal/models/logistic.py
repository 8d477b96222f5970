"""L2-regularized logistic regression on standardized features.

Every fit minimizes the total log loss plus half the sum of squared coefficients; the intercept is not penalized.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    expr,
    first,
    lit,
    max_by,
    posexplode,
    split,
    sqrt,
    var_pop,
)

from sparksignal.functions.arrays import stack_columns, to_list_array
from sparksignal.functions.numeric import ZERO_STD_TOLERANCE, evaluate_once, scale_of
from sparksignal.operators.series import Series
from sparksignal.operators.splits import walk_forward_blocks
from sparksignal.operators.strategy import Scorer
from sparksignal.runtime import materialize, drop_materialized
from sparksignal.sources.parameters import read_tensors

_COEFFICIENTS_SCHEMA = "term string, center double, scale double, coefficient double"
_MAX_ITERATIONS = 1000
_CONVERGENCE_TOLERANCE = 1e-10


class LinearModel(NamedTuple):
    """A logistic regression model on standardized features."""

    features: Sequence[str]
    centers: Sequence[float]
    scales: Sequence[float]
    coefficients: Sequence[float]
    intercept: float

    def p_up(self) -> Column:
        """Return the probability of label 1 as a single column expression."""
        terms = " + ".join(
            f"{coefficient!r}D * (`{name}` - {center!r}D) / {scale!r}D"
            for name, center, scale, coefficient in zip(*self[:-1], strict=True)
        )
        return expr(f"1 / (1 + exp(-({self.intercept!r}D + ({terms}))))")


def load_linear_scorer(weights: DataFrame, features: Sequence[str]) -> Scorer:
    """Load a scorer from the ``linear.*`` tensors of a weights table."""
    tensor_names = [
        f"linear.{suffix}" for suffix in ("center", "scale", "coef", "bias")
    ]
    tensors = read_tensors(weights, tensor_names)
    *feature_params, (bias,) = (tensors[name].tolist() for name in tensor_names)
    return lambda rows: rows.withColumn(
        "p_up", LinearModel(features, *feature_params, bias).p_up()
    )


def fit_pooled_coefficients(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit a model with :func:`fit_pooled` and return one row per term, or no rows if it could not be fitted."""
    (model,) = fit_pooled(rows, features, [col("label")])
    terms = (
        _terms(
            features,
            model.centers,
            model.scales,
            [*model.coefficients, model.intercept],
        )
        if model
        else []
    )
    return rows.sparkSession.createDataFrame(terms, _COEFFICIENTS_SCHEMA)


def fit_pooled(
    rows: DataFrame, features: Sequence[str], labels: Sequence[Column]
) -> list[LinearModel | None]:
    """Fit one model per label column on its non-NULL rows. A model is ``None`` unless both classes are present.

    The rows are materialized once for all models, and each pass takes one damped Newton step per model.
    """
    encoded_labels = concat(
        *[coalesce(label.cast("int").cast("string"), lit("-")) for label in labels]
    )
    rows = rows.select(*features, evaluate_once(encoded_labels).alias("_labels"))
    rows = materialize(rows.where(col("_labels") != "-" * len(labels)))
    scalers = _fit_pooled_scalers(rows, features)
    models = [None] * len(labels)
    trial_weights = {model_id: np.zeros(len(features) + 1) for model_id in scalers}
    best = dict.fromkeys(scalers, (np.inf, None))
    penalty_mask = np.append(np.ones(len(features)), 0)
    for _ in range(_MAX_ITERATIONS):
        if not trial_weights:
            break
        for model_id, sums in _compute_loss_terms(
            rows, features, scalers, trial_weights
        ).items():
            if not np.isfinite(sums).all():
                raise ValueError("Features and labels must be finite numbers.")
            weights, (best_loss, best_weights) = trial_weights[model_id], best[model_id]
            (loss,), gradient, hessian = np.split(sums, [1, 1 + len(weights)])
            if (trial_loss := loss + penalty_mask @ weights**2 / 2) > best_loss * (
                1 + _CONVERGENCE_TOLERANCE
            ):
                trial_weights[model_id] = (weights + best_weights) / 2
                continue
            hessian = hessian.reshape(len(weights), -1) + np.diag(penalty_mask)
            step = np.linalg.solve(hessian, gradient + penalty_mask * weights)
            best[model_id], trial_weights[model_id] = (
                trial_loss,
                weights,
            ), weights - step
            *coefficients, intercept = trial_weights[model_id].tolist()
            models[model_id] = LinearModel(
                features, *scalers[model_id], coefficients, intercept
            )
            # Convergence is quadratic, so the next step would be about the square of this one.
            if step @ step < _CONVERGENCE_TOLERANCE:
                del trial_weights[model_id]
    drop_materialized(rows)
    return models


def _fit_pooled_scalers(rows: DataFrame, features: Sequence[str]) -> dict[int, list]:
    """Compute the centers and scales of each model with both classes by merging statistics grouped by ``_labels``."""
    stats_df = rows.groupBy("_labels").agg(
        count("*").alias("n"),
        array(*map(avg, features)).alias("means"),
        array(*map(var_pop, features)).alias("variances"),
    )
    stats_df = stats_df.select(
        "*", posexplode(split("_labels", "")).alias("model", "label")
    ).where("label != '-'")
    stats_df = stats_df.withColumn(
        "origin", max_by("means", "n").over(Window.partitionBy("model"))
    )
    centers, scales = [], []
    for index in range(len(features)):
        offset = col("means")[index] - col("origin")[index]
        second_moment = col("variances")[index] + offset * offset
        mean_offset, second_moment = (
            F.sum(col("n") * value) / F.sum("n") for value in (offset, second_moment)
        )
        centers.append(first("origin")[index] + mean_offset)
        scales.append(scale_of(sqrt(F.abs(second_moment - mean_offset * mean_offset))))
    scalers_df = stats_df.groupBy("model").agg(
        F.min("label") < F.max("label"), array(*centers), array(*scales)
    )
    return {
        model_id: scaler
        for model_id, has_both_classes, *scaler in scalers_df.collect()
        if has_both_classes
    }


def _compute_loss_terms(
    rows: DataFrame,
    features: Sequence[str],
    scalers: dict[int, list],
    trial_weights: dict[int, np.ndarray],
) -> dict[int, np.ndarray]:
    """Return each model's total log loss, gradient and flattened Hessian at its trial weights, as one array."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in filter(len, batches):
            matrix = np.stack(
                [batch[name].to_numpy(zero_copy_only=False) for name in features]
            )
            encoded_labels = batch["_labels"].cast(
                pa.binary(len(batch["_labels"][0].as_py()))
            )
            encoded_labels = np.ndarray(
                (len(encoded_labels), encoded_labels.type.byte_width),
                np.uint8,
                encoded_labels.buffers()[1],
            )
            for model_id, weights in trial_weights.items():
                labeled_indices = np.flatnonzero(
                    encoded_labels[:, model_id] != ord("-")
                )
                (center, scale), design = np.array(scalers[model_id])[
                    :, :, None
                ], np.ones((len(weights), len(labeled_indices)))
                np.multiply(
                    matrix.take(labeled_indices, axis=1) - center,
                    1 / scale,
                    out=design[:-1],
                )
                logits = weights @ design
                is_positive = encoded_labels[labeled_indices, model_id] == ord("1")
                neg_log_p = np.logaddexp(0, -logits)
                p = np.exp(-neg_log_p)
                loss = neg_log_p.sum() + logits @ ~is_positive
                loss_terms = [
                    [loss],
                    design @ (p - is_positive),
                    (design * (p * (1 - p)) @ design.T).ravel(),
                ]
                sums[model_id] = sums.get(model_id, 0) + np.concatenate(loss_terms)
        if sums:
            yield pa.record_batch(
                {
                    "model": list(sums),
                    "sums": to_list_array(np.stack(list(sums.values()))),
                }
            )

    total = vector_to_array(Summarizer.sum(array_to_vector(col("sums"))))
    totals_df = (
        rows.mapInArrow(aggregate_partition, "model bigint, sums array<double>")
        .groupBy("model")
        .agg(total)
    )
    return {model_id: np.array(sums) for model_id, sums in totals_df.collect()}


def fit_series_coefficients(
    series: Series, features: Sequence[str], label: str
) -> DataFrame:
    """Fit one model per series that has both classes, and return one row per series and term.

    Each series must fit in a single task.
    """
    keys = series.keys
    rows = series.rows(*features, label)

    def fit(table: pa.Table) -> pa.Table:
        matrix = stack_columns(table, features)
        center, scale = _fit_scaler(matrix)
        weights = newton_fit((matrix - center) / scale, table[label].to_numpy())
        terms = _terms(
            features,
            center,
            scale,
            np.zeros(len(features) + 1) if weights is None else weights,
        )
        for key in keys:
            terms = terms.append_column(key, pa.repeat(table[key][0], len(terms)))
        return terms.slice(0, 0) if weights is None else terms

    return rows.groupBy(*keys).applyInArrow(
        fit, f"{rows.select(*keys).schema.toDDL()}, {_COEFFICIENTS_SCHEMA}"
    )


def logistic_walk_forward(
    series: Series, features: Sequence[str], label: str, folds: int = 5
) -> DataFrame:
    """Fit a scaler and a model per series and fold, and return the test rows with ``fold``, ``label`` and ``p_up``.

    Each series must fit in a single task, which runs all its folds. Folds with only one training class are skipped.
    """
    output_cols = [*series.keys, *series.order, "n_rows", "fold", "label"]
    rows = walk_forward_blocks(series, folds).withColumnsRenamed(
        {label: "label", "tested_in": "fold"}
    )
    rows = rows.where("fold is not null").select(*output_cols, *features)

    def fit_and_score(table: pa.Table) -> pa.Table:
        matrix = stack_columns(table, features)
        labels = table["label"].to_numpy()
        test_fold = table["fold"].to_numpy()
        p_up = np.full(len(table), np.nan)
        for fold in range(1, folds + 1):
            is_train = test_fold < fold
            is_test = test_fold == fold
            center, scale = _fit_scaler(matrix[is_train])
            scaled = (matrix - center) / scale
            if (weights := newton_fit(scaled[is_train], labels[is_train])) is not None:
                p_up[is_test] = _sigmoid(
                    (scaled[is_test] * weights[:-1]).sum(axis=1) + weights[-1]
                )
        return (
            table.select(output_cols)
            .append_column("p_up", pa.array(p_up))
            .filter(~np.isnan(p_up))
        )

    return rows.groupBy(*series.keys).applyInArrow(
        fit_and_score, rows.select(*output_cols).schema.add("p_up", "double")
    )


def logistic_predict_latest(
    series: Series,
    features: Sequence[str],
    label: str,
    is_train: Column,
    is_ready: Column,
) -> DataFrame:
    """Fit a model per series on its ``is_train`` rows, and return its latest row with ``n_train`` and ``p_up``.

    Each series must fit in a single task. ``p_up`` is NULL unless the latest row satisfies ``is_ready`` and the
    training rows contain both classes.
    """
    output_cols = [*series.keys, *series.order]
    rows = series.rows(
        *features, label, is_train.alias("trains"), is_ready.alias("ready")
    )
    sort_keys = [(name, "ascending") for name in series.order]

    def fit_and_forecast(table: pa.Table) -> pa.Table:
        table = table.sort_by(sort_keys)
        train_table = table.filter(table["trains"])
        latest_row = table.slice(len(table) - 1)
        p_up = [None]
        if len(train_table) and latest_row["ready"][0].as_py():
            matrix = stack_columns(train_table, features)
            center, scale = _fit_scaler(matrix)
            if (
                weights := newton_fit(
                    (matrix - center) / scale, train_table[label].to_numpy()
                )
            ) is not None:
                p_up = _sigmoid(
                    (stack_columns(latest_row, features) - center)
                    / scale
                    @ weights[:-1]
                    + weights[-1]
                )
        forecast = latest_row.select(output_cols).append_column(
            "n_train", pa.array([len(train_table)])
        )
        return forecast.append_column("p_up", pa.array(p_up, pa.float64()))

    schema = (
        rows.select(*output_cols).schema.add("n_train", "long").add("p_up", "double")
    )
    return rows.groupBy(*series.keys).applyInArrow(fit_and_forecast, schema)


def _fit_scaler(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's mean and population standard deviation, using a scale of 1 for constant columns."""
    std = (matrix - matrix[0]).std(axis=0)
    return matrix.mean(axis=0), np.where(std < ZERO_STD_TOLERANCE, 1, std)


def newton_fit(features: np.ndarray, labels: np.ndarray) -> np.ndarray | None:
    """Fit by damped Newton steps. Return the coefficients followed by the intercept, or ``None`` for a single class."""
    if labels.min() == labels.max():
        return None
    design = np.column_stack([features, np.ones(len(labels))])
    penalty_mask = np.append(np.ones(features.shape[1]), 0)

    def objective(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (design @ weights)).sum()
            + penalty_mask @ weights**2 / 2
        )

    weights = np.zeros(design.shape[1])
    best_loss = objective(weights)
    for _ in range(_MAX_ITERATIONS):
        p = _sigmoid(design @ weights)
        hessian = design.T * (p * (1 - p)) @ design + np.diag(penalty_mask)
        step = np.linalg.solve(
            hessian, design.T @ (p - labels) + penalty_mask * weights
        )
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            break
        while (
            trial_loss := objective(weights - step)
        ) > best_loss + _CONVERGENCE_TOLERANCE:
            step /= 2
        weights, best_loss = weights - step, trial_loss
    return weights


def _sigmoid(scores: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -scores))


def _terms(
    features: Sequence[str],
    centers: Sequence[float],
    scales: Sequence[float],
    weights: Sequence[float],
) -> pa.Table:
    columns = [[*features, "intercept"], [*centers, 0.0], [*scales, 1.0], weights]
    return pa.table(columns, names=["term", "center", "scale", "coefficient"])
