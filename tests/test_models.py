"""Tests for the learning algorithms: optimality, gradients and held-out accuracy."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pytest import approx

from sparksignal.models import convnet
from sparksignal.models.forest import (
    ForestEstimator,
    feature_importances,
    predict_direction,
)
from sparksignal.models.grouped_forest import score_groups
from sparksignal.models.logistic import newton_fit, fit_pooled_coefficients
from sparksignal.models.shape_network import train_network
from sparksignal.models.token_classifier import MAX_ITERATIONS, fit_token_classifier
from sparksignal.models.validation import predict_walk_forward_per_series
from sparksignal.operators.series import Series
from sparksignal.plans import indicators_sql, models, sequences
from sparksignal.runtime import materialize, setting
from sparksignal.sources.tables import SchemaError
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    override_block_size,
    data_folder,
    records,
    roc_auc,
    run_sql,
)

SMALL_FOREST = ForestEstimator(trees=10, depth=4)


def _make_separable_data(n_samples: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate four features and a label determined jointly by the first two."""
    features = np.random.default_rng(seed).normal(size=(n_samples, 4))
    return features, ((features[:, 0] > -0.5) & (features[:, 1] < 0.5)).astype(int)


def _make_examples_df(spark, n_samples: int, key: str = "a"):
    features, labels = _make_separable_data(n_samples, n_samples)
    columns = {
        "key": [key] * n_samples,
        "ts": range(n_samples),
        **dict(zip("wxyz", features.T)),
        "label": labels,
    }
    return spark.createDataFrame(pa.table(columns))


def test_newton_fit_converges_to_zero_gradient_on_separable_data():
    features = np.random.default_rng(0).normal(size=(80, 3)) * [1, 10, 100]
    labels = (features[:, 2] > 0).astype(int)
    weights = newton_fit(features, labels)
    residuals = 1 / (1 + np.exp(-(features @ weights[:-1] + weights[-1]))) - labels
    assert [*(features.T @ residuals + weights[:-1]), residuals.sum()] == approx(
        [0] * 4, abs=1e-7
    )
    assert newton_fit(features, np.ones(80)) is None


def _expected_model_params(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    center = features.mean(axis=0)
    scale = np.where(features.std(axis=0) < 1e-9, 1, features.std(axis=0))
    return np.column_stack(
        [[*center, 0], [*scale, 1], newton_fit((features - center) / scale, labels)]
    )


def test_pooled_model_converges_to_optimum(spark):
    folder = data_folder("sf0.01")
    training_set = run_sql(
        folder,
        f"SELECT * FROM ({indicators_sql.MARKET_STATE_TRAINING_SET}) WHERE label_known",
    )
    expected = _expected_model_params(
        np.array(training_set["features"].to_pylist()), training_set["label"].to_numpy()
    )
    actual = [row[1:] for row in models.pooled_logistic_model(spark, folder).collect()]
    np.testing.assert_allclose(actual, expected, atol=2e-4)


def test_pooled_model_requires_both_classes(spark):
    assert fit_pooled_coefficients(
        _make_examples_df(spark, 50).where("label = 1"), ["w", "x"]
    ).isEmpty()


def test_grouped_forests_fit_independently_and_score_at_chance_on_noise(spark):
    features, rule_labels = _make_separable_data(2000, 1)
    random_labels = np.random.default_rng(3).integers(2, size=2000)
    cases = {
        "rule": (rule_labels, 1000),
        "opposite": (1 - rule_labels, 1000),
        "coin": (random_labels, 1000),
    }
    cases |= {"down": (0 * random_labels, 50), "one": (rule_labels, 1)}
    tables = [
        pa.table(
            {
                "key": [key] * 2000,
                "ts": range(2000),
                **dict(zip("wxyz", features.T)),
                "label": labels,
            }
            | {"role": ["train"] * n_train + ["test"] * (2000 - n_train)}
        )
        for key, (labels, n_train) in cases.items()
    ]
    scored_df = score_groups(
        spark.createDataFrame(pa.concat_tables(tables)),
        ["key"],
        "ts",
        list("wxyz"),
        SMALL_FOREST,
    )
    groups = dict(list(scored_df.toArrow().to_pandas().groupby("key")))
    assert all(
        ((groups[key].p_up > 0.5) == groups[key].label).mean() > 0.93
        for key in ("rule", "opposite")
    )
    assert roc_auc(groups["coin"].label, groups["coin"].p_up) == approx(0.5, abs=0.06)
    assert set(groups["down"].p_up) == {0} and set(groups["one"].p_up) == {
        rule_labels[0]
    }


def test_forest_is_invariant_to_partitioning_and_parallelism_and_ranks_informative_features_first(
    spark, monkeypatch
):
    df = _make_examples_df(spark, 12_000)
    baseline_model = SMALL_FOREST.fit(df, ["ts"], list("wxyz"))
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    repartitioned_model = SMALL_FOREST.fit(df.repartition(5, "z"), ["ts"], list("wxyz"))
    assert_same_rows(
        predict_direction(baseline_model, df),
        predict_direction(repartitioned_model, df),
        tolerance=0,
    )
    ranking = records(feature_importances(spark, baseline_model, list("wxyz")), "rank")
    assert {row["feature"] for row in ranking[:2]} == {"w", "x"}
    assert sum(row["importance"] for row in ranking) == approx(1)


def test_forest_handles_single_class_and_missing_values(spark):
    df = _make_examples_df(spark, 60)
    model = SMALL_FOREST.fit(df.where("label = 0"), ["ts"], ["w", "x"])
    scored_df = predict_direction(
        model, df.selectExpr("ts", "w", "if(ts = 0, null, x) as x")
    )
    assert [row["p_up"] for row in records(scored_df, "ts")] == [None] + [0] * 59
    with pytest.raises(SchemaError, match="missing features x"):
        predict_direction(model, df.drop("x"))


def test_per_series_predictions_are_invariant_to_partitioning(spark):
    def run_walk_forward(df):
        scored_df = predict_walk_forward_per_series(
            Series.of(df, ["key"], ["ts"]), list("wxyz"), SMALL_FOREST, folds=2
        )
        return scored_df.where("key = 'long'").toArrow()

    with override_block_size(spark, 100), setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", False
    ):
        partitioned_result = run_walk_forward(
            _make_examples_df(spark, 900, "long").union(
                _make_examples_df(spark, 90, "short")
            )
        )
    with setting(spark, "spark.sql.shuffle.partitions", 1):
        assert_same_rows(
            partitioned_result,
            run_walk_forward(_make_examples_df(spark, 900, "long").coalesce(1)),
            tolerance=0,
        )
    assert partitioned_result.to_pandas().n_train.value_counts().to_dict() == {
        300: 300,
        600: 300,
    }


def test_variable_length_batch_predictions_match_single_path_predictions():
    weights = odd_tables.make_tensors()
    lengths = np.array([20, 401, 23] * 25)
    inputs = np.random.default_rng(2).normal(size=(lengths.sum(), 2))
    paths = np.split(inputs, lengths.cumsum()[:-1])
    expected = [
        convnet.predict_proba(weights, path, np.array([len(path)]))[0] for path in paths
    ]
    np.testing.assert_allclose(
        convnet.predict_proba(weights, inputs, lengths), expected, atol=1e-12
    )


def test_network_is_invariant_to_partitioning_and_parallelism(spark, monkeypatch):
    inputs_expr = "transform(sequence(0, 20 + id % 5), t -> sin(t * id)) as inputs"
    paths_df = spark.range(300).selectExpr("id", "int(id % 2) as label", inputs_expr)
    expected = train_network(paths_df, "id", classes=2, epochs=1)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    with setting(spark, "spark.sql.shuffle.partitions", 3):
        np.testing.assert_equal(
            train_network(paths_df.repartition(5), "id", classes=2, epochs=1), expected
        )


def _assert_gradients(weights, loss_and_grad_fn):
    """Check each tensor's gradient against a central finite difference in a random direction."""
    rng = np.random.default_rng(0)
    for name, gradient in loss_and_grad_fn(weights)[1].items():
        step = rng.normal(size=gradient.shape) * 1e-8
        loss_plus, loss_minus = (
            loss_and_grad_fn({**weights, name: weights[name] + sign * step})[0]
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == approx(
            (gradient * step).sum(), rel=1e-3, abs=1e-14
        ), name


def test_network_gradients():
    lengths = np.array([23, 20, 40, 21])
    labels = np.array([0, 2, 1, 2])
    inputs = np.random.default_rng(1).normal(size=(lengths.sum(), 2))
    _assert_gradients(
        odd_tables.make_tensors(),
        lambda weights: convnet.gradients(weights, inputs, lengths, labels),
    )


def test_network_training_step_has_bounded_peak_memory():
    weights = convnet.init_weights(1, 6, seed=1)
    lengths = np.full(32, 60)
    inputs = np.random.default_rng(1).normal(size=(lengths.sum(), 1)).astype(np.float32)
    tracemalloc.start()
    try:
        convnet.gradients(weights, inputs, lengths, np.arange(32) % 6)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 7000 * len(inputs)


def test_token_classifier_runs_to_convergence(spark):
    tokens_df = materialize(
        sequences.sample_tokens(spark, data_folder("sf0.01")).where("label in (0, 1)")
    )
    objectives = fit_token_classifier(tokens_df).stages[-1].summary.objectiveHistory
    assert len(objectives) < MAX_ITERATIONS and objectives[-1] == approx(
        objectives[-2], rel=1e-6
    )
