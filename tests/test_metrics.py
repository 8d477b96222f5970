from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from sparksignal.functions.numeric import argmax_class, threshold_predict
from sparksignal.operators import metrics
from sparksignal.plans import forecasts, forecasts_sql
from tests.support import override_block_size, data_folder, records, roc_auc, run_sql


def _make_predictions_df(spark, labels, scores, model="m"):
    df = spark.createDataFrame(
        pa.table({"model": [model] * len(labels), "label": labels, "p_up": scores})
    )
    return df.withColumn("prediction", threshold_predict("p_up"))


def test_threshold_is_inclusive_and_argmax_breaks_ties_by_first_index(spark):
    df = spark.sql("select 0.5D as p, array(0.2D, 0.4D, 0.4D) as scores")
    assert df.select(threshold_predict("p"), argmax_class("scores")).first() == (1, 1)


def test_roc_auc_counts_ties_as_half_and_is_null_for_single_class(spark):
    df = _make_predictions_df(spark, [0, 0, 1, 1], [0.1, 0.4, 0.4, 0.8]).union(
        _make_predictions_df(spark, [1, 1], [0.2, 0.9], "one class")
    )
    assert [row["auc"] for row in records(metrics.roc_auc(df, ["model"]), "model")] == [
        0.875,
        None,
    ]


def test_approx_roc_auc_is_within_tolerance_for_concentrated_scores(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=2000)
    scores = rng.random(2000) * 0.7 + labels * 0.3
    df = _make_predictions_df(spark, labels, scores, "spread").union(
        _make_predictions_df(spark, labels, 0.6 + scores * 1e-7, "narrow")
    )
    actual = [row["auc"] for row in records(metrics.approx_roc_auc(df, ["model"]))]
    assert actual == approx([roc_auc(labels, scores)] * 2, abs=0.005)


def test_monthly_roc_auc_is_within_tolerance_of_exact_auc(spark):
    folder = data_folder("sf0.01")
    outcomes = run_sql(folder, forecasts_sql.SCORE_OUTCOMES).to_pandas()
    groups = outcomes.groupby(
        ["model", outcomes["ts"].dt.to_period("M").dt.start_time.dt.date]
    )
    actual = records(forecasts.monthly_roc_auc(spark, folder))
    assert len(actual) == len(groups)
    for row in actual:
        group = groups.get_group((row["model"], row["month"]))
        assert (row["n_up"], row["n_down"]) == (
            group["label"].sum(),
            (group["label"] == 0).sum(),
        )
        exact_auc = roc_auc(group["label"], group["p_up"])
        assert row["auc"] == (
            None if np.isnan(exact_auc) else approx(exact_auc, abs=0.005)
        )


def test_classification_report_scores_unpredicted_class_as_zero(spark):
    report_df = metrics.classification_report(
        _make_predictions_df(spark, [0, 1, 1, 1], [0.9] * 4), ["Down", "Up"]
    )
    assert {row.entry: row[1:] for row in report_df.collect()} == {
        "Down": (0, 0, 0, 1),
        "Up": approx((0.75, 1, 6 / 7, 3)),
        "macro avg": approx((0.375, 0.5, 3 / 7, 4)),
        "weighted avg": approx((0.5625, 0.75, 9 / 14, 4)),
        "accuracy": (None, None, 0.75, 4),
    }


def test_confusion_matrix_includes_zero_counts(spark):
    matrix_df = metrics.named_confusion_matrix(
        _make_predictions_df(spark, [0, 2, 2], [0.9, 0.1, 0.1]), ["a", "b", "c"]
    )
    assert [row["n"] for row in records(matrix_df, "actual", "predicted")] == [
        0,
        1,
        0,
        0,
        0,
        0,
        2,
        0,
        0,
    ]


@pytest.mark.parametrize("block_rows", [8, 1000])
def test_exact_median(spark, block_rows):
    rng = np.random.default_rng(1)
    groups = {
        size: rng.integers(30, size=size).astype(float).tolist()
        for size in (1, 2, 3, 4, 50, 51)
    }
    rows_with_nulls = [
        (size, x) for size, values in groups.items() for x in (*values, None)
    ]
    df = spark.createDataFrame(rows_with_nulls, "size int, x double")
    with override_block_size(spark, block_rows):
        actual = dict(metrics.exact_median(df, ["size"], "x", "median").collect())
    assert actual == {size: np.median(values) for size, values in groups.items()}
