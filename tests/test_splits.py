from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from sparksignal.operators import splits
from tests.support import (
    assert_same_rows,
    collect_ordered_values,
    make_single_series,
    physical_plan,
    records,
)


def _get_fold_bounds(folds):
    bounds_df = folds.groupBy("fold", "role").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    return {
        (row["fold"], row["role"]): (row["first"], row["last"])
        for row in records(bounds_df)
    }


def test_expanding_folds_use_equal_sized_test_sets_at_end_of_series(spark):
    bounds = _get_fold_bounds(
        splits.expanding_folds(make_single_series(spark, x=range(481)))
    )
    for fold, start in enumerate((81, 161, 241, 321, 401), start=1):
        assert (bounds[fold, "train"], bounds[fold, "test"]) == (
            (0, start - 1),
            (start, start + 79),
        )


def test_gap_shortens_only_training_set(spark):
    bounds = _get_fold_bounds(
        splits.expanding_folds(make_single_series(spark, x=range(481)), gap=20)
    )
    assert (bounds[1, "train"], bounds[1, "test"]) == ((0, 60), (81, 160))


def test_short_series_produces_no_folds(spark):
    assert splits.expanding_folds(make_single_series(spark, x=range(5))).isEmpty()


@pytest.mark.parametrize("rows, trained", [(1, 0), (5, 4), (9, 7), (495, 396)])
def test_chronological_split(spark, rows, trained):
    roles = collect_ordered_values(
        splits.chronological_split(make_single_series(spark, x=range(rows))), "role"
    )
    assert roles == ["train"] * trained + ["test"] * (rows - trained)


@pytest.mark.parametrize("rows", [0, 1, 5, 6, 15, 1001, 3_000_000])
def test_random_split_has_exact_test_size(spark, rows):
    assert splits.random_split(spark.range(rows), "id").where(
        "role = 'test'"
    ).count() == math.ceil(rows / 5)


def test_random_split_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(2000).selectExpr("string(id) as name", "id")
    split_df = splits.random_split(df, "name")
    assert "Exchange" not in physical_plan(split_df)
    assert_same_rows(
        splits.random_split(df.orderBy(desc("id")).repartition(3), "name"), split_df
    )
    assert 160 < split_df.where("role = 'test' and id < 1000").count() < 240
    assert not split_df.exceptAll(splits.random_split(df, "name", seed=1)).isEmpty()


def test_scaling_uses_training_rows_only_and_leaves_constants_unscaled(spark):
    df = spark.createDataFrame(
        [
            ("a", 0, "train", 1.0, 5.0),
            ("a", 1, "train", 3.0, 5.0),
            ("a", 2, "test", 12.0, 7.0),
        ],
        "key string, ts int, role string, x double, y double",
    )
    assert collect_ordered_values(
        splits.standard_scale(df, ["key"], ["x", "y"]), "scaled"
    ) == [[-1, 0], [1, 0], [10, 2]]
