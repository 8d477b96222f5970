"""Test that storage, shuffle and compute costs of models and jobs stay proportional to row count."""

from __future__ import annotations

from pathlib import Path

import numpy as np
from pytest import approx

from sparksignal.functions.clock import timestamp_literal
from sparksignal.functions.distances import DynamicTimeWarping
from sparksignal.functions.hashing import xxhash64
from sparksignal.jobs import market_state
from sparksignal.models import forest, grouped_forest, logistic, tallies
from sparksignal.models.forest import (
    ForestEstimator,
    ForestModel,
    feature_importances,
    predict_direction,
)
from sparksignal.models.validation import (
    predict_walk_forward_pooled,
    predict_walk_forward_per_series,
)
from sparksignal.operators import prototypes, strategy
from sparksignal.operators.bars import price_series
from sparksignal.operators.indicators import (
    LOOKBACK,
    point_in_time_features,
    simple_returns,
)
from sparksignal.operators.series import Series
from sparksignal.operators.supervised import LAG_FEATURES
from sparksignal.plans import models
from sparksignal.runtime import materialize, setting, shared_folder
from sparksignal.sources.results import Results
from sparksignal.sources.tables import load_table
from tests.support import (
    assert_same_rows,
    override_block_size,
    make_bar_deliveries,
    make_input_df,
    random_closes,
    records,
)


def _make_examples_df(spark, num_rows: int):
    exprs = (
        "'a' as key",
        "id as ts",
        "sin(id) as x",
        "cos(id * 7) as y",
        "double(id % 3) as z",
    )
    return (
        spark.range(num_rows)
        .selectExpr(*exprs)
        .selectExpr("*", "int(x + sin(ts * 13) / 2 > 0) as label")
    )


def _capture_intermediate_tables(module, monkeypatch) -> list:
    """Patch the module's ``materialize`` and return a list that collects each table it writes."""
    tables = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        tables.append(materialized_df.toArrow())
        return materialized_df

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return tables


def test_forest_materializes_compact_rows_and_predicts_identically_after_reload(
    spark, tmp_path, monkeypatch
):
    tables = _capture_intermediate_tables(forest, monkeypatch)
    df = _make_examples_df(spark, 2000)
    model = ForestEstimator(depth=3).fit(df, ["ts"], list("xyz"))
    assert [len(table) for table in tables] == [2000] and tables[0].nbytes < 20 * 2000
    assert [tree.counts[0].sum() for tree in model.trees] == approx(
        [2000] * 100, rel=0.1
    )
    loaded_model = ForestModel.of(
        Results(spark, str(tmp_path)).store("model", model.table(spark))
    )
    assert_same_rows(
        predict_direction(loaded_model, df), predict_direction(model, df), tolerance=0
    )


def test_each_fold_materializes_training_rows_once(spark, monkeypatch):
    tables = _capture_intermediate_tables(forest, monkeypatch)
    folds_df = _make_examples_df(spark, 900).selectExpr(
        "*", "int(ts div 300) as tested_in"
    )
    scored_df, _ = predict_walk_forward_pooled(
        folds_df, ["ts"], list("xyz"), ForestEstimator(trees=5, depth=2), folds=2
    )
    assert (
        sorted(map(len, tables)) == [300, 600]
        and scored_df.where("p_up is not null").count() == 600
    )


def test_grouped_forests_do_not_materialize_rows_per_tree(spark, monkeypatch):
    tables = _capture_intermediate_tables(grouped_forest, monkeypatch)
    series = Series.of(_make_examples_df(spark, 300), ["key"], ["ts"])
    with override_block_size(spark, 100):
        scored_df = predict_walk_forward_per_series(
            series, list("xyz"), ForestEstimator(trees=20, depth=2), folds=2
        )
    assert (
        scored_df.where("p_up is not null").count() == 200
        and max(map(len, tables)) == 200 + 300
    )


def test_python_xxhash64_matches_spark_sql(spark):
    data = spark.range(-50, 50).selectExpr("int(id) as a", "id * 123456789012345 as b")
    data = data.selectExpr("*", "xxhash64(a, b, a) as hash").toArrow()
    assert (
        xxhash64(*(data[name].to_numpy() for name in "aba")).tolist()
        == data["hash"].to_pylist()
    )


def test_forest_deletes_intermediate_files_after_training(spark, monkeypatch):
    files = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        files.extend(
            Path(uri.removeprefix("file://")) for uri in materialized_df.inputFiles()
        )
        return materialized_df

    monkeypatch.setattr(forest, "materialize", materialize_spy)
    ForestEstimator(trees=2, depth=1).fit(_make_examples_df(spark, 100), ["ts"], ["x"])
    assert files and not any(file.exists() for file in files)


def test_forest_takes_one_pass_per_level_unless_count_limit_is_exceeded(
    spark, monkeypatch
):
    passes = []
    original_decide = forest.decide_by_counts
    monkeypatch.setattr(
        forest,
        "decide_by_counts",
        lambda *args: passes.append(1) or original_decide(*args),
    )
    ForestEstimator(trees=5, depth=3).fit(
        _make_examples_df(spark, 500), ["ts"], list("xyz")
    )
    assert len(passes) == 3
    monkeypatch.setattr(forest, "_MOST_COUNTS", 1)
    for tree in (
        ForestEstimator(trees=5, depth=3)
        .fit(_make_examples_df(spark, 500), ["ts"], list("xyz"))
        .trees
    ):
        is_leaf = tree.left == np.arange(len(tree.left))
        assert (
            tree.depth[-1] == 3
            and tree.counts[is_leaf].sum(axis=0).tolist() == tree.counts[0].tolist()
        )
    assert 3 + 3 < len(passes) <= 3 + 7


def test_backtest_computes_features_only_for_trading_period_and_lookback(
    spark, monkeypatch
):
    def features_spy(prices, lookback):
        row_counts.append(prices.rows().count())
        return point_in_time_features(prices, lookback)

    def scorer(df):
        return df.withColumn("p_up", df.rsi / 100 + df.macd_signal + df.kurtosis)

    bars = make_bar_deliveries("A", random_closes(400, 1))
    row_counts = []
    prices = simple_returns(
        price_series(make_input_df(spark, "bars", bars), "close", "volume")
    )
    start = timestamp_literal(bars[370]["ts"])
    full_history_df = strategy.backtest(prices, scorer).rows("returns", "p_up")
    monkeypatch.setattr(strategy, "point_in_time_features", features_spy)
    actual_df = strategy.backtest(prices, scorer, start=start).rows("returns", "p_up")
    assert_same_rows(actual_df, full_history_df.where(full_history_df.ts >= start))
    assert row_counts == [LOOKBACK + 30]


def test_feature_importances_equal_normalized_impurity_decrease(spark):
    class_counts = np.array([[6, 6], [6, 2], [0, 4], [6, 0], [0, 2]])
    tree = forest.Tree(
        *np.array(
            [[0, 1, 0, 0, 0], [0, 0, 31, 31, 31], [1, 3, 2, 3, 4], [0, 1, 1, 2, 2]]
        ),
        class_counts,
    )
    model = ForestModel(list("xyz"), [np.array([0, np.inf])] * 3, [tree])
    ranking = records(feature_importances(spark, model, model.features), "rank")
    assert [(row["feature"], row["importance"]) for row in ranking] == [
        ("x", 0.5),
        ("y", 0.5),
        ("z", 0),
    ]


def test_pooled_logistic_models_share_one_table_and_converge_independently(
    spark, monkeypatch
):
    tables = _capture_intermediate_tables(logistic, monkeypatch)
    df = _make_examples_df(spark, 600)
    label_exprs = (
        "if(ts < 200, label, null) as early",
        "int(y > 0) as separable",
        "nullif(label, 0) as ups",
    )
    df = df.selectExpr("*", *label_exprs)
    *models, single_class_model = logistic.fit_pooled(
        df, list("xyz"), [df.early, df.separable, df.ups]
    )
    assert single_class_model is None and [len(table) for table in tables] == [600]
    for model, label in zip(models, ("early", "separable"), strict=True):
        labeled_pdf = df.toArrow().to_pandas().dropna(subset=label)
        features = labeled_pdf[list("xyz")].to_numpy()
        expected = logistic.newton_fit(
            (features - features.mean(axis=0)) / features.std(axis=0),
            labeled_pdf[label].to_numpy(),
        )
        assert [*model.coefficients, model.intercept] == approx(expected, abs=1e-7)


def test_prototype_selection_stores_two_bytes_per_path_and_candidate(
    spark, monkeypatch
):
    tables = _capture_intermediate_tables(prototypes, monkeypatch)
    paths_df = spark.range(90).selectExpr(
        "id as path_id", "array_repeat(id % 3 * 5 + id / 1000, 16) as points"
    )
    prototypes_df = prototypes.choose_prototypes(paths_df, 3, DynamicTimeWarping(12.5))
    assert {row.path_id % 3 for row in prototypes_df.collect()} == {0, 1, 2}
    assert len(tables[-1]) == 90 and tables[-1].nbytes < 90 * 36 * 3


def _shuffle_files(spark) -> set[Path]:
    folders = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file for folder in folders for file in Path(folder).glob("*/shuffle_*.data")
    }


def _isolate_scratch_dir(spark, monkeypatch, scratch_dir: Path) -> Path:
    """Redirect intermediate tables to a directory that no other session writes to."""
    shared_folder(spark)
    monkeypatch.setattr("sparksignal.runtime.shared_folder", lambda _: str(scratch_dir))
    return scratch_dir


def test_decide_by_counts_processes_each_row_once_and_leaves_no_shuffle_files(spark):
    def count_by_parity(table):
        rows_processed.add(len(table))
        yield 7, np.bincount(table["id"].to_numpy() % 2)

    rows_processed = spark.sparkContext.accumulator(0)
    files_before = _shuffle_files(spark)
    counts_by_key = tallies.decide_by_counts(
        spark.range(101, numPartitions=4), count_by_parity, lambda _, counts: counts
    )
    assert _shuffle_files(spark) <= files_before
    assert counts_by_key[7].tolist() == [51, 50] and rows_processed.value == 101


def test_partition_limit_scales_with_row_count_not_input_splits(spark):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(10_000, numPartitions=10 * cores)
    partition_counts = [
        tallies.limit_partitions(df, num_rows).rdd.getNumPartitions()
        for num_rows in (9, cores * 10**6, cores * 10**7)
    ]
    assert partition_counts == [1, cores, 3 * cores]


def test_forest_trains_on_cached_batches_and_unpersists_them(spark, monkeypatch):
    def decide_spy(df, *args):
        passes.append((df, df.count(), df.storageLevel))
        return original_decide(df, *args)

    passes = []
    original_decide = forest.decide_by_counts
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        expected = ForestEstimator(trees=3, depth=2).fit(
            _make_examples_df(spark, 2000), ["ts"], list("xyz")
        )
    monkeypatch.setattr(forest, "decide_by_counts", decide_spy)
    actual = ForestEstimator(trees=3, depth=2).fit(
        _make_examples_df(spark, 2000), ["ts"], list("xyz")
    )
    assert [(count, level.useMemory, level.useDisk) for _, count, level in passes] == [
        (1, True, False)
    ] * 2
    assert not passes[0][0].storageLevel.useMemory
    np.testing.assert_equal(actual.trees, expected.trees)
