"""End-to-end tests for the batch jobs: return values, persisted outputs and rerun behaviour."""

from __future__ import annotations

import math
from datetime import date, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from sparksignal import cli
from sparksignal.jobs import direction, market_state, shapes, trading
from sparksignal.models.logistic import newton_fit
from sparksignal.operators.bars import price_series
from sparksignal.operators.indicators import WARM_UP_ROWS
from sparksignal.operators.supervised import LAG_FEATURES
from sparksignal.plans import indicators_sql, models, splits_sql
from sparksignal.sources.results import Results
from sparksignal.sources.tables import table_path
from tests.support import (
    assert_same_rows,
    data_folder,
    make_bar_deliveries,
    random_closes,
    records,
    roc_auc,
    run_sql,
    write_files,
    write_table,
)


@pytest.fixture
def results(spark, tmp_path) -> Results:
    return Results(spark, str(tmp_path / "out"))


def _shared_table_path(table: str, scale: str = "sf0.01") -> str:
    return table_path(data_folder(scale), table)


def _fail_on_rerun(*args, **kwargs):
    raise AssertionError("finished work was done again")


def test_loads_only_files_for_selected_symbols(spark, results, tmp_path):
    files = {
        f"{symbol}_data.csv": ["timestamp,close", "2024-01-02,5"]
        for symbol in ("A", "a", "B C", "Ø")
    }
    folder = write_files(tmp_path / "in", files)
    cli.main(
        [
            "load-bar-files",
            "--folder",
            folder,
            "--output",
            results.location,
            "--symbols",
            "A",
            "B C",
            "Ø",
            "X",
        ]
    )
    assert {row.symbol for row in results.read("bars").collect()} == {"A", "B C", "Ø"}


def _walk_forward_test_rows(columns: str):
    folds_sql = splits_sql.with_expanding_folds(
        indicators_sql.MARKET_STATE_TRAINING_SET, "symbol", "ts"
    )
    return run_sql(
        data_folder("sf0.01"),
        f"SELECT {columns} FROM ({folds_sql}) WHERE role = 'test'",
    )


def test_pooled_market_state_job(spark, results):
    result_df = market_state.validate_pooled(
        spark, _shared_table_path("bars"), results.location
    )
    assert_same_rows(
        result_df.drop("p_up", "prediction"),
        _walk_forward_test_rows("symbol, ts, fold, label"),
    )
    pdf = result_df.toArrow().to_pandas()
    assert (
        roc_auc(pdf["label"], pdf["p_up"]) >= 0.57
        and (pdf["prediction"] == (pdf["p_up"] > 0.5)).all()
    )

    fold_accuracy = (pdf["label"] == pdf["prediction"]).groupby(pdf["fold"]).mean()
    assert [
        row["accuracy"] for row in records(results.read("fold_accuracy"), "fold")
    ] == approx(list(fold_accuracy))
    assert results.read("accuracy_summary").first() == approx(
        (5, fold_accuracy.mean(), fold_accuracy.std(ddof=0))
    )
    assert results.read("classification_report").where(
        "entry = 'accuracy'"
    ).first().f1 == approx(fold_accuracy[5])
    confusion_counts = pdf[pdf["fold"] == 5].groupby(["label", "prediction"]).size()
    assert [
        row["n"]
        for row in records(results.read("confusion_matrix"), "actual", "predicted")
    ] == list(confusion_counts)
    assert results.read("matrix_size").first() == (
        sum(row.n for row in results.read("class_counts").collect()),
        9,
    )
    assert sum(
        row.importance for row in results.read("feature_importances").collect()
    ) == approx(1)


def test_per_symbol_market_state_job(spark, results):
    result_df = market_state.validate_per_symbol(
        spark, _shared_table_path("bars"), results.location
    )
    expected = _walk_forward_test_rows(
        "symbol, ts, fold, n - (6 - fold) * (n // 6) AS n_train, label"
    )
    assert_same_rows(result_df.drop("p_up", "prediction"), expected)
    pdf = result_df.toArrow().to_pandas()
    assert (
        roc_auc(pdf["label"], pdf["p_up"]) >= 0.55 and pdf["p_up"].between(0, 1).all()
    )
    assert (
        results.read("accuracy_summary").where("n_folds = 5").count()
        == pdf["symbol"].nunique()
    )


def test_scoring_with_bounded_warm_up_matches_full_history(spark):
    pdf = models.saved_model_scores(spark, data_folder("sf0.01")).toArrow().to_pandas()
    assert list(pdf["p_up"]) == approx(list(pdf["p_up_before_save"]), abs=1e-12)
    assert roc_auc(*pdf.query("label_known")[["label", "p_up"]].T.values) >= 0.57


def test_scoring_input_size_does_not_grow_with_history(spark, tmp_path, monkeypatch):
    captured_dfs = []

    def spy_price_series(feed_df, *columns):
        captured_dfs.append(feed_df)
        return price_series(feed_df, *columns)

    def count_input_bars(history_size: int) -> int:
        folder = tmp_path / str(history_size)
        bars = make_bar_deliveries("A", random_closes(history_size + 30, 3))
        folder.mkdir()
        feed_path = write_table(folder, "bars", bars)
        cutoff = str(bars[history_size]["ts"])
        market_state.train(spark, feed_path, f"{folder}/trained", cutoff, depth=2)
        assert (
            market_state.score(
                spark, feed_path, f"{folder}/trained", f"{folder}/scored", cutoff
            ).count()
            == 30
        )
        return captured_dfs[-1].count()

    monkeypatch.setattr(market_state, "price_series", spy_price_series)
    assert (
        count_input_bars(2 * WARM_UP_ROWS)
        == count_input_bars(4 * WARM_UP_ROWS)
        == WARM_UP_ROWS + 30
    )


def test_quarterly_forests_beat_chance_out_of_sample(spark):
    predictions = (
        models.quarterly_predictions(spark, data_folder("sf0.01"))
        .where("label_known")
        .toArrow()
    )
    assert roc_auc(predictions["label"], predictions["p_up"]) >= 0.57


def test_forest_backtest_predicts_market_state_label_of_previous_bar(spark):
    ledger = (
        models.forest_backtest(spark, data_folder("sf0.01"))
        .where("p_up is not null")
        .toArrow()
        .to_pandas()
    )
    labels_sql = f"""
    SELECT symbol, lead(ts) OVER (PARTITION BY symbol ORDER BY ts) AS ts, label, label_known
    FROM ({indicators_sql.MARKET_STATE_LABELS})"""
    pdf = ledger.merge(
        run_sql(data_folder("sf0.01"), labels_sql).to_pandas().query("label_known")
    )
    assert roc_auc(pdf["label"], pdf["p_up"]) >= 0.57


def test_feature_most_correlated_with_target_ranks_in_top_two(spark):
    ranking = records(models.top_features(spark, data_folder("sf0.01")), "rank")
    pdf = run_sql(data_folder("sf0.01"), splits_sql.LAG_FEATURE_TABLE).to_pandas()
    assert pdf[list(LAG_FEATURES)].corrwith(pdf["target"]).abs().idxmax() in [
        row["feature"] for row in ranking[:2]
    ]
    assert sum(row["importance"] for row in ranking) == approx(1)


def test_retraining_resumes_partially_scored_quarter(spark, tmp_path):
    def retrain(n_bars: int):
        feed_path = write_table(
            tmp_path,
            "bars",
            make_bar_deliveries(
                "A", random_closes(n_bars, 2), start=datetime(2024, 7, 1)
            ),
        )
        return market_state.retrain_quarterly(
            spark, feed_path, str(tmp_path / "out"), 2024, depth=2, horizon=5
        )

    assert retrain(92 + 40).count() == 40
    assert retrain(92 + 92).count() == 92
    assert len(list(tmp_path.glob("out/*/model/*"))) == 1


def test_forest_backtest_has_no_lookahead_bias(spark, tmp_path):
    def run_backtest(name: str, bars: list[dict]):
        (tmp_path / name).mkdir()
        feed_path = write_table(tmp_path / name, "bars", bars)
        ledger_df = trading.backtest_forest(
            spark, feed_path, str(tmp_path / name), "2024-07-01"
        )
        return ledger_df.where("ts <= '2024-09-02'").select(
            "symbol", "ts", "p_up", "position"
        )

    bars = pq.read_table(_shared_table_path("bars", "sf0.001")).to_pylist()
    modified_bars = [
        (
            {**row, "close": 1.0}
            if row["ts"] and row["ts"] >= datetime(2024, 9, 2)
            else row
        )
        for row in bars
    ]
    original_df = run_backtest("original", bars)
    assert (
        original_df.where("position != 0").count() > 0
        and original_df.where("ts < '2024-07-01'").isEmpty()
    )
    assert_same_rows(run_backtest("changed", modified_bars), original_df, tolerance=0)
    assert Results(spark, str(tmp_path / "original")).read("performance").count() > 0


def test_next_step_job(spark, results):
    result_df = direction.next_step(
        spark, _shared_table_path("walk_points"), results.location
    )
    test_split_sql = f"SELECT series_id, idx FROM ({splits_sql.CHRONOLOGICAL_SPLIT}) WHERE role = 'test'"
    assert_same_rows(
        result_df.select("series_id", "idx"),
        run_sql(data_folder("sf0.01"), test_split_sql),
    )
    pdf = result_df.toArrow().to_pandas()
    assert roc_auc(pdf["target"], pdf["p_up"]) >= 0.6
    assert results.read("accuracy").first().accuracy == approx(pdf["correct"].mean())
    assert (
        results.read("split_summary").where("role = 'test'").first().n_up
        == pdf["target"].sum()
    )
    assert sum(row.n for row in results.read("confusion_matrix").collect()) == len(pdf)
    ranking = [
        row["feature"] for row in records(results.read("feature_importances"), "rank")
    ]
    assert sorted(ranking) == sorted(LAG_FEATURES) and ranking[0] == "rate_of_change"


def _held_out_accuracy(results: Results, rows: list[dict], scores_col: str) -> float:
    test_rows = [row for row in rows if row["role"] == "test"]
    assert len(test_rows) == math.ceil(len(rows) / 5)
    assert all(
        sum(row[scores_col]) == approx(1)
        and row["prediction"] == np.argmax(row[scores_col])
        for row in rows
    )
    accuracy = np.mean([row["label"] == row["prediction"] for row in test_rows])
    assert results.read("accuracy").first().accuracy == approx(accuracy)
    return accuracy


_ENCODER_INPUTS = ("sample_rows", "token_vocab", "token_vectors", "encoder_weights")


@pytest.mark.parametrize(
    "job", [shapes.classify_by_features, shapes.classify_by_network]
)
def test_shape_classifiers_meet_accuracy_threshold(spark, results, job):
    rows = records(job(spark, _shared_table_path("price_paths"), results.location))
    assert _held_out_accuracy(results, rows, "probabilities") >= 0.8
    assert results.read("confusion_matrix").count() == 36


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert "--output" in capsys.readouterr().out
