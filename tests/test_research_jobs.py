"""Tests for calendar validation, outlooks and pattern discovery against reference implementations."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pytest import approx
from sparksignal.jobs import direction, market_state, shapes
from sparksignal.models.logistic import newton_fit
from sparksignal.operators.prototypes import choose_prototypes
from sparksignal.operators.sequences import filter_valid_sequences
from sparksignal.plans import indicators_sql
from sparksignal.sources.results import Results
from sparksignal.sources.tables import load_table, table_path
from tests.support import (
    data_folder,
    random_closes,
    records,
    roc_auc,
    run_sql,
    write_files,
    write_table,
)
from tests.test_matching import plain_distance


def _reference_probabilities(
    features: np.ndarray, labels: np.ndarray, test_features: np.ndarray
) -> np.ndarray:
    center = features.mean(axis=0)
    scale = np.where(features.std(axis=0) < 1e-9, 1, features.std(axis=0))
    weights = newton_fit((features - center) / scale, labels)
    return 1 / (
        1 + np.exp(-((test_features - center) / scale @ weights[:-1] + weights[-1]))
    )


def test_calendar_validation_purges_training_labels_overlapping_test_period(
    spark, tmp_path
):
    folder = data_folder("sf0.01")
    bounds = ["2020-01-01", "2024-04-01", "2024-07-01"]
    folds_df = market_state.validate_on_calendar(
        spark, table_path(folder, "bars"), str(tmp_path), bounds, (5, 20)
    )
    untrained_fold, short_horizon_fold, _, long_horizon_fold = records(
        folds_df, "horizon", "fold"
    )
    assert (
        untrained_fold["n_train"],
        untrained_fold["last_label_end"],
        untrained_fold["accuracy"],
    ) == (0, None, None)
    assert short_horizon_fold["n_gap"] < long_horizon_fold[
        "n_gap"
    ] and short_horizon_fold["last_label_end"] < datetime(2024, 4, 1)

    pdf = (
        run_sql(folder, indicators_sql.MARKET_STATE_TRAINING_SET)
        .to_pandas()
        .query("label_known")
    )
    train = pdf[pdf.label_end < bounds[1]]
    test = pdf[(pdf.ts >= bounds[1]) & (pdf.ts < bounds[2])]
    p_up = _reference_probabilities(
        np.stack(train.features), train.label.to_numpy(), np.stack(test.features)
    )
    expected_split_stats = (
        len(train),
        (pdf.ts < bounds[1]).sum() - len(train),
        len(test),
        train.label_end.max(),
    )
    expected_metrics = approx(((p_up >= 0.5) == test.label).mean(), abs=2e-3), approx(
        roc_auc(test.label, p_up), abs=1e-4
    )
    assert tuple(long_horizon_fold.values()) == (
        20,
        2,
        *expected_split_stats,
        *expected_metrics,
    )
    assert Results(spark, str(tmp_path)).read("accuracy_summary").count() == 2


def test_monthly_and_quarterly_outlook(spark, tmp_path):
    values = pd.Series(
        random_closes(122, 4), pd.date_range("2010-01-01", periods=122, freq="MS")
    )
    lines = [f"{month:%Y-%m-%d},{value}" for month, value in values.items()]
    files = {
        "whole.csv": lines,
        "gap.csv": lines[:-3] + lines[-2:],
        "new.csv": lines[-1:],
        "twice.csv": lines * 2,
    }
    forecasts_df = direction.next_period_outlook(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    actual = {row[:2]: row[2:] for row in forecasts_df.collect()}

    for frequency, periods_per_year, target_date in (
        ("MS", 12, date(2020, 3, 1)),
        ("QS", 4, date(2020, 4, 1)),
    ):
        resampled = values.asfreq(frequency)
        angles = 2 * np.pi * resampled.index.month / 12
        lagged = map(
            resampled.shift, [*range(1, periods_per_year + 1), periods_per_year]
        )
        features = np.column_stack([*lagged, np.sin(angles), np.cos(angles)])[
            periods_per_year:
        ]
        p_up = _reference_probabilities(
            features[:-1],
            (np.diff(resampled)[periods_per_year:] > 0).astype(int),
            features[-1],
        )
        expected = (
            resampled.index[-1].date(),
            target_date,
            len(features) - 1,
            approx(p_up),
            p_up >= 0.5,
        )
        assert actual["whole.csv", frequency] == expected
    assert (
        actual["gap.csv", "MS"][3:] == (None, None)
        and actual["gap.csv", "QS"] == actual["whole.csv", "QS"]
    )
    assert actual["new.csv", "MS"][2:] == (0, None, None) and len(actual) == 5


def test_pattern_discovery_clusters_paths_by_nearest_prototype(spark, tmp_path):
    input_path = table_path(data_folder("sf0.01"), "price_paths")
    points_by_id = {
        row["path_id"]: row["points"] for row in pq.read_table(input_path).to_pylist()
    }
    assignments = records(
        shapes.discover_patterns(spark, input_path, str(tmp_path)), "path_id"
    )
    prototype_ids = [row["path_id"] for row in assignments if row["is_prototype"]]
    normalized_distances = [
        (
            1
            if row["distance"] is None
            else min(1, row["distance"] / len(points_by_id[row["path_id"]]))
        )
        for row in assignments
    ]
    assert len(prototype_ids) == 24 and np.mean(normalized_distances) <= 0.32
    for row in assignments[::25]:
        min_distance = min(
            plain_distance(
                points_by_id[row["path_id"]], points_by_id[prototype_id], 12.5
            )
            for prototype_id in prototype_ids
        )
        assert row["distance"] == (
            approx(min_distance) if min_distance < np.inf else None
        )
    prototypes = records(Results(spark, str(tmp_path)).read("prototypes"))
    assert sum(row["size"] for row in prototypes) == sum(
        row["distance"] is not None for row in assignments
    )
