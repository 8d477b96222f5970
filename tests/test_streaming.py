"""Each stream is stopped midway, resumed, and must end with the batch result on the rows that came in time."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from sparksignal.plans import forecasts_sql, indicators_sql
from sparksignal.sources.results import MergeTable, Results
from sparksignal.streaming import accuracy, macd, quality, signals, stops, vendor_files
from sparksignal.streaming.feed import read_feed
from tests import odd_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_bar_deliveries,
    physical_plan,
    random_closes,
    run_sql,
    write_files,
    write_table,
)

ON_TIME_BARS_CTE = "timely_bars AS (FROM bars WHERE received_at <= ts + INTERVAL 24 HOUR), bars AS (FROM timely_bars)"
ON_TIME_SCORES_CTE = "timely_scores AS (FROM model_scores WHERE scored_at < ts), model_scores AS (FROM timely_scores)"

# Two file boundaries fall within the 15-minute symbol's bars, and one within another symbol's run of missing closes.
FILE_CUTOFF_TIMES = [
    datetime(2024, 3, 10, 17),
    datetime(2024, 3, 11, 6),
    datetime(2024, 8, 20),
    datetime.max,
]


class FileFeedSimulator:
    """Simulate a streaming file source by writing a table's rows to Parquet files in arrival order."""

    def __init__(
        self,
        folder: Path,
        table: str,
        rows: list[dict],
        arrival_col: str,
        cutoff_times=FILE_CUTOFF_TIMES,
    ):
        folder.mkdir()
        self.folder = str(folder)
        self._table = table
        self._delivered = 0
        intervals = zip([datetime.min, *cutoff_times], cutoff_times)
        self._files = [
            [row for row in rows if start <= row[arrival_col] < end]
            for start, end in intervals
        ]

    def deliver(self, num_files: int) -> None:
        for file_index in range(
            self._delivered, min(self._delivered + num_files, len(self._files))
        ):
            path = f"{self.folder}/{file_index}.parquet"
            pq.write_table(make_arrow_table(self._table, self._files[file_index]), path)
            os.utime(path, (1_700_000_000 + file_index,) * 2)
        self._delivered += num_files


@pytest.fixture
def bars(tmp_path) -> FileFeedSimulator:
    return FileFeedSimulator(
        tmp_path / "bars", "bars", odd_tables.make_bars(), "received_at"
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


def _max_state_rows_per_symbol(spark, output_dir: str) -> int:
    """Return the maximum number of state rows stored for any symbol."""
    state_df = Results(spark, output_dir).read("carry")
    return max(count for _, count in state_df.groupBy("symbol").count().collect())


def test_rows_scored_per_batch_do_not_grow_with_history_or_idle_symbols(
    spark, tmp_path
):
    def count_scored_rows(history_length: int, idle_symbols: str) -> int:
        row_counts = []

        def scorer(df):
            row_counts.append(df.count())
            return df.withColumn("p_up", df.rsi / 100)

        active_bars = make_bar_deliveries("A", random_closes(history_length + 5, 1))
        idle_bars = [
            bar
            for symbol in idle_symbols
            for bar in make_bar_deliveries(symbol, random_closes(70, 2))
        ]
        cutoff_times = [active_bars[history_length]["received_at"], datetime.max]
        feed = FileFeedSimulator(
            tmp_path / f"in{history_length}",
            "bars",
            active_bars + idle_bars,
            "received_at",
            cutoff_times,
        )
        feed.deliver(2)
        signals.trade_stream(
            read_feed(spark, feed.folder, "bars", 1),
            scorer,
            f"{feed.folder}-out",
            period="year",
        )
        return row_counts[-1]

    assert (
        5
        <= count_scored_rows(80, idle_symbols="")
        == count_scored_rows(300, idle_symbols="BC")
        < 80
    )


def test_correction_at_lateness_limit_updates_written_rows(spark, tmp_path, output):
    rows = make_bar_deliveries("A", random_closes(40, 1), step=timedelta(hours=1))
    rows.append(
        {
            **rows[5],
            "bar_id": 99,
            "close": 1.0,
            "received_at": rows[5]["ts"] + timedelta(hours=24),
        }
    )
    rows.append(
        {
            **rows[6],
            "bar_id": -1,
            "close": 1.0,
            "received_at": rows[6]["ts"] + timedelta(hours=23),
        }
    )
    feed = FileFeedSimulator(
        tmp_path / "in",
        "bars",
        rows,
        "received_at",
        [rows[-2]["received_at"], datetime.max],
    )
    feed.deliver(2)
    write_table(tmp_path, "bars", rows)
    actual_df = macd.stream_macd(spark, feed.folder, output, files_per_batch=1)
    assert_same_rows(actual_df, run_sql(str(tmp_path), indicators_sql.MACD))


DAILY_ACCURACY_SQL = f"""
WITH {ON_TIME_BARS_CTE}, {ON_TIME_SCORES_CTE}
SELECT model, ts::DATE AS day, count(*) AS n_rows, count(*) FILTER (correct) AS n_correct, avg(correct::INT) AS accuracy
FROM ({forecasts_sql.SCORE_OUTCOMES}) GROUP BY ALL"""


def test_last_forecast_alerts_exactly_once_across_restarts(spark, tmp_path, output):
    bars = make_bar_deliveries("A", [100, 101, 102, 90])
    long_forecasts = [
        {**bar, "score_id": bar["bar_id"], "model": "m", "p_up": 0.9}
        for bar in bars[1:]
    ]
    long_forecasts = [
        {**row, "scored_at": row["ts"] - timedelta(hours=1)} for row in long_forecasts
    ]
    scores_feed = FileFeedSimulator(
        tmp_path / "scores", "model_scores", long_forecasts, "scored_at", [datetime.max]
    )
    scores_feed.deliver(1)
    for _ in range(2):
        alerts_df = stops.stream_drawdown_stops(
            spark, scores_feed.folder, write_table(tmp_path, "bars", bars), output
        )
        assert [(alert.ts, alert.n_bars) for alert in alerts_df.collect()] == [
            (bars[3]["ts"], 3)
        ]


@pytest.mark.parametrize("stream", [macd.stream_macd, quality.stream_feed_quality])
def test_rows_from_late_file_are_quarantined(spark, tmp_path, output, stream):
    rows = make_bar_deliveries("A", random_closes(6, 1))
    rows_with_arrival = [
        {**row, "file": datetime(2030 if row["bar_id"] == 1 else 2020, 1, 1)}
        for row in rows
    ]
    feed = FileFeedSimulator(
        tmp_path / "in",
        "bars",
        rows_with_arrival,
        "file",
        [datetime(2025, 1, 1), datetime.max],
    )
    feed.deliver(2)
    assert stream(spark, feed.folder, output, files_per_batch=1).count() == 5
    assert [
        (row.bar_id, row.batch)
        for row in Results(spark, output).read("late_rows").collect()
    ] == [(1, 1)]


def test_only_changed_rows_are_recomputed(spark, tmp_path, output, monkeypatch):
    rows = [
        *make_bar_deliveries("A", random_closes(10, 1), step=timedelta(hours=1)),
        *make_bar_deliveries("B", [5], first_id=50),
    ]
    feed = FileFeedSimulator(
        tmp_path / "in",
        "bars",
        rows,
        "received_at",
        [rows[8]["received_at"], datetime.max],
    )
    feed.deliver(2)
    upsert_counts = []
    monkeypatch.setattr(
        MergeTable,
        "upsert",
        lambda table, batch, *_, **__: upsert_counts.append(batch.count()),
    )
    macd.stream_macd(spark, feed.folder, output, files_per_batch=1)
    assert upsert_counts == [9, 2]


def test_new_symbols_are_appended_and_existing_symbol_rewrites_only_its_partition(
    spark, tmp_path, output
):
    for symbol, days in (("A", (1, 2, 3)), ("B", (1, 2)), ("%41", (4,))):
        folder = write_files(
            tmp_path / "in",
            {f"{symbol}_data.csv": ["timestamp", *(f"2024-01-0{day}" for day in days)]},
        )
        actual_df = vendor_files.stream_bar_files(spark, folder, output)
    assert [
        pq.read_table(version).num_rows
        for version in sorted(Path(output, "bars").glob("v*"))
    ] == [3, 2, 4]
    assert actual_df.count() == 6


def _capture_write_plans(spark, monkeypatch, column: str) -> list[str]:
    """Return a list that collects the physical plan of each written DataFrame containing ``column``."""

    def write_spy(df):
        if column in df.columns:
            plans.append(physical_plan(df))
        return original_write.fget(df)

    plans = []
    original_write = type(spark.range(0)).write
    monkeypatch.setattr(type(spark.range(0)), "write", property(write_spy))
    return plans


def test_macd_stores_state_only_for_retained_bars_and_writes_without_aggregation(
    spark, tmp_path, output, monkeypatch
):
    def materialize_spy(df):
        materialized_df = original_materialize(df)
        state_row_counts.append(materialized_df.where("slow is not null").count())
        return materialized_df

    plans = _capture_write_plans(spark, monkeypatch, "ts_year")
    state_row_counts = []
    original_materialize = macd.materialize
    monkeypatch.setattr(macd, "materialize", materialize_spy)
    feed = FileFeedSimulator(
        tmp_path / "in",
        "bars",
        make_bar_deliveries("A", random_closes(200, 1)),
        "received_at",
        [datetime.max],
    )
    feed.deliver(1)
    assert macd.stream_macd(spark, feed.folder, output, period="year").count() == 200
    assert state_row_counts == [_max_state_rows_per_symbol(spark, output)]
    assert len(plans) == 1 and "Aggregate" not in plans[0]


def test_live_accuracy_joins_forecasts_only_to_required_bars(
    spark, tmp_path, output, monkeypatch
):
    def score_outcomes_spy(scores_df, bars_df):
        bar_counts.update(bars_df.groupBy("symbol").count().collect())
        return original_score_outcomes(scores_df, bars_df)

    start = datetime(2024, 1, 1)
    ts = datetime(2024, 4, 1)
    closes = {
        "plain": [50] * 90 + [10, 20],
        "blanked": [10] * 90 + [50, 20],
        "unscored": [10] * 92,
    }
    rows = [
        row
        for i, symbol in enumerate(closes)
        for row in make_bar_deliveries(symbol, closes[symbol], 100 * i, start)
    ]
    rows += make_bar_deliveries("blanked", [None], 1000, ts - timedelta(days=1))
    base_forecast = {
        "ts": ts,
        "fold": 1,
        "p_up": 0.9,
        "scored_at": ts - timedelta(minutes=1),
    }
    forecasts = [
        {"score_id": i, "model": symbol, "symbol": symbol, **base_forecast}
        for i, symbol in enumerate(closes)
    ][:2]
    later_ts = ts + timedelta(days=5)
    rows += make_bar_deliveries("clock", [10], 2000, later_ts)
    forecasts += [
        {
            **forecasts[0],
            "score_id": 9,
            "symbol": "clock",
            "ts": later_ts,
            "scored_at": later_ts - timedelta(1),
        }
    ]
    feeds = [
        FileFeedSimulator(
            tmp_path / "scores", "model_scores", forecasts, "scored_at", [datetime.max]
        ),
        FileFeedSimulator(
            tmp_path / "bars", "bars", rows, "received_at", [datetime.max]
        ),
    ]
    for feed in feeds:
        feed.deliver(1)
    bar_counts = {}
    original_score_outcomes = accuracy.score_outcomes
    monkeypatch.setattr(accuracy, "score_outcomes", score_outcomes_spy)
    actual_df = accuracy.stream_live_accuracy(
        spark, *(feed.folder for feed in feeds), output
    )
    assert sorted(actual_df.collect()) == [
        ("blanked", ts.date(), 1, 1, 1.0),
        ("plain", ts.date(), 1, 1, 1.0),
    ]
    assert bar_counts == {
        "plain": 2,
        "blanked": 1 + 31 + 1 + 1,
        "unscored": 1,
        "clock": 1,
    }
