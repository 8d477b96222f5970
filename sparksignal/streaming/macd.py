"""MACD over each symbol's full history, updated incrementally from the live feed.

A symbol's state holds its unfinalized bars and its last finalized bar. That bar stores the value and total weight
of the three moving averages, which summarize all earlier history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from sparksignal.operators.bars import BAR_KEY
from sparksignal.operators.indicators import MACD_STATE_COLUMNS, incremental_macd
from sparksignal.operators.rolling import add_lags
from sparksignal.runtime import materialize
from sparksignal.sources.results import MergeTable
from sparksignal.streaming.carry import (
    StreamState,
    MicroBatch,
    make_unchanged_rows_filter,
)
from sparksignal.streaming.feed import (
    FILES_PER_BATCH,
    to_latest_bar_series,
    grace_period_cutoff,
    read_feed,
    run,
    filter_on_time_bars,
)

MACD_SCHEMA = "symbol string, ts timestamp_ntz, macd double, macd_signal double"


def stream_macd(
    spark: SparkSession,
    feed: str,
    output: str,
    period: str = "day",
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Incrementally update the ``macd`` table. A row is rewritten if a late bar or a correction changes it.

    Only symbols with new rows are recomputed. Rows that arrive behind the watermark go to ``late_rows``.
    """
    table = MergeTable(spark, f"{output}/macd", MACD_SCHEMA, "ts", period)
    output_columns = (*BAR_KEY, "macd", "macd_signal")

    def process_batch(step: MicroBatch) -> DataFrame:
        changes = step.changes()
        macd_series = incremental_macd(to_latest_bar_series(changes.join(step.rows)))
        is_retained = col("next_ts").isNull() | (col("next_ts") >= step.settled_before)
        # Only the few bars retained in state need their input columns and moving-average state.
        state_columns = [
            when(is_retained, col(name)).alias(name)
            for name in step.carried.columns
            if name not in output_columns
        ]
        bars = add_lags(macd_series, "ts", {"next_ts": -1}).rows()
        bars = materialize(
            bars.select(
                *output_columns,
                "changed_from",
                is_retained.alias("is_kept"),
                *state_columns,
            )
        )
        table.upsert(
            bars.where("ts >= changed_from"),
            BAR_KEY,
            name=step.name,
            unchanged=make_unchanged_rows_filter(changes),
        )
        state_df = bars.where("is_kept")
        state_df = state_df.withColumns(
            {
                name: when(col("ts") < step.settled_before, col(name))
                for name in MACD_STATE_COLUMNS
            }
        )
        return state_df.select(*step.carried.columns).union(
            changes.join(step.carried, "left_anti")
        )

    bar_stream = filter_on_time_bars(
        read_feed(spark, feed, "bars", files_per_batch), "close"
    )
    state = StreamState(
        bar_stream,
        output,
        {"clock": grace_period_cutoff()},
        dict.fromkeys(MACD_STATE_COLUMNS, "double"),
    )
    run(state.writer(process_batch), output, follow)
    return table.read()
