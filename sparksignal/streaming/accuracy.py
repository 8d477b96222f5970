"""Daily accuracy per model, computed from the forecast stream and the bar stream.

Days that the slower stream's watermark hasn't passed stay in state and are recomputed in every micro-batch, so the
table is always current without waiting for corrections to end. For earlier days, only each symbol's last close is kept.
Rows that one stream delivers ahead of the other are buffered in a table and read back when the other catches up.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least

from sparksignal.functions.clock import timestamp_literal, period_start
from sparksignal.operators.bars import deduplicate_bars
from sparksignal.operators.forecasts import score_outcomes
from sparksignal.operators.keyed import Lookup, get_latest_records
from sparksignal.operators.metrics import accuracy
from sparksignal.runtime import checkpoint, materialize
from sparksignal.sources.results import MergeTable
from sparksignal.streaming.carry import StreamState, MicroBatch
from sparksignal.streaming.feed import (
    FILES_PER_BATCH,
    grace_period_cutoff,
    read_feed,
    run,
    filter_on_time_bars,
)

DAILY_ACCURACY_SCHEMA = (
    "model string, day date, n_rows bigint, n_correct bigint, accuracy double"
)


def stream_live_accuracy(
    spark: SparkSession,
    forecasts: str,
    feed: str,
    output: str,
    period: str = "day",
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Incrementally update the ``daily_accuracy`` table, counting only forecasts made before their bar.

    Buffered rows are partitioned by ``period``. Rows that arrive after their day is finalized go to ``late_rows``.
    """
    table = MergeTable(
        spark, f"{output}/daily_accuracy", DAILY_ACCURACY_SCHEMA, "day", "year"
    )
    bar_stream = filter_on_time_bars(
        read_feed(spark, feed, "bars", files_per_batch), "close"
    )
    score_stream = (
        read_feed(spark, forecasts, "model_scores", files_per_batch)
        .where("scored_at < ts")
        .drop("fold")
    )
    events = bar_stream.unionByName(score_stream, allowMissingColumns=True)
    buffer_table = MergeTable(spark, f"{output}/parked", events.schema, "ts", period)
    event_times = {
        f"{side}_reach": expr(f"nvl2({side}_id, ts, null)") for side in ("bar", "score")
    }

    def process_batch(step: MicroBatch) -> DataFrame:
        aligned_bounds = (
            min(progress[name] for name in event_times)
            for progress in (step.before, step.after)
        )
        rows = step.carried.union(_align_streams(step, buffer_table, *aligned_bounds))
        rows = materialize(_evict_expired_bars(rows, step.settled_before))
        bars = rows.where("bar_id is not null").select(*bar_stream.columns)
        daily_accuracy = _compute_daily_accuracy(
            rows.where("score_id is not null"), bars
        )
        table.upsert(checkpoint(daily_accuracy), ["model", "day"], name=step.name)
        is_finalized = col("ts") < step.settled_before
        last_closes = get_latest_records(
            deduplicate_bars(bars.where(is_finalized)).where("close is not null"),
            ["symbol"],
            "ts",
        )
        return rows.where(~is_finalized).unionByName(
            last_closes, allowMissingColumns=True
        )

    watermarks = {"bar_clock": grace_period_cutoff(), "score_clock": col("scored_at")}
    daily_watermarks = {
        name: period_start(watermark, "day").cast("timestamp_ntz")
        for name, watermark in watermarks.items()
    }
    run(
        StreamState(events, output, daily_watermarks, gauges=event_times).writer(
            process_batch
        ),
        output,
        follow,
    )
    return table.read().where("n_rows > 0")


def _align_streams(
    step: MicroBatch, buffer_table: MergeTable, before: datetime, after: datetime
) -> DataFrame:
    """Return the new and buffered rows whose event time both streams have now reached, and buffer later rows."""
    is_ahead = col("ts") > timestamp_literal(after)
    buffered = buffer_table.read(
        buffer_table.partitions_between(before.date(), after.date())
    ).where(col("ts") > timestamp_literal(before))
    if partitions := buffer_table.partitions_of(step.arrivals.where(is_ahead)):
        buffer_table.append(step.arrivals.where(is_ahead), step.name, partitions)
    return buffered.union(step.arrivals).where(~is_ahead)


def _evict_expired_bars(rows: DataFrame, watermark: Column) -> DataFrame:
    """Drop the finalized bars that no forecast will be compared with, without shuffling ``rows``.

    A month's last close is guaranteed to survive deduplication if no record at or after its timestamp lacks a price.
    A symbol's rows are retained from the last such close before both its first forecast and its first unfinalized bar.
    """
    monthly_stats = rows.groupBy("symbol", period_start("ts", "month")).agg(
        expr("min(ts) as start"),
        expr("min(nvl2(score_id, ts, null)) as forecast"),
        expr("max(nvl2(close, ts, null)) as priced"),
        expr("max(if(score_id is null and close is null, ts, null)) as unpriced"),
    )
    monthly_stats = monthly_stats.withColumn(
        "bound", least(F.min("forecast").over(Window.partitionBy("symbol")), watermark)
    )
    retention_start = expr(
        "max(if(priced < bound and (unpriced >= priced) is not true, priced, null)) as needed_from"
    )
    symbol_bounds = monthly_stats.groupBy("symbol").agg(
        retention_start, expr("min(start) as start")
    )
    eviction_cutoffs = Lookup(
        symbol_bounds.where("start < needed_from").drop("start"), ["symbol"]
    )
    return (
        eviction_cutoffs.join(rows, "left")
        .where("(ts < needed_from) is not true")
        .drop("needed_from")
    )


def _compute_daily_accuracy(scores: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute accuracy for every model and day with a forecast.

    Days without outcomes get NULL metrics, so the upsert clears a day whose outcomes were removed by corrections.
    """
    day = period_start("ts", "day").alias("day")
    metrics = accuracy(
        score_outcomes(scores, bars).rows("label", "prediction", day), ["model", "day"]
    )
    return (
        scores.select("model", day).distinct().join(metrics, ["model", "day"], "left")
    )
