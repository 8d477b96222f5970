"""Daily data quality metrics for the live feed.

Duplicate records share an arrival time, so state holds one copy of each, and only until its arrival day is finalized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from sparksignal.functions.clock import period_start
from sparksignal.operators.bars import usable
from sparksignal.runtime import checkpoint, materialize
from sparksignal.sources.results import MergeTable
from sparksignal.streaming.carry import StreamState, MicroBatch
from sparksignal.streaming.feed import (
    FILES_PER_BATCH,
    GRACE_PERIOD,
    grace_period_cutoff,
    read_feed,
    run,
)


def compute_daily_quality(bars: DataFrame) -> DataFrame:
    """Count already deduplicated records per arrival day: total, missing timestamp, late and invalid close."""
    return bars.groupBy(period_start("received_at", "day").alias("day")).agg(
        count("*").alias("n_bars"),
        expr("count_if(ts is null) as n_no_ts"),
        expr(f"count_if(received_at - ts > interval {GRACE_PERIOD}) as n_late"),
        count_if(usable("close").isNull()).alias("n_bad_close"),
        F.min("ts").alias("oldest_ts"),
    )


def stream_feed_quality(
    spark: SparkSession,
    feed: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Incrementally update ``feed_quality`` with daily counts of late bars, missing timestamps and invalid closes.

    Rows read after their arrival day is finalized go to ``late_rows``.
    """
    bar_stream = read_feed(spark, feed, "bars", files_per_batch).select(
        "bar_id", "received_at", "ts", usable("close")
    )
    table = MergeTable(
        spark,
        f"{output}/feed_quality",
        compute_daily_quality(bar_stream).schema,
        "day",
        "year",
    )

    def process_batch(step: MicroBatch) -> DataFrame:
        deduplicated = materialize(step.rows.distinct())
        table.upsert(
            checkpoint(compute_daily_quality(deduplicated)), ["day"], name=step.name
        )
        return deduplicated.where(col("received_at") >= step.settled_before)

    daily_watermark = period_start(grace_period_cutoff(), "day").cast("timestamp_ntz")
    run(
        StreamState(
            bar_stream, output, {"clock": daily_watermark}, time="received_at"
        ).writer(process_batch),
        output,
        follow,
    )
    return table.read()
