"""Jobs that incrementally update stored tables.

Tables are partitioned by the calendar ``period`` of the bar timestamp. All runs on a table must use the same period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, collect_list, count, lit

from sparksignal.functions.clock import timestamp_literal, period_start
from sparksignal.operators.bars import BAR_KEY, BAR_VALUES, backfill, deduplicate_bars
from sparksignal.runtime import materialize, repartition_to_cores
from sparksignal.sources import bar_files
from sparksignal.sources.results import MergeTable, Results, fingerprint
from sparksignal.sources.tables import read_input


def upsert_bars(
    spark: SparkSession, bars: str, output: str, period: str = "month"
) -> DataFrame:
    """Upsert the feed into the ``bars`` table, one batch per arrival quarter, keeping the highest bar_id per key.

    A restart skips batches that were already merged, unless the feed has new rows for them. Rows with a null
    timestamp are written to ``quarantine``.
    """
    feed_df = read_input(spark, bars, "bars")
    Results(spark, output).store("quarantine", feed_df.where("ts is null"))
    valid_df = feed_df.where("ts is not null").select(
        *BAR_KEY, "bar_id", *BAR_VALUES, "received_at"
    )
    target_table = MergeTable(spark, f"{output}/bars", valid_df.schema, "ts", period)

    batches_df = (
        valid_df.groupBy(
            period_start("received_at", "quarter").alias("start"),
            target_table.partition.alias("partition"),
        )
        .agg(count("*").alias("rows"), F.max("bar_id").alias("newest"))
        .groupBy("start", add_months("start", 3))
        .agg(F.sum("rows"), F.max("newest"), collect_list("partition"))
    )
    for start, end, row_count, max_bar_id, partitions in sorted(batches_df.collect()):
        batch_df = valid_df.where(
            (col("received_at") >= timestamp_literal(start))
            & (col("received_at") < timestamp_literal(end))
        )
        target_table.upsert(
            batch_df,
            BAR_KEY,
            "bar_id",
            name=f"{start}_{row_count}_{max_bar_id}",
            partitions=partitions,
        )
    return target_table.read()


def backfill_bars(
    spark: SparkSession, bars: str, file_lines: str, output: str, period: str = "month"
) -> DataFrame:
    """Merge the deduplicated feed into ``bars``, then backfill missing bars and invalid closes from vendor history.

    Subsequent runs ingest new vendor lines, and merge the feed again if it has changed.
    """
    feed_df = read_input(spark, bars, "bars")
    current_df = deduplicate_bars(feed_df).select(
        *BAR_KEY, *BAR_VALUES, lit("feed").alias("origin")
    )
    target_table = MergeTable(spark, f"{output}/bars", current_df.schema, "ts", period)
    target_table.merge(
        current_df,
        _upsert_feed_bars,
        name=f"feed_{feed_df.agg(fingerprint('bar_id')).first()[0]}",
    )
    lines_df = repartition_to_cores(read_input(spark, file_lines, "bar_file_lines"))
    target_table.merge(
        materialize(
            bar_files.get_latest_priced_bars(bar_files.parse_bar_lines(lines_df))
        ),
        backfill,
    )
    return target_table.read()


def _upsert_feed_bars(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Upsert the current feed bars, keeping stored vendor bars only where they are still needed for backfill."""
    unmatched_feed_df = stored.where("origin = 'feed'").join(
        current, list(BAR_KEY), "left_anti"
    )
    return backfill(
        current.unionByName(unmatched_feed_df), stored.where("origin != 'feed'")
    )
