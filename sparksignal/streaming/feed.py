"""Helpers for reading live feeds and running streaming queries on them.

A feed is a directory to which Parquet files are added in arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from sparksignal.operators.bars import BAR_KEY, usable
from sparksignal.operators.series import Series
from sparksignal.sources.tables import SCHEMAS

FILES_PER_BATCH = 1000
# A bar may arrive or be corrected for this long after its event time. After that it is final.
GRACE_PERIOD = "24 hours"


def read_feed(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files arriving in ``path`` as a stream, using the named input table's schema."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def grace_period_cutoff() -> Column:
    """Return the earliest bar timestamp that is still within the grace period when a record is received."""
    return expr(f"received_at - interval {GRACE_PERIOD}")


def filter_on_time_bars(feed: DataFrame, *value_columns: str) -> DataFrame:
    """Return the bars that arrived within the grace period, with the given value columns cleaned."""
    return feed.where(col("ts") >= grace_period_cutoff()).select(
        *BAR_KEY, "bar_id", "received_at", *map(usable, value_columns)
    )


def to_latest_bar_series(bars: DataFrame) -> Series:
    """Build a per-symbol series of the latest bar versions, keeping all columns so bars in state can be corrected."""
    return Series.of(
        bars.withColumn("_version", col("bar_id")),
        ["symbol"],
        ["ts"],
        version="_version",
    )


def run(writer: DataStreamWriter, output: str, follow: bool) -> None:
    """Run from the checkpoint under ``output`` until available input is consumed or, with ``follow``, until stopped."""
    writer = writer.option("checkpointLocation", f"{output}/checkpoint")
    (writer if follow else writer.trigger(availableNow=True)).start().awaitTermination()
