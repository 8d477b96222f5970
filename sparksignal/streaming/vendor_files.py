"""Streaming ingestion of vendor price files.

Each file holds one symbol's full history, so the table is partitioned by ``part``, the ID of the batch in which the
symbol first appeared. New symbols are only appended, and an existing partition is rewritten only if one of its symbols
is redelivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sparksignal.operators.bars import BAR_KEY, BAR_VALUES
from sparksignal.operators.keyed import Lookup
from sparksignal.runtime import materialize, scratch_scope
from sparksignal.sources.bar_files import (
    SUFFIX,
    get_timestamped_bars,
    parse_bar_lines,
    get_invalid_timestamp_lines,
)
from sparksignal.sources.lines import number_lines, scan_text
from sparksignal.sources.results import MergeTable
from sparksignal.sources.tables import SCHEMAS
from sparksignal.streaming.feed import FILES_PER_BATCH, run

VENDOR_BARS_SCHEMA = f"symbol string, ts timestamp_ntz, line_no bigint, {', '.join(f'{name} double' for name in BAR_VALUES)}"


def open_quarantine(spark: SparkSession, output: str) -> MergeTable:
    """Open the quarantine table, which holds lines without a valid timestamp and their ``batch`` ID."""
    return MergeTable(
        spark,
        f"{output}/quarantine",
        f"batch bigint, {SCHEMAS['bar_file_lines']}",
        "batch",
        None,
    )


def stream_bar_files(
    spark: SparkSession,
    folder: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Watch a folder for <symbol>_data.csv files and upsert them into ``bars``, keeping the last line per timestamp.

    Files must appear atomically, by a rename or an object-store upload. Lines without a valid timestamp go to
    ``quarantine``.
    """
    bars_table = MergeTable(
        spark, f"{output}/bars", f"{VENDOR_BARS_SCHEMA}, part bigint", "part", None
    )
    symbols_table = MergeTable(
        spark, f"{output}/symbols", "symbol string, part bigint", "part", None
    )
    quarantine = open_quarantine(spark, output)

    @scratch_scope(spark)
    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = materialize(parse_bar_lines(number_lines(batch_df)))
        batch_name = f"batch{batch_id}"
        rejected = get_invalid_timestamp_lines(parsed).withColumn(
            "batch", lit(batch_id)
        )
        quarantine.append(rejected, batch_name, partitions=[str(batch_id)])
        batch_symbols = get_timestamped_bars(parsed).select("symbol").distinct()
        symbol_partitions = materialize(
            batch_symbols.join(symbols_table.read(), "symbol", "left").fillna(
                {"part": batch_id}
            )
        )
        symbols_table.append(
            symbol_partitions.where(col("part") == batch_id),
            batch_name,
            partitions=[str(batch_id)],
        )
        updates = Lookup(symbol_partitions, ["symbol"]).join(
            get_timestamped_bars(parsed)
        )
        bars_table.upsert(
            updates,
            BAR_KEY,
            "line_no",
            batch_name,
            bars_table.partitions_of(symbol_partitions),
        )

    lines = scan_text(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch),
        folder,
        f"*{SUFFIX}",
    )
    run(lines.writeStream.foreachBatch(ingest_batch), output, follow)
    return bars_table.read().drop("part")
