"""Read directories of text files as numbered lines ``(file_name, line_no, line)``.

Vendor CSV files have varying schemas and contain malformed lines that must be reported by line number. Spark's CSV
reader supports neither. Files are read as splittable text, so multiple tasks can process one large file.

Spark skips files whose names begin with ``.`` or ``_``. Deliver such names percent-encoded; they are decoded here.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    replace,
    rtrim,
    try_url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from sparksignal.runtime import materialize, repartition_to_cores


def read_lines(
    spark: SparkSession,
    input_dir: str,
    pattern: str | None = None,
    file_names: Collection[str] | None = None,
) -> DataFrame:
    """Read the lines of the files in a directory, numbered from 1 within each file.

    Files excluded by the optional glob ``pattern`` or ``file_names`` filter are never opened.
    """
    scan_df = scan_text(spark.read, input_dir, pattern)
    return number_lines(
        scan_df
        if file_names is None
        else scan_df.where(_file_name().isin(list(file_names)))
    )


def scan_text(
    reader: DataFrameReader | DataStreamReader,
    input_dir: str,
    pattern: str | None = None,
) -> DataFrame:
    """Read lines in batch or streaming mode, each with its source file and the byte offset of its ``split``."""
    return (
        reader.schema("value string")
        .text(input_dir, lineSep="\n", pathGlobFilter=pattern)
        .select(
            col("_metadata.file_name").alias("file"),
            col("_metadata.file_block_start").alias("split"),
            rtrim("value", lit("\r")).alias("line"),
        )
    )


def number_lines(scan_df: DataFrame) -> DataFrame:
    """Assign line numbers to the output of :func:`scan_text`, which must not have been shuffled.

    A task reads each split sequentially, so IDs are consecutive within a split. Offsetting each line's position in
    its split by the line count of the file's earlier splits gives the line number without sorting the lines.
    """
    lines_df = materialize(scan_df.withColumn("id", monotonically_increasing_id()))
    cumulative_window = Window.partitionBy("file").orderBy("split")
    offsets_df = (
        lines_df.groupBy("file", "split")
        .agg(count("*").alias("lines"), F.max("id").alias("last_id"))
        .select(
            "file",
            "split",
            (F.sum("lines").over(cumulative_window) - col("last_id")).alias("shift"),
            _file_name().alias("file_name"),
        )
    )
    return (
        repartition_to_cores(lines_df)
        .join(offsets_df, ["file", "split"])
        .select("file_name", expr("id + shift as line_no"), "line")
    )


def _file_name() -> Column:
    return _url_decode(_url_decode(col("file")))


def _url_decode(name: Column) -> Column:
    """Decode one level of percent-encoding, if present. Spark adds its own URI encoding to reported file names."""
    return coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)
