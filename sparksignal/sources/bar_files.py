"""Vendor price history: one CSV file with a header row per symbol, named ``<symbol>_data.csv``."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    left,
    length,
    struct,
    transform,
)

from sparksignal.functions.cells import (
    parse_number,
    extract_cell_text,
    parse_timestamp,
    split_csv_line,
)
from sparksignal.functions.numeric import all_not_null, evaluate_once, positive_or_null
from sparksignal.operators.bars import BAR_KEY, BAR_VALUES
from sparksignal.operators.keyed import Lookup, get_latest_records
from sparksignal.sources.lines import read_lines

SUFFIX = "_data.csv"
# Columns to read by header name; a file may reorder them, omit some or include extra columns.
HEADER_COLUMNS = ("timestamp", *BAR_VALUES)


def read_bar_lines(
    spark: SparkSession, input_dir: str, symbols: Collection[str] | None = None
) -> DataFrame:
    """Read the price files in a directory as numbered lines, optionally filtered to ``symbols``."""
    return read_lines(
        spark,
        input_dir,
        f"*{SUFFIX}",
        None if symbols is None else [symbol + SUFFIX for symbol in symbols],
    )


def parse_bar_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``symbol``, ``ts`` and the bar value columns to the data lines of price files, ignoring other files.

    Column positions come from each file's header. Malformed or missing cells and non-positive closes become NULL.
    """
    lines_df = lines_df.where(
        col("file_name").endswith(SUFFIX) & (col("file_name") != SUFFIX)
    )
    header_names = transform(
        split_csv_line("line"), lambda cell: extract_cell_text(cell)
    )
    column_indices = [
        (array_position("_headings", name) - 1).cast("int").alias(name)
        for name in HEADER_COLUMNS
    ]
    column_indices_df = (
        lines_df.where("line_no = 1")
        .withColumn("_headings", evaluate_once(header_names))
        .select("file_name", struct(*column_indices).alias("_place"))
    )

    def get_cell(column_name: str) -> Column:
        return get("_cells", col("_place")[column_name])

    parsed_cols = [parse_timestamp(get_cell("timestamp")).alias("ts")]
    parsed_cols += [parse_number(get_cell(name)).alias(name) for name in BAR_VALUES]
    symbol = left("file_name", length("file_name") - len(SUFFIX)).alias("symbol")
    return (
        Lookup(column_indices_df, ["file_name"])
        .join(lines_df.where("line_no > 1"), "left")
        .withColumn("_cells", evaluate_once(split_csv_line("line")))
        .select(
            *lines_df.columns, symbol, evaluate_once(struct(*parsed_cols)).alias("_bar")
        )
        .select(*lines_df.columns, "symbol", "_bar.*")
        .withColumn("close", positive_or_null("close"))
    )


def get_timestamped_bars(parsed_df: DataFrame) -> DataFrame:
    """Return all bars with a valid timestamp, including duplicates."""
    return parsed_df.where(all_not_null("ts")).select(*BAR_KEY, "line_no", *BAR_VALUES)


def get_invalid_timestamp_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw lines whose timestamp is missing or invalid."""
    return parsed_df.where(col("ts").isNull()).select("file_name", "line_no", "line")


def get_latest_priced_bars(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate bars by symbol and timestamp, keeping the last line with a non-null close."""
    return get_latest_records(
        get_timestamped_bars(parsed_df).where(all_not_null("close")), BAR_KEY, "line_no"
    )
