"""Jobs that ingest vendor files and the raw feed into validated, typed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sparksignal.functions.clock import in_date_range, in_market_hours
from sparksignal.operators.bars import (
    BAR_VALUES,
    count_quality_violations,
    inspect_bars,
    price_series,
)
from sparksignal.operators.indicators import returns_and_volatility, rolling_zscore
from sparksignal.operators.series import Series
from sparksignal.runtime import materialize
from sparksignal.sources import bar_files, monthly_files
from sparksignal.sources.lines import read_lines
from sparksignal.sources.results import Results
from sparksignal.sources.tables import read_input

_RETURNS = ("returns", "log_returns", "volatility")


def load_bar_files(
    spark: SparkSession,
    folder: str,
    output: str,
    start: str | None = None,
    end: str | None = None,
    symbols: Sequence[str] = (),
) -> DataFrame:
    """Load a folder of <symbol>_data.csv files, optionally filter by symbol and date range, and compute returns.

    Writes ``bars``, and lines without a valid timestamp as ``quarantine``. Returns use no data from before ``start``.
    """
    result_store = Results(spark, output)
    parsed_df = materialize(
        bar_files.parse_bar_lines(
            bar_files.read_bar_lines(spark, folder, symbols or None)
        )
    )
    result_store.store("quarantine", bar_files.get_invalid_timestamp_lines(parsed_df))
    bars_df = bar_files.get_timestamped_bars(parsed_df).where(
        in_date_range("ts", start, end)
    )
    series = returns_and_volatility(Series.of(bars_df, ["symbol"], ["ts", "line_no"]))
    return result_store.store(
        "bars", series.rows().select("symbol", "line_no", "ts", *BAR_VALUES, *_RETURNS)
    )


def load_monthly_files(
    spark: SparkSession, folder: str, output: str, frequency: str = "MS"
) -> DataFrame:
    """Load a folder of headerless date,value files and reindex them to month (MS), quarter (QS) or year (YS) starts.

    Writes ``series``, malformed lines as ``quarantine``, and files with duplicate dates as ``rejected_files``.
    """
    result_store = Results(spark, output)
    parsed_df = monthly_files.parse_monthly_lines(read_lines(spark, folder))
    monthly_counts_df = materialize(monthly_files.count_lines_by_month(parsed_df))
    result_store.store_all(
        series=monthly_files.filter_to_frequency(
            monthly_files.build_month_grid(monthly_counts_df), frequency
        ),
        quarantine=monthly_files.get_rejected_lines(parsed_df),
        rejected_files=monthly_files.audit_files(monthly_counts_df).where(
            "status = 'rejected'"
        ),
    )
    return result_store.read("series")


def prepare_bars(
    spark: SparkSession,
    bars: str,
    output: str,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Filter the feed by date range, add returns and volatility, filter to market hours and normalise the close.

    Off-hours bars are included when computing returns but not when normalising the close. Writes ``bars``, and rows
    with a null timestamp as ``quarantine``.
    """
    result_store = Results(spark, output)
    feed_df = read_input(spark, bars, "bars")
    series = returns_and_volatility(
        price_series(feed_df.where(in_date_range("ts", start, end)), "close", "volume")
    )
    prepared_df = rolling_zscore(series.where(in_market_hours("ts"))).rows(
        "close", "volume", *_RETURNS, "norm_price"
    )
    result_store.store_all(bars=prepared_df, quarantine=feed_df.where("ts is null"))
    return result_store.read("bars")


def validate_bars(spark: SparkSession, bars: str, output: str) -> DataFrame:
    """Count duplicate, superseded, incomplete and invalid bars per symbol.

    Writes the rejected rows with their failure reasons as ``quarantine``, and the counts as ``fault_counts``.
    """
    result_store = Results(spark, output)
    feed_df = read_input(spark, bars, "bars")
    quarantine_df = result_store.store(
        "quarantine", inspect_bars(feed_df).where("size(reasons) > 0")
    )
    return result_store.store(
        "fault_counts", count_quality_violations(feed_df, quarantine_df)
    )
