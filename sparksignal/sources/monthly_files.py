"""Monthly series: one headerless CSV file per series, with date and value as the first two columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, get, lead, month, struct, trunc

from sparksignal.functions.cells import parse_date, parse_number, split_csv_line
from sparksignal.functions.numeric import evaluate_once
from sparksignal.operators.series import Series
from sparksignal.runtime import get_shuffle_partition_count

# Step size in months for the month-start, quarter-start and year-start frequencies.
FREQUENCIES = {"MS": 1, "QS": 3, "YS": 12}


def parse_monthly_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line's ``date`` and ``value``, and set ``fault`` to ``bad_date``, ``bad_value`` or NULL if valid."""
    observation = struct(
        parse_date(get("_cells", 0)).alias("date"),
        parse_number(get("_cells", 1)).alias("value"),
    )
    return (
        lines_df.withColumn("_cells", evaluate_once(split_csv_line("line")))
        .withColumn("_reading", evaluate_once(observation))
        .select(*lines_df.columns, "_reading.*")
        .withColumn(
            "fault",
            expr(
                "case when date is null then 'bad_date' when value is null then 'bad_value' end"
            ),
        )
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with the rejection reason."""
    return parsed_df.where("fault is not null").select(
        "file_name", "line_no", "line", "fault"
    )


def count_lines_by_month(parsed_df: DataFrame) -> DataFrame:
    """Count lines per file and month, grouping rejected lines under a NULL month.

    Distinct days are tracked in an integer bitmask. Each file is reduced to at most one row per calendar month
    regardless of its size, which bounds the input of every downstream per-file operation.
    """
    dated_df = parsed_df.withColumn("kept_date", expr("if(fault is null, date, null)"))
    return dated_df.groupBy(
        "file_name", trunc("kept_date", "month").alias("month")
    ).agg(
        expr("count_if(fault = 'bad_date') as n_bad_date"),
        expr("count_if(fault = 'bad_value') as n_bad_value"),
        expr("count(kept_date) as n_kept"),
        expr("count_if(day(kept_date) > 1) as n_off_grid"),
        expr(
            "count(kept_date) - coalesce(bit_count(bit_or(shiftleft(1L, day(kept_date)))), 0) as n_repeated"
        ),
        expr("min(kept_date) as first_date"),
        expr("max(if(day(kept_date) = 1, value, null)) as value"),
    )


def _partition_by_file(rows: DataFrame) -> DataFrame:
    """Repartition by file name. Spark skips the shuffle if the data is already partitioned this way."""
    return rows.repartition(get_shuffle_partition_count(rows.sparkSession), "file_name")


def build_month_grid(monthly_counts_df: DataFrame) -> DataFrame:
    """Return ``(file_name, month, value)`` for every month start in each file's date range.

    Values are not imputed or summed, and files with duplicate dates are excluded entirely. Mid-month dates only
    extend the range. Expects the output of :func:`count_lines_by_month`.
    """
    file_window = Window.partitionBy("file_name").orderBy("month")
    unbounded_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        monthly_counts_df.where("month is not null")
        .transform(_partition_by_file)
        .withColumns(
            {
                "repeats": F.sum("n_repeated").over(unbounded_window),
                "start": F.min("first_date").over(unbounded_window),
                "next_month": lead("month").over(file_window),
            }
        )
        .where("repeats = 0")
        .withColumn(
            "step",
            explode(
                expr(
                    "sequence(0, coalesce(int(months_between(next_month, month)), 1) - 1)"
                )
            ),
        )
        .selectExpr(
            "file_name",
            "start",
            "add_months(month, step) as month",
            "if(step = 0, value, null) as value",
        )
        .where("month >= start")
        .drop("start")
    )


def months_per_step(frequency: str) -> int:
    """Return the step size in months for ``frequency``."""
    if frequency not in FREQUENCIES:
        raise ValueError(
            f"A frequency is one of {', '.join(FREQUENCIES)}, not {frequency!r}."
        )
    return FREQUENCIES[frequency]


def filter_to_frequency(grid_df: DataFrame, frequency: str) -> DataFrame:
    """Filter a month grid to month, quarter or year starts, without aggregating values."""
    return grid_df.where((month("month") - 1) % months_per_step(frequency) == 0)


def to_monthly_series(grid_df: DataFrame) -> Series:
    """Convert a month grid to one series per file. Four-digit years limit each series to 120,000 rows."""
    return Series.bounded(_partition_by_file(grid_df), ["file_name"], ["month"])


def audit_files(monthly_counts_df: DataFrame) -> DataFrame:
    """Report each file's ``status``, missing months, and invalid, off-grid and duplicate line counts.

    Expects the output of :func:`count_lines_by_month`.
    """
    count_cols = ("n_bad_date", "n_bad_value", "n_kept", "n_off_grid", "n_repeated")
    expected_months_sql = "bigint(months_between(max(month), min(month))) + int(min(first_date) = min(month))"
    status = expr(
        "case when n_kept = 0 then 'empty' when n_repeated > 0 then 'rejected' else 'ok' end"
    )
    return (
        monthly_counts_df.groupBy("file_name")
        .agg(
            expr("sum(n_bad_date + n_bad_value + n_kept) as n_lines"),
            *[F.sum(name).alias(name) for name in count_cols],
            expr(
                f"coalesce({expected_months_sql} - count(value), 0) as n_missing_months"
            ),
        )
        .withColumn("status", status)
    )
