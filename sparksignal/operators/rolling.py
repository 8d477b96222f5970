"""Rolling statistics for any column. Windows are row-based, not time-based, and require a full set of values."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from sparksignal.functions.numeric import Moments, all_not_null
from sparksignal.functions.smoothing import ewm_mean, decay_horizon
from sparksignal.operators.series import Series


def add_lags(series: Series, value_col: str, offsets: Mapping[str, int]) -> Series:
    """Add a lag column for each name and row offset in ``offsets``. A negative offset produces a lead."""
    return series.over(
        lambda window: {
            name: F.lag(value_col, offset).over(window)
            for name, offset in offsets.items()
        },
        before=max(0, *offsets.values()),
        after=-min(0, *offsets.values()),
    )


def relative_change(
    series: Series, value_col: str, periods: int, output_col: str
) -> Series:
    """Add the fractional change from the value ``periods`` rows earlier."""
    return series.over(
        lambda window: {
            output_col: try_divide(value_col, F.lag(value_col, periods).over(window))
            - 1
        },
        periods,
    )


def trailing_moments(
    series: Series,
    value_col: str,
    window_size: int,
    build_columns: Callable[[Moments], Mapping[str, Column]],
    offset: int = 0,
) -> Series:
    """Add the columns that ``build_columns`` derives from the moments of a rolling window.

    The window covers ``window_size`` rows and ends ``offset`` rows before the current row.

    The values are fetched as lags and summed in generated code, which is several times faster than Spark's
    sliding ``skewness`` and ``kurtosis`` and yields NULL for an incomplete window. Values are centered on the
    latest one, so precision doesn't depend on their magnitude and a constant window has a variance of exactly 0.
    """
    lag_offsets = {f"_cell{lag}": offset + lag for lag in range(window_size)}
    deltas = [f"({lag_col} - _cell0)" for lag_col in lag_offsets]
    shifted_moments = {
        f"_s{power}": expr(
            f"({' + '.join('*'.join([delta] * power) for delta in deltas)}) / {window_size}"
        )
        for power in (1, 2, 3, 4)
    }
    moments = Moments(
        n=lit(window_size),
        mean=expr("_cell0 + _s1"),
        m2=expr("abs(_s2 - _s1 * _s1)"),
        m3=expr("_s3 - _s1 * (3 * _s2 - 2 * _s1 * _s1)"),
        m4=expr("_s4 - _s1 * (4 * _s3 - _s1 * (6 * _s2 - 3 * _s1 * _s1))"),
    )
    return (
        add_lags(series, value_col, lag_offsets)
        .with_columns(shifted_moments)
        .with_columns(build_columns(moments))
        .drop(*lag_offsets, *shifted_moments)
    )


def ewm_means(
    series: Series, value_col: str, spans: Mapping[str, float], fill: bool = True
) -> Series:
    """Add an exponentially weighted mean over the full history for each entry in ``spans``.

    A null value has no weight but still decays the weights of earlier values. For non-null rows, weights beyond a
    fixed horizon are negligible in double precision, so long series can be processed in blocks. Null rows are
    forward-filled with the last mean, however old it is, or left NULL if ``fill`` is false.
    """
    has_value = col(value_col).isNotNull()
    series = series.over(
        lambda window: {
            name: when(has_value, ewm_mean(col(value_col), span, window))
            for name, span in spans.items()
        },
        before=decay_horizon(max(spans.values())),
    )
    return series.forward_fill({name: col(name) for name in spans}) if fill else series


def trailing_windows(
    series: Series, source_cols: Mapping[str, str], window_size: int = 60
) -> Series:
    """Collect the preceding ``window_size`` values into arrays, oldest first, and drop rows with too little history.

    ``source_cols`` maps each array's name to its source column. Nulls are preserved in place. ``window_start`` is
    the value of the first sort column in the window's oldest row.
    """
    series = series.over(
        lambda window: {
            "window_start": F.lag(series.order[0], window_size).over(window),
            "_window": collect_list(struct(*source_cols.values())).over(
                window.rowsBetween(-window_size, -1)
            ),
        },
        before=window_size,
    )
    arrays = {name: col("_window")[source] for name, source in source_cols.items()}
    return (
        series.where(size("_window") == window_size)
        .with_columns(arrays)
        .drop("_window")
    )


def strided_windows(
    series: Series, source_cols: Mapping[str, str], window_size: int, stride: int
) -> DataFrame:
    """Return one row per window of ``window_size`` rows that starts at a multiple of ``stride`` and has no nulls.

    The output has the keys, ``start_ts`` and ``end_ts`` from the first sort column, and one array per entry in
    ``source_cols``.
    """
    first_window = f"greatest(_row - {window_size} + {stride}, 0) div {stride}"
    last_window = f"_row div {stride}"
    exploded_df = (
        series.keep(*source_cols.values())
        .numbered("_row")
        .rows()
        .where(
            all_not_null(*source_cols.values())
            & expr(f"{first_window} <= {last_window}")
        )
        .withColumn(
            "_window", explode(expr(f"sequence({first_window}, {last_window})"))
        )
    )
    windows_df = exploded_df.groupBy(*series.keys, "_window").agg(
        F.min(series.order[0]).alias("start_ts"),
        F.max(series.order[0]).alias("end_ts"),
        sort_array(collect_list(struct("_row", *source_cols.values()))).alias("_cells"),
    )
    arrays = [col("_cells")[source].alias(name) for name, source in source_cols.items()]
    return windows_df.where(size("_cells") == window_size).select(
        *series.keys, "start_ts", "end_ts", *arrays
    )
