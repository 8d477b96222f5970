"""Returns and technical indicators for series with a ``close`` column and, where needed, a ``volume`` column."""

from __future__ import annotations

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lag,
    lit,
    log,
    try_divide,
    when,
    zeroifnull,
)

from sparksignal.functions.numeric import Moments, finite
from sparksignal.functions.smoothing import (
    MacdSpans,
    decay_factor,
    ewm_mean,
    decay_horizon,
    window_macd,
)
from sparksignal.operators.rolling import ewm_means, relative_change, trailing_moments
from sparksignal.operators.series import Series

# Input columns of every market-state model, in feature matrix order.
FEATURES = (
    "rsi",
    "macd",
    "macd_signal",
    "bb_position",
    "volatility",
    "skewness",
    "kurtosis",
    "volume_vwap",
    "price_momentum",
)
_MACD = ("macd", "macd_signal")
# Number of preceding bars used to make a trading decision.
LOOKBACK = 60
# State of the three exponentially weighted means (EWMs), stored per bar so the MACD can resume incrementally.
MACD_STATE_COLUMNS = tuple(
    f"{mean}{suffix}"
    for mean in ("fast", "slow", "macd_signal")
    for suffix in ("", "_weight")
)
# Number of preceding bars required by the non-MACD features.
RESUME_ROWS = 20
# After this many bars, earlier history no longer affects any feature at double precision.
WARM_UP_ROWS = decay_horizon(MacdSpans.slow) + decay_horizon(MacdSpans.signal)


def simple_returns(series: Series) -> Series:
    """Add the forward-filled ``last_close`` and its relative change ``returns``, which is 0 during gaps.

    Rows sliced from a longer history may supply an existing ``last_close``.
    """
    known_close = coalesce(
        *[name for name in ("close", "last_close") if name in series.columns]
    )
    return relative_change(
        series.forward_fill({"last_close": known_close}), "last_close", 1, "returns"
    )


def log_returns(series: Series) -> Series:
    """Add ``log_returns``, which is NULL if the current or previous close is missing."""
    return series.over(
        lambda window: {
            "log_returns": log(try_divide("close", lag("close").over(window)))
        },
        1,
    )


def rolling_volatility(series: Series, window: int = 20) -> Series:
    """Add ``volatility``, the rolling sample standard deviation of ``returns``, not annualised."""
    return trailing_moments(
        series, "returns", window, lambda moments: {"volatility": moments.deviation()}
    )


def returns_and_volatility(series: Series, window: int = 20) -> Series:
    """Add ``returns``, ``log_returns`` and ``volatility``, the columns that every loader supplies."""
    return log_returns(rolling_volatility(simple_returns(series), window))


def rolling_moments(series: Series, window: int = 20) -> Series:
    """Add rolling ``volatility``, ``skewness`` and excess ``kurtosis`` of ``returns`` (0, 0 and -3 if constant)."""
    return trailing_moments(
        series,
        "returns",
        window,
        lambda moments: {
            "volatility": moments.deviation(),
            "skewness": moments.skewness(),
            "kurtosis": moments.kurtosis(if_constant=-3.0),
        },
    )


def rolling_zscore(series: Series, window: int = 20) -> Series:
    """Add ``norm_price``, the rolling z-score of the close, or NULL if the window is constant."""
    return trailing_moments(
        series, "close", window, lambda moments: {"norm_price": _zscore(moments)}
    )


def bollinger_bands(series: Series, window: int = 20, num_std: float = 2) -> Series:
    """Add ``lower_band``, ``upper_band`` and ``bb_position``: 0 at the lower band, 1 at the upper, not clipped."""

    def compute_bands(moments: Moments) -> dict[str, Column]:
        half_width = num_std * moments.deviation()
        return {
            "lower_band": moments.mean - half_width,
            "upper_band": moments.mean + half_width,
            "bb_position": 0.5 + _zscore(moments) / (2 * num_std),
        }

    return trailing_moments(series, "close", window, compute_bands)


def _zscore(moments: Moments) -> Column:
    return try_divide(col("close") - moments.mean, moments.deviation())


def rsi(series: Series, window: int = 14) -> Series:
    """Add ``rsi``, rolling gains as a percentage of absolute price changes. Missing changes count as 0."""

    def compute_rsi(window_spec: WindowSpec) -> dict[str, Column]:
        frame = window_spec.rowsBetween(1 - window, 0)
        gains = expr("sum(greatest(_change, 0))").over(frame)
        abs_changes = expr("sum(abs(_change))").over(frame)
        is_full_window = lag("_change", window - 1).over(window_spec).isNotNull()
        return {"rsi": when(is_full_window, 100 * try_divide(gains, abs_changes))}

    changes = series.over(
        lambda w: {"_change": zeroifnull(col("close") - lag("close").over(w))}, 1
    )
    return changes.over(compute_rsi, window - 1).drop("_change")


def macd(series: Series, spans: MacdSpans = MacdSpans()) -> Series:
    """Add ``macd`` (fast minus slow EWM of the close) and ``macd_signal`` (EWM of ``macd``)."""
    means = ewm_means(
        series, "close", {"_fast": spans.fast, "_slow": spans.slow}, fill=False
    )
    macd_line = means.with_columns({"macd": col("_fast") - col("_slow")}).drop(
        "_fast", "_slow"
    )
    return ewm_means(
        macd_line.forward_fill({"macd": col("macd")}),
        "macd",
        {"macd_signal": spans.signal},
        fill=False,
    )


def incremental_macd(series: Series, spans: MacdSpans = MacdSpans()) -> Series:
    """Compute the three EWMs, their weights and ``macd``, resuming from the first row's state if present."""
    means = _incremental_ewm_means(
        series.numbered("row_no"), "close", {"fast": spans.fast, "slow": spans.slow}
    )
    means = means.forward_fill({"fast": col("fast"), "slow": col("slow")})
    macd_line = means.with_columns({"macd": col("fast") - col("slow")})
    return _incremental_ewm_means(
        macd_line, "macd", {"macd_signal": spans.signal}
    ).drop("row_no")


def _incremental_ewm_means(
    series: Series, value_col: str, spans: dict[str, float]
) -> Series:
    """Compute EWMs, weighting a row with a stored mean by that mean's cumulative weight instead of 1."""

    def compute_means(window) -> dict:
        columns = {}
        for name, span in spans.items():
            row_weight_sql = f"coalesce({name}_weight, double({value_col} is not null))"
            weight = ewm_mean(expr(row_weight_sql), span, window)
            total = ewm_mean(
                expr(f"{row_weight_sql} * coalesce({name}, {value_col}, 0)"),
                span,
                window,
            )
            columns[name] = coalesce(
                name, when(col(value_col).isNotNull(), try_divide(total, weight))
            )
            columns[f"{name}_weight"] = (
                weight
                * (1 - F.pow(decay_factor(span), col("row_no") + 1))
                / (1 - decay_factor(span))
            )
        return columns

    return series.over(compute_means, decay_horizon(max(spans.values())))


def momentum(series: Series, periods: int = 5) -> Series:
    """Add ``price_momentum``, the ``periods``-bar relative change in ``last_close`` from :func:`simple_returns`."""
    return relative_change(series, "last_close", periods, "price_momentum")


def notional_volume(series: Series, window: int = 20) -> Series:
    """Add ``volume_vwap``, the bar's volume times the rolling mean close. It is a notional amount, not a price."""

    def compute_notional(window_spec: WindowSpec) -> dict[str, Column]:
        frame = window_spec.rowsBetween(1 - window, 0)
        mean_close = when(
            count("close").over(frame) == window, avg("close").over(frame)
        )
        return {"volume_vwap": col("volume") * mean_close}

    return series.over(compute_notional, window - 1)


def _fixed_window_features(series: Series) -> Series:
    """Add the seven features that use a fixed lookback window."""
    series = bollinger_bands(rolling_moments(series)).drop("lower_band", "upper_band")
    return momentum(notional_volume(rsi(series)))


def financial_features(series: Series) -> Series:
    """Add the nine ``FEATURES`` to the output of :func:`simple_returns`. Values are never NaN or infinite."""
    return _fixed_window_features(macd(series)).with_columns(
        {name: finite(name) for name in FEATURES}
    )


def incremental_features(series: Series) -> Series:
    """Like :func:`financial_features`, resuming from any ``last_close`` and ``MACD_STATE_COLUMNS`` in leading rows."""
    features = _fixed_window_features(incremental_macd(simple_returns(series)))
    return features.with_columns({name: finite(name) for name in FEATURES})


def point_in_time_features(series: Series, lookback: int = LOOKBACK) -> Series:
    """Return bars with at least ``lookback`` preceding bars, with ``FEATURES`` as of just before each bar.

    Expects the output of :func:`simple_returns`. The MACD is recomputed from only the last ``lookback`` bars, as a
    trader limited to that window would see it, so it differs from the full-history value. Other features lag one bar.
    """

    def build_lagged_columns(window: WindowSpec) -> dict[str, Column]:
        closes = collect_list(coalesce("close", lit(math.nan))).over(
            window.rowsBetween(-lookback, -1)
        )
        return {
            "_closes": closes,
            **{name: lag(name).over(window) for name in FEATURES if name not in _MACD},
        }

    return (
        _fixed_window_features(series)
        .over(build_lagged_columns, lookback)
        .skip(lookback)
        .with_columns({"_macd": window_macd(col("_closes"), lookback)})
        .with_columns(
            {
                name: finite(f"_macd.{name}" if name in _MACD else name)
                for name in FEATURES
            }
        )
        .drop("_closes", "_macd")
    )
