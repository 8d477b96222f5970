"""Column expressions for ``timestamp_ntz`` values, all independent of the session time zone."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    cos,
    expr,
    hour,
    lit,
    month,
    sin,
    trunc,
    weekday,
)

from sparksignal.functions.numeric import to_column

PERIODS = ("day", "week", "month", "quarter", "year")


def timestamp_literal(value: str | date) -> Column:
    """Create a timestamp literal in exchange local time. Dates are interpreted as midnight."""
    return lit(str(value)).cast("timestamp_ntz")


def epoch_micros(ts: Column | str) -> Column:
    """Return microseconds since 1970-01-01 00:00, without time zone conversion."""
    return call_function(
        "div",
        to_column(ts) - timestamp_literal("1970-01-01"),
        expr("interval '0.000001' second"),
    )


def period_start(ts: Column | str, period: str) -> Column:
    """Truncate a timestamp to the first day of its calendar period."""
    if period not in PERIODS:
        raise ValueError(f"A period is one of {', '.join(PERIODS)}, not {period!r}.")
    date_col = to_column(ts).cast("date")
    return date_col if period == "day" else trunc(date_col, period)


def in_date_range(
    ts: Column | str, start: str | date | None, end: str | date | None
) -> Column:
    """Check whether ``ts`` is between ``start`` and ``end``, inclusive. ``None`` leaves that side unbounded."""
    in_range = to_column(ts).isNotNull()
    if start is not None:
        in_range &= to_column(ts) >= timestamp_literal(start)
    if end is not None:
        in_range &= to_column(ts) <= timestamp_literal(end)
    return in_range


def in_market_hours(
    ts: Column | str, open_hour: int = 9, close_hour: int = 16
) -> Column:
    """Check whether ``ts`` falls on Monday to Friday, from ``open_hour`` (inclusive) to ``close_hour`` (exclusive)."""
    return (weekday(ts) < 5) & hour(ts).between(open_hour, close_hour - 1)


def cyclical_month(date_col: Column | str) -> dict[str, Column]:
    """Encode the month as sine and cosine features, so that December and January are adjacent."""
    angle = month(date_col) * (2 * math.pi) / 12
    return {"sin12": sin(angle), "cos12": cos(angle)}
