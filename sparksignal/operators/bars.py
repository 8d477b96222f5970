"""Cleaning, data quality checks and transformations for the price feed.

The feed may contain several versions of a bar. For each symbol and timestamp, the highest ``bar_id`` is the latest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    array_contains,
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    product,
    struct,
    when,
    zeroifnull,
)

from sparksignal.functions.clock import period_start
from sparksignal.functions.numeric import finite, positive_or_null
from sparksignal.operators.keyed import get_latest_records
from sparksignal.operators.series import Series
from sparksignal.runtime import checkpoint

BAR_KEY = ("symbol", "ts")
PRICES = ("open", "high", "low", "close")
BAR_VALUES = (*PRICES, "volume")


def usable(name: str) -> Column:
    """Return the named bar column with non-finite values, and non-positive closes, replaced by NULL."""
    return (positive_or_null(name) if name == "close" else finite(name)).alias(name)


def deduplicate_bars(feed: DataFrame) -> DataFrame:
    """Return the latest record for each symbol and non-null timestamp, without cleaning its values."""
    return get_latest_records(feed.where(col("ts").isNotNull()), BAR_KEY, "bar_id")


def price_series(feed: DataFrame, *value_cols: str) -> Series:
    """Build a time series of deduplicated bars per symbol, with invalid values in ``value_cols`` set to NULL."""
    timestamped_df = feed.where(col("ts").isNotNull()).select(
        *BAR_KEY, "bar_id", *map(usable, value_cols)
    )
    return Series.of(timestamped_df, ["symbol"], ["ts"], version="bar_id")


def _get_priced_bars(feed: DataFrame, *value_cols: str) -> DataFrame:
    """Return the deduplicated bars that have a valid close, unsorted."""
    return (
        deduplicate_bars(feed)
        .select(*BAR_KEY, *map(usable, value_cols))
        .where(col("close").isNotNull())
    )


def aggregate_daily_bars(feed: DataFrame) -> DataFrame:
    """Aggregate bars with a valid close into one OHLCV bar per symbol and calendar day, ignoring missing values."""
    return (
        _get_priced_bars(feed, *BAR_VALUES)
        .groupBy("symbol", period_start("ts", "day").alias("day"))
        .agg(
            count("*").alias("n_bars"),
            min_by("open", when(col("open").isNotNull(), col("ts"))).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "ts").alias("close"),
            F.sum("volume").alias("volume"),
        )
    )


def _build_quality_checks() -> dict[str, Column]:
    """Map each data quality check name to the condition that flags a violation."""
    return {
        "no_ts": col("ts").isNull(),
        "superseded": col("bar_id") < col("_newest"),
        "incomplete": greatest(*[finite(name).isNull() for name in BAR_VALUES]),
        "nonpositive": least(*map(finite, PRICES)) <= 0,
        "high_below_low": finite("high") < finite("low"),
        "negative_volume": finite("volume") < 0,
    }


def inspect_bars(feed: DataFrame) -> DataFrame:
    """Return each distinct feed record with its number of ``copies`` and any failed quality checks in ``reasons``."""
    corrected_df = (
        feed.where("ts is not null")
        .groupBy(*BAR_KEY)
        .agg(F.max("bar_id").alias("_newest"), F.min("bar_id").alias("_oldest"))
        .where("_newest > _oldest")
        .withColumn("_spread", lit(0).cast("long"))
    )
    checks = {"repeated": col("copies") > 1, **_build_quality_checks()}
    reasons = array_compact(
        array(*[when(condition, name) for name, condition in checks.items()])
    )
    distinct_df = feed.groupBy("symbol", "bar_id").agg(
        *[
            any_value(name).alias(name)
            for name in feed.columns
            if name not in ("symbol", "bar_id")
        ],
        count("*").alias("copies"),
    )
    # Null timestamps never match. Salt them with bar_id to avoid skewing a symbol's null rows onto one task.
    distinct_df = distinct_df.withColumn("_spread", F.expr("nvl2(ts, 0, bar_id)"))
    joined_df = distinct_df.join(corrected_df, [*BAR_KEY, "_spread"], "left")
    return joined_df.select(*feed.columns, "copies", reasons.alias("reasons"))


def count_quality_violations(feed: DataFrame, violations_df: DataFrame) -> DataFrame:
    """Count each symbol's feed rows and its violations per check, given ``violations_df`` from :func:`inspect_bars`."""
    count_exprs = {"n_repeats": col("copies") - 1}
    count_exprs |= {
        f"n_{name}": array_contains("reasons", name).cast("long")
        for name in _build_quality_checks()
    }
    counts_df = violations_df.select(
        "symbol", *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    combined_df = feed.select("symbol", lit(1).alias("n_rows")).unionByName(
        counts_df, allowMissingColumns=True
    )
    return combined_df.groupBy("symbol").agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in ("n_rows", *count_exprs)]
    )


def backfill(stored: DataFrame, vendor: DataFrame) -> DataFrame:
    """Upsert vendor bars: insert missing bars and replace stored bars that have no valid close.

    ``origin`` is set to ``inserted`` or ``repaired``. Other rows keep their ``origin``, so the merge is idempotent.
    """
    updates_df = vendor.select(*BAR_KEY, struct(*BAR_VALUES).alias("_vendor"))
    use_vendor = col("_vendor").isNotNull() & positive_or_null("close").isNull()
    origin = (
        when(col("origin").isNull(), "inserted")
        .when(use_vendor, "repaired")
        .otherwise(col("origin"))
    )
    merged_cols = [
        when(use_vendor, col("_vendor")[name]).otherwise(col(name)).alias(name)
        for name in BAR_VALUES
    ]
    return stored.join(updates_df, list(BAR_KEY), "full").select(
        *BAR_KEY, *merged_cols, origin.alias("origin")
    )


def interleave_corporate_actions(
    feed: DataFrame, actions: DataFrame, *value_cols: str
) -> Series:
    """Interleave each symbol's bars with its splits and dividends, which sort before the first bar of their ex-date.

    ``is_bar`` distinguishes bars from actions, and ``last_close`` is the forward-filled close. ``own_factor`` is an
    action's adjustment factor for earlier prices. It is NULL if the amount is invalid or, for a dividend, if the
    previous close is missing or does not exceed the amount.
    """
    bar_cols = [
        lit(True).alias("is_bar"),
        col("bar_id").alias("_version"),
        *map(usable, ("close", *value_cols)),
    ]
    bars_df = feed.select(*BAR_KEY, *bar_cols)
    action_events_df = actions.where(col("kind").isin("split", "dividend")).select(
        "symbol",
        col("ex_date").cast("timestamp_ntz").alias("ts"),
        lit(False).alias("is_bar"),
        "kind",
        col("action_id").alias("_version"),
        positive_or_null("amount").alias("amount"),
    )
    events_df = bars_df.unionByName(action_events_df, allowMissingColumns=True).where(
        col("ts").isNotNull()
    )
    action_factor = F.expr(
        """case when kind = 'split' and amount > 0 then 1 / amount
                when kind = 'dividend' and amount < last_close then 1 - amount / last_close end"""
    )
    history = Series.of(
        events_df, ["symbol"], ["ts", "is_bar", "kind"], version="_version"
    )
    return history.forward_fill({"last_close": col("close")}).with_columns(
        {"own_factor": action_factor}
    )


def adjust_closes(feed: DataFrame, actions: DataFrame, *value_cols: str) -> DataFrame:
    """Back-adjust each close by the cumulative ``factor`` of later splits and dividends, so they don't distort returns.

    The factor is a reverse cumulative product over :func:`interleave_corporate_actions`, which avoids a range join.
    The additional ``value_cols`` are passed through unadjusted.
    """
    factor_agg = {"factor": (product, F.expr("coalesce(own_factor, 1)"))}
    history = interleave_corporate_actions(feed, actions, *value_cols).accumulate(
        factor_agg, backward=True
    )
    adjusted_close = (col("close") * col("factor")).alias("adjusted_close")
    return (
        history.rows()
        .where("is_bar")
        .select(*BAR_KEY, "close", "factor", adjusted_close, *value_cols)
    )


def survivorship_gap(feed: DataFrame) -> DataFrame:
    """Measure survivorship bias: the mean monthly return of all symbols vs. those trading in the feed's last month."""
    monthly_returns_df = (
        _get_priced_bars(feed, "close")
        .groupBy("symbol", period_start("ts", "month").alias("month"))
        .agg((max_by("close", "ts") / min_by("close", "ts") - 1).alias("change"))
        .withColumn("last_month", F.max("month").over(Window.partitionBy("symbol")))
    )
    cohorts_df = checkpoint(
        monthly_returns_df.groupBy("month", "last_month").agg(
            count("*").alias("n"), F.sum("change").alias("change")
        )
    )
    return (
        cohorts_df.withColumn(
            "survives", col("last_month") == cohorts_df.agg(F.max("month")).scalar()
        )
        .groupBy("month")
        .agg(
            F.expr("sum(n) as n_symbols"),
            F.expr("sum(if(survives, n, 0)) as n_survivors"),
            F.expr("sum(change) / sum(n) as mean_return"),
            F.expr(
                "sum(change) filter (where survives) / sum(n) filter (where survives) as survivor_return"
            ),
        )
        .withColumn("gap", col("survivor_return") - col("mean_return"))
    )
