"""Batch processing of time-range requests for price history in a single pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    sequence,
)

from sparksignal.functions.clock import epoch_micros
from sparksignal.operators.bars import price_series
from sparksignal.operators.indicators import returns_and_volatility
from sparksignal.operators.keyed import Lookup
from sparksignal.operators.rolling import add_lags
from sparksignal.runtime import get_shuffle_partition_count

# Target number of bars per symbol in each time bucket of the range join.
_BARS_PER_BUCKET = 1024
REQUESTS_PER_TASK = 256


def get_requested_histories(
    feed: DataFrame,
    requests: DataFrame,
    window_size: int = 20,
    requests_per_task: int = REQUESTS_PER_TASK,
) -> DataFrame:
    """Return the bars for each request, with returns and volatility that use no data from before its start.

    Windows are computed once per symbol rather than per request. Each value tracks the timestamp of the oldest close
    it depends on, and is set to NULL for requests that start later. The range join is an equi-join on symbol and time
    bucket, so a request is only compared with bars near its range, and a large symbol is spread over many join keys.
    """
    requests = requests.where("start_ts <= end_ts")
    extents = _get_requested_extents(feed, requests)
    series = price_series(
        extents.join(feed).where("ts between first_ts and last_ts"), "close"
    )
    series = series.forward_fill({"priced_at": expr("if(close is null, null, ts)")})
    series = add_lags(
        returns_and_volatility(series, window_size),
        "priced_at",
        {"returns_from": 1, "volatility_from": window_size},
    )
    return _range_join_requests(
        series.rows(), requests, extents, requests_per_task
    ).selectExpr(
        "request_id",
        "ts",
        "symbol",
        "close",
        "if(returns_from >= start_ts, returns, null) as returns",
        "if(returns_from >= start_ts, log_returns, null) as log_returns",
        "if(volatility_from >= start_ts, volatility, null) as volatility",
    )


def join_bars_to_requests(
    bars_df: DataFrame, requests: DataFrame, requests_per_task: int = REQUESTS_PER_TASK
) -> DataFrame:
    """Return each bar once per ``request_id`` whose symbol and time range it matches. Scans ``bars_df`` twice."""
    requests = requests.where("start_ts <= end_ts")
    joined_df = _range_join_requests(
        bars_df, requests, _get_requested_extents(bars_df, requests), requests_per_task
    )
    return joined_df.select("request_id", *bars_df.columns)


def _range_join_requests(
    bars_df: DataFrame, requests: DataFrame, extents: Lookup, requests_per_task: int
) -> DataFrame:
    bars_df = extents.join(bars_df).select(
        *bars_df.columns, _time_bucket(col("ts")).alias("stretch")
    )
    bucket_ids = sequence(
        _time_bucket(greatest("start_ts", "first_ts")),
        _time_bucket(least("end_ts", "last_ts")),
    )
    request_buckets_df = (
        extents.join(requests)
        .where("start_ts <= last_ts and end_ts >= first_ts")
        .select(
            "request_id",
            "symbol",
            "start_ts",
            "end_ts",
            explode(bucket_ids).alias("stretch"),
        )
    )
    return _salted_bucket_join(bars_df, request_buckets_df, requests_per_task).where(
        "ts between start_ts and end_ts"
    )


def _get_requested_extents(feed: DataFrame, requests: DataFrame) -> Lookup:
    """Return, per symbol, the available time range that its requests may need and the bucket width in microseconds."""
    span_micros = epoch_micros(F.max("ts")) - epoch_micros(F.min("ts")) + 1
    available_df = feed.groupBy("symbol").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        (span_micros / ceil(count("*") / _BARS_PER_BUCKET)).alias("width"),
    )
    requested_df = requests.groupBy("symbol").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts")
    )
    overlaps_df = (
        available_df.join(requested_df, "symbol")
        .where("start_ts <= last_ts and end_ts >= first_ts")
        .selectExpr(
            "symbol",
            "greatest(first_ts, start_ts) as first_ts",
            "least(last_ts, end_ts) as last_ts",
            "width",
        )
    )
    return Lookup(overlaps_df, ["symbol"])


def _time_bucket(ts: Column) -> Column:
    """Return the bucket index of a timestamp, relative to its symbol's ``first_ts``."""
    return floor((epoch_micros(ts) - epoch_micros("first_ts")) / col("width"))


def _salted_bucket_join(
    bars_df: DataFrame, request_buckets_df: DataFrame, requests_per_task: int
) -> DataFrame:
    """Join on symbol and time bucket. For hot keys, salt the requests and replicate the bars to reduce skew."""
    join_keys = ["symbol", "stretch"]
    salt_counts_df = request_buckets_df.groupBy(*join_keys).agg(
        ceil(count("*") / requests_per_task).alias("copies")
    )
    hot_keys = Lookup(salt_counts_df.where("copies > 1"), join_keys)
    if hot_keys.size == 0:
        return bars_df.join(request_buckets_df, join_keys)
    bars_df = hot_keys.join(bars_df, "left").withColumn(
        "copy", explode(expr("sequence(0L, coalesce(copies, 1) - 1)"))
    )
    request_buckets_df = hot_keys.join(request_buckets_df, "left").withColumn(
        "copy", expr("pmod(xxhash64(request_id), coalesce(copies, 1))")
    )
    num_partitions = get_shuffle_partition_count(bars_df.sparkSession)
    bars_df, request_buckets_df = (
        df.drop("copies").repartition(num_partitions, *join_keys, "copy")
        for df in (bars_df, request_buckets_df)
    )
    return bars_df.join(request_buckets_df, [*join_keys, "copy"])
