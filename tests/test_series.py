"""Test that splitting a series into blocks preserves results and respects the block size limit."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, product

from sparksignal.operators.blocks import BLOCK
from sparksignal.operators.keyed import Lookup
from sparksignal.operators.rolling import add_lags, strided_windows
from sparksignal.operators.series import Series
from tests.support import (
    assert_same_rows,
    override_block_size,
    collect_ordered_values,
    make_single_series,
    records,
)


@pytest.fixture(scope="module")
def readings(spark):
    """Return a short series and two long ones: one with a NULL key, one with extreme timestamp outliers."""
    rng = np.random.default_rng(0)
    timestamps = [*range(150), -(10**17), *range(198), 10**17, *range(7)]
    values = rng.uniform(0.9, 1.1, len(timestamps))
    null_mask = (rng.random(len(timestamps)) < 0.2) | (
        np.arange(len(timestamps)) // 70 == 3
    )
    columns = {
        "key": [None] * 150 + ["b"] * 200 + ["c"] * 7,
        "ts": timestamps,
        "x": pa.array(values, mask=null_mask),
    }
    return spark.createDataFrame(
        pa.table(columns).take(rng.permutation(len(timestamps)))
    )


def _apply_cumulative_ops(series: Series) -> Series:
    x = col("x")
    cumulative = series.accumulate(
        {"sum": (F.sum, x), "high": (F.max, x)}, {"low": (F.min, x)}
    )
    return cumulative.forward_fill({"filled": x}).accumulate(
        {"rest": (product, x)}, backward=True
    )


def _apply_cross_block_lags(series: Series) -> Series:
    return add_lags(
        add_lags(series, "x", {"far": 65, "ahead": -45}), "far", {"farther": 30}
    ).numbered("row_no", "n_rows")


def _apply_filter_between_lags(series: Series) -> Series:
    return add_lags(
        add_lags(series, "x", {"before": 1}).where(col("x") > 1.03),
        "x",
        {"kept_before": 2},
    ).numbered("row_no")


def _apply_skip_between_lags(series: Series) -> Series:
    return add_lags(
        add_lags(series, "x", {"before": 1}).skip(33), "x", {"kept_before": 1}
    ).numbered("row_no", "n_rows")


def _regroup_and_accumulate(series: Series) -> Series:
    regrouped = series.with_columns({"third": pmod("ts", 3)}).regroup(["key", "third"])
    return add_lags(
        regrouped.accumulate({"sum": (F.sum, col("x"))}), "sum", {"previous": 1}
    )


@pytest.mark.parametrize(
    "chain",
    [
        _apply_cumulative_ops,
        _apply_cross_block_lags,
        _apply_filter_between_lags,
        _apply_skip_between_lags,
        _regroup_and_accumulate,
    ],
)
def test_split_series_matches_unsplit_series(spark, readings, chain):
    unsplit_series = Series.of(readings, ["key"], ["ts"])
    with override_block_size(spark, 20):
        split_series = Series.of(readings, ["key"], ["ts"])
    assert unsplit_series.split is None and split_series.whole.count() == 7
    assert_same_rows(chain(split_series).rows(), chain(unsplit_series).rows())


def test_blocks_respect_size_limit_with_skewed_timestamps(spark, readings):
    with override_block_size(spark, 20):
        blocks_df = Series.of(readings, ["key"], ["ts"]).split.rows
    assert blocks_df.groupBy("key", BLOCK).count().agg(F.max("count")).first()[0] <= 20


def test_tied_timestamps_are_split_by_next_order_column(spark):
    df = spark.range(300).selectExpr(
        "'a' as key", "if(id < 290, 0, id) as ts", "id as line"
    )
    with override_block_size(spark, 25):
        series = Series.of(df, ["key"], ["ts", "line"])
    assert series.split.rows.groupBy(BLOCK).count().agg(F.max("count")).first()[0] <= 25
    assert series.numbered("row_no").rows().where("row_no != line").isEmpty()


def test_preserves_order_of_integers_beyond_double_precision(spark):
    df = spark.range(60).selectExpr("'a' as key", f"{2**62} + id as ts", "-id as line")
    with override_block_size(spark, 10):
        assert collect_ordered_values(
            Series.of(df, ["key"], ["ts", "line"]).numbered("row_no"), "row_no"
        ) == list(range(60))


@pytest.mark.parametrize("limit", [10, 10_000])
def test_deduplication_keeps_highest_version(spark, limit):
    df = spark.range(900).selectExpr(
        "'a' as key", "if(id < 897, 0, id) as ts", "id div 2 as x", "x as version"
    )
    with override_block_size(spark, limit):
        assert collect_ordered_values(
            Series.of(df, ["key"], ["ts"], version="version"), "x"
        ) == [448, 448, 449, 449]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_shuffle_join_matches_broadcast_join(spark, how):
    df = spark.range(600).selectExpr(
        "id", "case when id < 200 then null when id < 300 then 4 else id end as key"
    )
    lookup_df = spark.range(0, 500, 2).selectExpr(
        "nullif(id, 0) as key", "id * 10 as found"
    )
    shuffle_join_df, broadcast_join_df = (
        Lookup(lookup_df, ["key"], limit).join(df, how) for limit in (30, 1000)
    )
    assert_same_rows(shuffle_join_df, broadcast_join_df)


def test_empty_input_produces_empty_series(readings):
    assert (
        _apply_cumulative_ops(Series.of(readings.where("false"), ["key"], ["ts"]))
        .rows()
        .isEmpty()
    )


def test_series_requires_key(readings):
    with pytest.raises(ValueError, match="constant key"):
        Series.of(readings, [], ["ts"])


def test_series_cannot_be_regrouped_across_keys(readings):
    with pytest.raises(ValueError, match="refine"):
        Series.bounded(readings, ["key"], ["ts"]).regroup(["x"])


@pytest.mark.parametrize(
    "size, stride, starts", [(4, 2, [0, 2, 8]), (3, 3, [0, 3, 9]), (2, 5, [0, 10])]
)
def test_strided_windows_are_complete_and_contain_no_nulls(spark, size, stride, starts):
    series = make_single_series(spark, x=[None if i == 6 else i for i in range(13)])
    windows = records(strided_windows(series, {"xs": "x"}, size, stride), "start_ts")
    assert [row["xs"] for row in windows] == [
        list(range(start, start + size)) for start in starts
    ]
