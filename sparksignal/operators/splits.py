"""Train/test splits. Each split adds a ``role`` column, and multi-fold splits also add a ``fold`` column."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    inline,
    lit,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from sparksignal.functions.clock import timestamp_literal
from sparksignal.functions.numeric import scale_of
from sparksignal.operators.rolling import add_lags
from sparksignal.operators.series import Series

TRAIN, TEST, GAP = "train", "test", "gap"
# Random seed shared by splits, random forests and weight initialization.
SEED = 42
# The random split narrows its search for the test cutoff until at most this many rows remain to be sorted.
_MAX_SORTED_HASHES = 10_000


def has_role(role: str) -> Column:
    """Return a predicate that matches rows with the given role."""
    return col("role") == role


def _assign_role(is_train: Column) -> Column:
    return when(is_train, TRAIN).otherwise(TEST)


def head_and_tail(series: Series, head: int = 5, tail: int = 36) -> DataFrame:
    """Return the first and last rows of each series, with ``row_no`` and the flags ``in_head`` and ``in_tail``."""
    flags = {
        "in_head": col("row_no") < head,
        "in_tail": col("row_no") >= col("n_rows") - tail,
    }
    return (
        series.numbered("row_no", "n_rows")
        .rows()
        .withColumns(flags)
        .where("in_head or in_tail")
        .drop("n_rows")
    )


def chronological_split(series: Series, train_fraction: float = 0.8) -> DataFrame:
    """Assign the first ``floor(train_fraction * n_rows)`` rows of each series to train and the rest to test."""
    is_train = col("row_no") < floor(col("n_rows") * train_fraction)
    return (
        series.numbered("row_no", "n_rows")
        .rows()
        .withColumn("role", _assign_role(is_train))
    )


def walk_forward_blocks(series: Series, folds: int = 5) -> DataFrame:
    """Mark ``folds`` equal-sized test blocks at the end of each series for walk-forward validation.

    ``tested_in`` is the row's test fold: 0 for rows before the first block, and NULL if the series is too short.
    A fold trains on all rows with a lower ``tested_in``, so every row appears only once.
    """
    blocks_from_end = f"(n_rows - 1 - row_no) div nullif(n_rows div {folds + 1}, 0)"
    test_fold = expr(
        f"if(n_rows > {folds}, int(greatest({folds} - {blocks_from_end}, 0)), null)"
    )
    return series.numbered("row_no", "n_rows").rows().withColumn("tested_in", test_fold)


def expanding_folds(series: Series, folds: int = 5, gap: int = 0) -> DataFrame:
    """Return each row once per walk-forward fold it belongs to, with the fold's training row count ``n_train``.

    The ``gap`` rows before each test block are excluded to prevent leakage from labels that look that far ahead.
    """
    return deal_to_folds(walk_forward_blocks(series, folds), folds, gap)


def deal_to_folds(blocks: DataFrame, folds: int, gap: int = 0) -> DataFrame:
    """Explode the output of :func:`walk_forward_blocks` into the per-fold rows of :func:`expanding_folds`."""
    is_test = col("fold") == col("tested_in")
    test_start = f"n_rows - ({folds + 1} - fold) * (n_rows div {folds + 1})"
    return (
        blocks.where("tested_in is not null")
        .withColumn("fold", explode(expr(f"sequence(greatest(tested_in, 1), {folds})")))
        .withColumn("n_train", expr(f"greatest({test_start} - {gap}, 0)"))
        .where(is_test | (col("row_no") < col("n_train")))
        .withColumn("role", _assign_role(~is_test))
        .drop("tested_in")
    )


def calendar_folds(
    series: Series, boundaries: Sequence[date | str], gap: int = 0
) -> DataFrame:
    """Build walk-forward folds whose test periods lie between consecutive ``boundaries``, shared by all series.

    Earlier rows form the training set, except for the last ``gap`` of each series, which get the role ``gap``
    because their label horizon overlaps the test period.
    """
    ts_col = series.order[0]
    return assign_calendar_folds(
        add_lags(series, ts_col, {"_reach": -gap}).rows(), boundaries, ts_col, "_reach"
    ).drop("_reach")


def is_training_row(test_start: Column, ts_col: str, label_end_col: str) -> Column:
    """Return a predicate for training rows, whose timestamp and label end time both precede ``test_start``."""
    return (col(ts_col) < test_start) & (col(label_end_col) < test_start)


def assign_calendar_folds(
    df: DataFrame, boundaries: Sequence[date | str], ts_col: str, label_end_col: str
) -> DataFrame:
    """Assign :func:`calendar_folds` to rows that already have the end of their label horizon in ``label_end_col``."""
    periods = [
        struct(
            lit(fold).alias("fold"),
            timestamp_literal(start).alias("_start"),
            timestamp_literal(end).alias("_end"),
        )
        for fold, (start, end) in enumerate(pairwise(boundaries), start=1)
    ]
    start = col("_start")
    role = (
        when(col(ts_col) >= start, TEST)
        .when(is_training_row(start, ts_col, label_end_col), TRAIN)
        .otherwise(GAP)
    )
    return (
        df.select("*", inline(array(*periods)))
        .where(col(ts_col) < col("_end"))
        .withColumn("role", role)
        .drop("_start", "_end")
    )


def blocked_folds(
    series: Series, folds: int = 5, train_fraction: float = 0.8
) -> DataFrame:
    """Divide each series into ``folds`` disjoint, contiguous blocks and split each block chronologically.

    If the rows don't divide evenly, the first blocks get one extra row each.
    """
    base_size = f"(n_rows div {folds})"
    remainder = f"(n_rows % {folds})"
    fold_index = expr(
        f"greatest(row_no div ({base_size} + 1), (row_no - {remainder}) div nullif({base_size}, 0))"
    )
    offset = expr(f"row_no - _run * {base_size} - least(_run, {remainder})")
    fold_size = expr(f"{base_size} + int(_run < {remainder})")
    columns = {
        "fold": expr("int(_run + 1)"),
        "role": _assign_role(offset < floor(fold_size * train_fraction)),
    }
    return (
        series.numbered("row_no", "n_rows")
        .rows()
        .withColumn("_run", fold_index)
        .withColumns(columns)
        .drop("_run")
    )


def random_split(
    df: DataFrame, key_col: str, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Assign exactly ``ceil(test_fraction * N)`` rows to the test set, using a seeded hash of their unique key.

    The full input is never sorted or shuffled. A radix selection counts hashes by prefix, one byte at a time, to
    find the last test row. Roles are then assigned by comparing each row with that cutoff.
    """
    sort_key = struct(
        xxhash64(lit(seed), key_col).alias("hash"), col(key_col).alias("key")
    )
    candidates_df = df.select(sort_key.alias("draw"))
    cutoff_rank = None
    for shift in range(56, -8, -8):
        prefix = shiftright("draw.hash", shift)
        prefix_counts = sorted(candidates_df.groupBy(prefix).count().collect())
        if cutoff_rank is None:
            cutoff_rank = math.ceil(
                Fraction(str(test_fraction)) * sum(count for _, count in prefix_counts)
            )
        if cutoff_rank == 0:
            return df.withColumn("role", lit(TRAIN))
        while cutoff_rank > prefix_counts[0][1]:
            cutoff_rank -= prefix_counts.pop(0)[1]
        candidates_df = candidates_df.where(prefix == prefix_counts[0][0])
        if prefix_counts[0][1] <= _MAX_SORTED_HASHES:
            break
    last_test_row = (
        candidates_df.orderBy("draw").limit(cutoff_rank).agg(F.max("draw")).first()[0]
    )
    cutoff = struct(lit(last_test_row.hash), lit(last_test_row.key)).cast(
        candidates_df.schema["draw"].dataType
    )
    return df.withColumn("role", _assign_role(sort_key > cutoff))


def standard_scale(
    df: DataFrame, group_cols: Sequence[str], feature_cols: Sequence[str]
) -> DataFrame:
    """Standardize features using the mean and population standard deviation of each group's training rows.

    Adds the arrays ``center``, ``scale`` and ``scaled``. Each group must fit in one task, as a fold of a monthly
    series does.
    """
    window = Window.partitionBy(*group_cols)
    train_values = [f"if(role = '{TRAIN}', `{name}`, null)" for name in feature_cols]
    statistics = {
        "center": array(
            *[expr(f"avg({value})").over(window) for value in train_values]
        ),
        "scale": transform(
            array(
                *[expr(f"stddev_pop({value})").over(window) for value in train_values]
            ),
            scale_of,
        ),
    }
    scaled = ", ".join(
        f"(`{name}` - center[{index}]) / scale[{index}]"
        for index, name in enumerate(feature_cols)
    )
    return df.withColumns(statistics).withColumn("scaled", expr(f"array({scaled})"))
