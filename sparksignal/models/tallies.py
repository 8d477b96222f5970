"""Distributed count aggregation for forest training. Only partial counts are shuffled, never the training rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparksignal.functions.arrays import batches_to_tables, to_list_array

# Approximate maximum number of rows a task holds in memory at once.
_MAX_ROWS_PER_TASK = 4_000_000
# Every task emits counts for every node, so a minimum task size amortizes that overhead.
_MIN_ROWS_PER_TASK = 30_000


def limit_partitions(rows: DataFrame, row_count: int) -> DataFrame:
    """Coalesce to the fewest task waves that fit the rows, so partial counts don't grow with the input partitions."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_waves = math.ceil(row_count / (num_cores * _MAX_ROWS_PER_TASK))
    return rows.coalesce(
        min(math.ceil(row_count / _MIN_ROWS_PER_TASK), num_waves * num_cores)
    )


def decide_by_counts(
    rows: DataFrame,
    count: Callable[[pa.Table], Iterator[tuple[int, np.ndarray]]],
    decide: Callable[[int, np.ndarray], np.ndarray],
) -> dict[int, np.ndarray]:
    """Sum the flattened counts that ``count`` yields for each tree, and return the result of ``decide`` on each total.

    Counts and decisions are integers, so they are independent of partitioning. Only decisions are collected.
    Shuffle files are cleaned up eagerly; Spark would otherwise retain them for every pass until the driver runs GC.
    """

    def to_record_batch(tree_id: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "tree": [tree_id],
                "numbers": to_list_array(values.astype(np.int64).reshape(1, -1)),
            }
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in batches_to_tables(batches, _MAX_ROWS_PER_TASK):
            for tree_id, counts in count(table):
                yield pa.record_batch(
                    {"tree": [tree_id], "counts": [counts.astype(np.uint32).tobytes()]}
                )

    def merge_and_decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for tree_id, counts in zip(batch["tree"].to_pylist(), batch["counts"]):
                totals[tree_id] = totals.get(tree_id, np.int64(0)) + np.frombuffer(
                    counts.as_buffer(), np.uint32
                )
        for tree_id, counts in totals.items():
            yield to_record_batch(tree_id, decide(tree_id, counts))

    num_partitions = min(
        rows.rdd.getNumPartitions(), rows.sparkSession.sparkContext.defaultParallelism
    )
    counts_df = rows.mapInArrow(
        count_partition, "tree bigint, counts binary"
    ).repartition(max(num_partitions, 1), "tree")
    decisions_df = counts_df.mapInArrow(
        merge_and_decide, "tree bigint, numbers array<bigint>"
    )
    decisions = decisions_df.toArrow()
    decisions_df.rdd.cleanShuffleDependencies(blocking=True)
    return {
        tree_id: values.values.to_numpy()
        for tree_id, values in zip(decisions["tree"].to_pylist(), decisions["numbers"])
    }
