"""Ranks records across all blocks of a table, avoiding the large overhead of one Spark row per record.

Records are range partitioned using sampled boundaries. Each block deduplicates its records and sends one chunk to each
range, so even a heavily skewed key is shuffled at most once per block. Each range sorts its records and returns the
results for each chunk in input order, so positions never need to be shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparksignal.llm.suffixes.records import (
    find_first_occurrences,
    encode_integers,
    pack_matrix,
    pack_matrices,
    stable_argsort,
    unpack_matrix,
    unpack_matrices,
)
from sparksignal.runtime import materialize

Block = dict[str, np.ndarray]

# Caps the size of the sample and the broadcast range boundaries. Past this limit, each range gets larger instead.
MAX_RANGES = 100_000
# Small enough for a range to be sorted within the CPU cache.
TARGET_RANGE_RECORDS = 1 << 18
_SAMPLES_PER_RANGE = 48
_CHUNK_SCHEMA = "range bigint, block bigint, size bigint, content binary"


class SortKeys(Protocol):
    """Defines how records are extracted from a block and how they are ordered."""

    def places(self, block: Block) -> np.ndarray:
        """Return the positions in the block that have a record."""

    def records(self, block: Block, positions: np.ndarray) -> np.ndarray:
        """Return the records at the given positions."""

    def ranks(self, records: np.ndarray) -> np.ndarray:
        """Return each record's rank: the number of records smaller than it."""

    def bounds(self, sample: np.ndarray, num_ranges: int) -> np.ndarray:
        """Return ascending boundary records that split the sample into ``num_ranges`` ranges."""

    def ranges(self, records: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each record's range id: the number of bounds smaller than it."""


class BlockResults(NamedTuple):
    """Per-block results and the materialized ``table`` they are read from.

    ``rows`` has one row per ``block``, with an ``answer`` of ``width`` bytes per record.
    """

    rows: DataFrame
    width: int
    table: DataFrame


def records_per_range(max_records: int, target_size: int = TARGET_RANGE_RECORDS) -> int:
    """Return the range size to use for up to ``max_records`` records."""
    return max(target_size, max_records // MAX_RANGES)


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Block]]:
    """Yield the ``block`` id and unpacked matrices of each row, one row at a time."""
    for batch in batches:
        matrix_cols = [name for name in batch.column_names if name != "block"]
        for row, block_id in enumerate(batch["block"].to_pylist()):
            yield block_id, {
                name: unpack_matrix(batch[name][row].as_py()) for name in matrix_cols
            }


def rank_records(blocks: DataFrame, keys: SortKeys, range_records: int) -> BlockResults:
    """Assign order-preserving global ranks. Ranks are equal exactly when records are, and odd for duplicates."""

    def compute_local_ranks(records: np.ndarray) -> np.ndarray:
        ranks = keys.ranks(records)
        return 2 * ranks + _is_duplicated(ranks)

    def finalize(
        ranks: np.ndarray, range_ids: np.ndarray, first_occurrences: np.ndarray
    ) -> np.ndarray:
        return encode_integers(
            (ranks + offsets[range_ids])[first_occurrences]
            | _is_duplicated(first_occurrences),
            width,
        )

    results_df = _process_ranges(blocks, keys, range_records, compute_local_ranks)
    sizes = dict(results_df.where("range >= 0").groupBy("range").sum("size").collect())
    offsets = 2 * np.cumsum(
        [0, *(sizes.get(range_id, 0) for range_id in range(max(sizes, default=0) + 1))]
    )
    width = int(offsets[-1]).bit_length() // 8 + 1
    return BlockResults(_gather_block_results(results_df, finalize), width, results_df)


def find_ties(blocks: DataFrame, keys: SortKeys, range_records: int) -> BlockResults:
    """Flag each record with 1 if it equals a neighbour in sort order, and 0 otherwise."""

    def finalize(
        tie_flags: np.ndarray, _: np.ndarray, first_occurrences: np.ndarray
    ) -> np.ndarray:
        return (
            (tie_flags[first_occurrences] > 0) | _is_duplicated(first_occurrences)
        ).view(np.uint8)[:, None]

    results_df = _process_ranges(
        blocks, keys, range_records, lambda records: _is_duplicated(keys.ranks(records))
    )
    return BlockResults(_gather_block_results(results_df, finalize), 1, results_df)


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    return np.bincount(values)[values] > 1


def _sample_bounds(
    blocks: DataFrame, keys: SortKeys, range_records: int
) -> np.ndarray | None:
    def sample_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in read_blocks(batches):
            rng = np.random.default_rng(block_id)
            positions = keys.places(block)
            if count := rng.binomial(
                len(positions), min(1.0, _SAMPLES_PER_RANGE / range_records)
            ):
                yield pa.record_batch(
                    {
                        "sample": [
                            pack_matrix(
                                keys.records(block, rng.choice(positions, count))
                            )
                        ]
                    }
                )

    samples = [
        unpack_matrix(row.sample)
        for row in blocks.mapInArrow(sample_records, "sample binary").collect()
    ]
    num_ranges = -(-sum(map(len, samples)) // _SAMPLES_PER_RANGE)
    return keys.bounds(np.concatenate(samples), num_ranges) if num_ranges > 1 else None


def _process_ranges(
    blocks: DataFrame,
    keys: SortKeys,
    range_records: int,
    range_func: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Range partition the records, apply ``range_func`` to each range and materialize the results per chunk.

    Each block also emits a routing array, which passes through one of its ranges and is output under range -1. For each
    record it holds the destination range id or, for a duplicate, the negative offset to its first occurrence.
    """
    bounds = blocks.sparkSession.sparkContext.broadcast(
        _sample_bounds(blocks, keys, range_records)
    )

    def partition_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, block in read_blocks(batches):
            records = keys.records(block, keys.places(block))
            routing = find_first_occurrences(records) - np.arange(len(records))
            distinct_idx = np.flatnonzero(routing == 0)
            records = records.take(distinct_idx, axis=0)
            if bounds.value is not None:
                routing[distinct_idx] = keys.ranges(records, bounds.value)
            sizes = np.bincount(routing[distinct_idx])
            range_ids = np.flatnonzero(sizes)
            order = stable_argsort(routing[distinct_idx])
            payloads = [
                *_pack_numbers(routing, [len(routing)]),
                *_pack_runs(records.take(order, axis=0), sizes[range_ids]),
            ]
            routing_range = np.random.default_rng(block_id).choice(range_ids)
            yield _build_chunk_batch(
                [routing_range, *range_ids],
                [block_id] * len(payloads),
                [0, *sizes[range_ids]],
                payloads,
            )

    def process_range(chunks: pa.Table) -> pa.Table:
        chunks = chunks.sort_by("size")
        range_ids, block_ids, sizes, payloads = (
            column.to_pylist() for column in chunks.columns
        )
        num_routing = sizes.count(0)
        results = range_func(_unpack_runs(payloads[num_routing:]))
        range_ids[:num_routing], payloads[num_routing:] = [
            -1
        ] * num_routing, _pack_numbers(results, sizes[num_routing:])
        return pa.table(_build_chunk_batch(range_ids, block_ids, sizes, payloads))

    return materialize(
        blocks.mapInArrow(partition_records, _CHUNK_SCHEMA)
        .groupBy("range")
        .applyInArrow(process_range, _CHUNK_SCHEMA)
    )


def _gather_block_results(
    results_df: DataFrame,
    finalize: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Regroup range results by block, restore the record order and apply ``finalize``.

    ``finalize`` receives each record's result, range id and first-occurrence index. Results and range ids are only
    populated for first occurrences, since duplicates are not shuffled.
    """

    def gather_results(chunks: pa.Table) -> pa.Table:
        payloads = chunks.sort_by("range")["content"].to_pylist()
        routing = _unpack_numbers(payloads[:1])
        results = _unpack_numbers(payloads[1:])
        distinct_idx = np.flatnonzero(routing >= 0)
        values = np.zeros(len(routing), np.int64)
        values[distinct_idx[stable_argsort(routing[distinct_idx])]] = results
        block_result = finalize(
            values,
            np.maximum(routing, 0),
            np.arange(len(routing)) + np.minimum(routing, 0),
        )
        return pa.table(
            {"block": chunks["block"][:1], "answer": [pack_matrix(block_result)]}
        )

    return (
        results_df.drop("size")
        .groupBy("block")
        .applyInArrow(gather_results, "block bigint, answer binary")
    )


def _build_chunk_batch(
    range_ids: list[int], block_ids: list[int], sizes: list[int], payloads: list[bytes]
) -> pa.RecordBatch:
    return pa.record_batch(
        {"range": range_ids, "block": block_ids, "size": sizes, "content": payloads}
    )


def _pack_runs(records: np.ndarray, sizes: Iterable[int]) -> list[bytes]:
    """Pack consecutive runs of records in column-major order, which compresses better than row-major."""
    return pack_matrices(
        records[start:stop].T for start, stop in pairwise(accumulate(sizes, initial=0))
    )


def _unpack_runs(payloads: list[bytes]) -> np.ndarray:
    runs = [run.T for run in unpack_matrices(payloads)]
    return np.concatenate(
        runs, out=np.empty((sum(map(len, runs)), runs[0].shape[1]), np.uint8)
    )


def _pack_numbers(values: np.ndarray, sizes: Iterable[int]) -> list[bytes]:
    return _pack_runs(values.astype("<i4").view(np.uint8).reshape(-1, 4), sizes)


def _unpack_numbers(payloads: list[bytes]) -> np.ndarray:
    return np.stack(np.hstack(unpack_matrices(payloads)), axis=1).view("<i4")[:, 0]
