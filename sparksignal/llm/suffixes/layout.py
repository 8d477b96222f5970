"""Builds text blocks for suffix sorting from candidate spans, and maps the results back to document offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from sparksignal.llm.buffers import (
    to_single_row_list,
    enumerate_repeats,
    to_byte_buffer,
    split_batches,
)
from sparksignal.llm.suffixes.difference_cover import sampling_period
from sparksignal.llm.suffixes.records import pack_matrix, unpack_matrix
from sparksignal.llm.suffixes.suspects import anchor_radius, find_anchors


def build_blocks(
    spans_df: DataFrame, num_partitions: int, length: int, block_bytes: int
) -> DataFrame:
    """Concatenate candidate spans into numbered blocks of ``symbols`` with a ``wanted`` mask of suffixes to sort.

    Spans with the same min-hash anchor are placed next to each other, across as many blocks as needed, and split into
    segments at their anchors. Segments are deduplicated within a block, so near-duplicates and frequently quoted
    passages cost little more than one occurrence. ``segments`` and ``documents`` record the source of each occurrence.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", block_bytes):
            packed = {
                name: [pack_matrix(values.view(np.uint8))]
                for name, values in _build_block(batch, length).items()
            }
            yield pa.record_batch(
                packed | {"documents": to_single_row_list(batch["document"])}
            )

    sort_cols = ["anchor", "document", "start"]
    key_type = spans_df.schema["document"].dataType.simpleString()
    sorted_df = spans_df.repartitionByRange(
        num_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    blocks_df = sorted_df.mapInArrow(
        pack_blocks,
        f"symbols binary, wanted binary, segments binary, documents array<{key_type}>",
    )
    return blocks_df.withColumn("block", monotonically_increasing_id())


def locate_repeats(results_df: DataFrame, length: int) -> DataFrame:
    """Return a document span for each run of repeated prefixes, given blocks with an ``answer`` per wanted suffix."""

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segments, result, documents in zip(
                batch["segments"], batch["answer"], batch["documents"]
            ):
                rows, starts, ends = _find_repeated_spans(
                    *unpack_matrix(segments.as_py()).view(np.int64),
                    unpack_matrix(result.as_py())[:, 0],
                )
                yield pa.record_batch(
                    {
                        "document": documents.values.take(rows),
                        "start": starts,
                        "end": ends + length,
                    }
                )

    key_type = results_df.schema["documents"].dataType.elementType.simpleString()
    return results_df.drop("wanted").mapInArrow(
        extract_spans, f"document {key_type}, start bigint, end bigint"
    )


def _build_block(spans: pa.RecordBatch, length: int) -> dict[str, np.ndarray]:
    """Build one block of deduplicated segments.

    The sampling phase is aligned to each span's min-hash anchor, so identical text yields identical records.
    """
    data, offsets = to_byte_buffer(spans["text"])
    rows, positions, counts = _split_at_anchors(spans["text"], offsets, length)
    text, seen = data.tobytes(), {}
    extents = zip((offsets[rows] + positions).tolist(), (counts + length - 1).tolist())
    first_occurrences = np.array(
        [
            seen.setdefault(text[pos : pos + size], i)
            for i, (pos, size) in enumerate(extents)
        ]
    )

    first_idx, last_idx = _find_flag_runs(
        first_occurrences == np.arange(len(first_occurrences)), rows
    )
    period = sampling_period(length)
    sizes = positions[last_idx] + counts[last_idx] - positions[first_idx] + length - 1
    left_pads = (
        positions[first_idx] - spans["anchor_at"].to_numpy()[rows[first_idx]]
    ) % period
    padded_sizes = -(-(left_pads + sizes) // period) * period
    symbols, suffix_mask = np.zeros((2, padded_sizes.sum(), 1), np.uint8)
    for dst, src, size in zip(
        np.cumsum(padded_sizes) - padded_sizes + left_pads,
        offsets[rows[first_idx]] + positions[first_idx],
        sizes,
    ):
        symbols[dst : dst + size, 0] = data[src : src + size]
        suffix_mask[dst : dst + size - length + 1] = 1
    starts = spans["start"].to_numpy()[rows] + positions
    return {
        "symbols": symbols,
        "wanted": suffix_mask,
        "segments": np.stack([rows, starts, counts, first_occurrences]),
    }


def _split_at_anchors(
    texts: pa.Array, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts at their anchors and return each segment's row, start position and suffix count.

    Only suffixes of at least ``length`` bytes are counted.
    """
    stops = offsets[1:] - length + 1
    rows, positions, _ = find_anchors(texts, anchor_radius(length))
    anchors = offsets[rows] + positions
    starts = np.sort(
        np.append(offsets[:-1], anchors[(positions > 0) & (anchors < stops[rows])])
    )
    rows = np.searchsorted(offsets, starts, "right") - 1
    return (
        rows,
        starts - offsets[rows],
        np.minimum(np.append(starts[1:], offsets[-1]), stops[rows]) - starts,
    )


def _find_repeated_spans(
    rows: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    first_occurrences: np.ndarray,
    tie_flags: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row and the first and last position of each run of repeated suffixes.

    A suffix is repeated if it ties with a neighbour in sort order, or if its segment has duplicates in the block.
    """
    segments, offsets = enumerate_repeats(counts)
    is_repeated = (np.bincount(first_occurrences)[first_occurrences] > 1)[segments]
    is_repeated[(first_occurrences == np.arange(len(first_occurrences)))[segments]] |= (
        tie_flags > 0
    )
    first_idx, last_idx = _find_flag_runs(is_repeated, rows[segments])
    return (
        rows[segments[first_idx]],
        starts[segments[first_idx]] + offsets[first_idx],
        starts[segments[last_idx]] + offsets[last_idx],
    )


def _find_flag_runs(
    flags: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of true flags. Runs never cross rows."""
    continues_run = np.pad(flags[1:] & flags[:-1] & (rows[1:] == rows[:-1]), 1)
    return np.flatnonzero(flags & ~continues_run[:-1]), np.flatnonzero(
        flags & ~continues_run[1:]
    )
