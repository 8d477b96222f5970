"""Prefilters a corpus to the candidate spans that could contain a repeated substring, with no false negatives.

An anchor is a short substring whose middle eight bytes hash lower than any other eight-byte window in it. Anchors are
content-defined, so the same substring is an anchor wherever it occurs. A longer substring containing an anchor that is
unique in the corpus can't be repeated, so its suffix needs no sorting. Hash collisions only add candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    flatten,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    struct,
    substring,
    transform,
    zip_with,
)

from sparksignal.llm.buffers import to_single_row_list, to_byte_buffer, split_batches
from sparksignal.llm.suffixes.difference_cover import PrefixKeys
from sparksignal.llm.suffixes.ranking import find_ties, records_per_range
from sparksignal.llm.suffixes.records import hash_words, pack_matrix, unpack_matrix
from sparksignal.runtime import materialize, drop_materialized

# Spans with more start positions are split into overlapping spans, so a very large document is spread across blocks.
MAX_STARTS = 1 << 16
_BATCH_BYTES = 1 << 16
_BYTES_PER_BLOCK = 1 << 23


def find_candidate_spans(texts_df: DataFrame, length: int) -> DataFrame:
    """Return ``document, start, text`` spans that contain each possibly repeated ``length``-byte window exactly once.

    ``texts_df`` has a ``document`` key and a binary ``text``. Each span also gets its minimum anchor hash, ``anchor``,
    and that anchor's position, ``anchor_at``, which similar spans tend to share.
    """
    radius = anchor_radius(length)
    anchored_df = texts_df.join(
        _find_unique_anchors(texts_df, radius), "document", "left"
    )
    anchored_df = anchored_df.withColumn("once", coalesce("once", array()))

    first_starts = concat(array(lit(0)), transform("once", lambda pos: pos + 1))
    last_starts = transform(
        "once", lambda pos: pos + _anchor_bytes(radius) - 1 - length
    )
    last_starts = concat(last_starts, array(octet_length("text") - length))
    gaps = zip_with(
        first_starts,
        last_starts,
        lambda first, last: struct(first.alias("first"), last.alias("last")),
    )

    def split_gap(gap):
        def build_span(start):
            size = least(gap["last"] - start, lit(MAX_STARTS - 1)) + length
            return struct(
                start.alias("start"), substring("text", start + 1, size).alias("text")
            )

        return transform(
            sequence(gap["first"], gap["last"], lit(MAX_STARTS)), build_span
        )

    spans = flatten(
        transform(F.filter(gaps, lambda gap: gap["first"] <= gap["last"]), split_gap)
    )
    return _add_min_hash_anchor(anchored_df.select("document", inline(spans)), radius)


def anchor_radius(length: int) -> int:
    """Return a radius at which a substring of ``length`` bytes almost always contains a complete anchor."""
    return length // 8


def find_anchors(
    texts: pa.Array, radius: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, offset in the row and hash of every anchor with ``radius`` bytes on each side of its middle."""
    data, offsets = to_byte_buffer(texts)
    size = _anchor_bytes(radius)
    words = np.ndarray(
        len(data) + size,
        "<u8",
        np.append(data, np.zeros(size + 8, np.uint8)),
        strides=(1,),
    )
    chunks = {
        pos: words[pos : pos + _BATCH_BYTES + 2 * radius]
        for pos in range(0, len(data) + 1, _BATCH_BYTES)
    }
    starts = np.concatenate(
        [pos + _find_local_minima(chunk, radius) for pos, chunk in chunks.items()]
    )
    starts = starts[starts < len(data)]
    rows = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + size <= offsets[rows + 1]
    rows, starts = rows[in_bounds], starts[in_bounds]
    hashes = hash_words(
        [words[starts + pos] for pos in (*range(0, size - 8, 8), size - 8)]
    )
    return rows, (starts - offsets[rows]).astype(np.int32), hashes.view(np.int64)


def _anchor_bytes(radius: int) -> int:
    return 2 * radius + 8


def _find_local_minima(words: np.ndarray, radius: int) -> np.ndarray:
    """Return the start of each window of ``2 * radius + 1`` words whose middle word has the strictly lowest hash."""
    hashes = (hash_words([words]) >> np.uint64(32)).astype(np.uint32)
    rolling_min, window_size = hashes, 1
    while window_size < radius:
        step = min(window_size, radius - window_size)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        window_size = window_size + step
    return np.flatnonzero(
        hashes[radius:-radius]
        < np.minimum(rolling_min[: -radius - 1], rolling_min[radius + 1 :])
    )


def _find_unique_anchors(texts_df: DataFrame, radius: int) -> DataFrame:
    """Return, per document, the sorted positions (``once``) of the anchors that are unique in the corpus.

    Documents without a unique anchor are omitted.
    """

    def pack_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BYTES_PER_BLOCK):
            rows, positions, hashes = find_anchors(batch["text"], radius)
            if len(rows):
                block = {
                    "symbols": hashes[:, None],
                    "wanted": rows[:, None] >= 0,
                    "places": np.stack([rows, positions]),
                }
                packed = {
                    name: [pack_matrix(values.view(np.uint8))]
                    for name, values in block.items()
                }
                yield pa.record_batch(
                    packed | {"documents": to_single_row_list(batch["document"])}
                )

    def filter_unique(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, tie_flags, documents in zip(
                batch["places"], batch["answer"], batch["documents"]
            ):
                rows, positions = unpack_matrix(packed.as_py()).view(np.int64)[
                    :, unpack_matrix(tie_flags.as_py())[:, 0] == 0
                ]
                row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
                unique_anchors = pa.ListArray.from_arrays(
                    np.append(row_starts, len(rows)), positions.astype(np.int32)
                )
                yield pa.record_batch(
                    {
                        "document": documents.values.take(rows[row_starts]),
                        "once": unique_anchors,
                    }
                )

    key_type = texts_df.schema["document"].dataType.simpleString()
    blocks_df = texts_df.mapInArrow(
        pack_anchors,
        f"symbols binary, wanted binary, places binary, documents array<{key_type}>",
    )
    blocks_df = materialize(
        blocks_df.withColumn("block", monotonically_increasing_id())
    )
    range_records = records_per_range(blocks_df.count() * _BYTES_PER_BLOCK // radius)
    ties = find_ties(
        blocks_df.select("block", "symbols", "wanted"), PrefixKeys(1), range_records
    )
    flagged_df = blocks_df.select("block", "places", "documents").join(
        ties.rows, "block"
    )
    unique_anchors_df = materialize(
        flagged_df.mapInArrow(filter_unique, f"document {key_type}, once array<int>")
    )
    drop_materialized(blocks_df, ties.table)
    return unique_anchors_df


def _add_min_hash_anchor(spans_df: DataFrame, radius: int) -> DataFrame:
    def add_anchor_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BYTES_PER_BLOCK):
            rows, positions, hashes = find_anchors(batch["text"], radius)
            min_idx = np.lexsort((hashes, rows))[
                np.flatnonzero(np.diff(rows, prepend=-1))
            ]
            anchor_hash = np.zeros(len(batch), np.int64)
            anchor_pos = np.zeros(len(batch), np.int32)
            anchor_hash[rows[min_idx]], anchor_pos[rows[min_idx]] = (
                hashes[min_idx],
                positions[min_idx],
            )
            yield batch.append_column("anchor", pa.array(anchor_hash)).append_column(
                "anchor_at", pa.array(anchor_pos)
            )

    return spans_df.mapInArrow(
        add_anchor_columns, f"{spans_df.schema.toDDL()}, anchor bigint, anchor_at int"
    )
