"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    get,
    greatest,
    isnull,
    lit,
    size,
    struct,
    transform,
    xxhash64,
)

from sparksignal.llm.buffers import limit_arrow_batches, chunk_by_size
from sparksignal.llm.columns import (
    let,
    lower_ascii,
    text_or_empty,
    unwrap_rows,
    split_words,
    wrap_rows,
)
from sparksignal.llm.components import connected_components
from sparksignal.llm.pigeonring import find_hamming_edges
from sparksignal.llm.salting import salted_join
from sparksignal.llm.scratch import compact_partitions
from sparksignal.operators.keyed import Lookup
from sparksignal.runtime import materialize, drop_materialized

_HASH_BATCH_SIZE = 1 << 17


def compute_fingerprints(documents_df: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Return each row's ``doc_id``, a ``text_hash`` that distinguishes rows with the same id, and its ``fingerprint``.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. ASCII letters
    are lowercased, and every occurrence of a shingle is counted. A text with fewer than ``shingle_size`` words is a
    single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_size < 1:
        raise ValueError("A shingle needs at least one word.")

    def hash_shingles(tokens: Column) -> Column:
        start_tokens = F.slice(
            tokens, 1, greatest(size(tokens) - shingle_size + 1, lit(1))
        )
        return transform(
            start_tokens,
            lambda _, i: xxhash64(
                concat_ws(" ", *_get_shingle_tokens(tokens, i, shingle_size))
            ),
        )

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns("hashes").append_column(
                "fingerprint", _majority_bits(batch["hashes"])
            )

    limit_arrow_batches(documents_df.sparkSession)
    shingle_hashes = let(
        split_words(lower_ascii(text_or_empty())), hash_shingles
    ).alias("hashes")
    hashed_df = documents_df.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), shingle_hashes
    )
    return hashed_df.mapInArrow(
        add_fingerprints, "doc_id bigint, text_hash bigint, fingerprint bigint"
    )


def group_near_duplicates(
    documents_df: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` for each input row.

    Fingerprints within ``max_distance`` bits are connected, and ``component_id`` is the smallest id in the document's
    connected component, including its own. Null and empty texts have fingerprint 0 and are matched like any other;
    long texts are not truncated. Duplicate rows share a group. ``component_id`` is null only if every id in the group
    is null. Other columns are ignored, and empty input returns no rows.
    """
    groups_df = _groups(
        materialize(compute_fingerprints(documents_df, shingle_size)), max_distance
    )
    return groups_df.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id"), "group_size"
    )


def drop_near_duplicates(
    documents_df: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per :func:`group_near_duplicates` group: the smallest id, with its original columns."""
    key_cols = ["doc_id", "text_hash"]
    is_canonical = col("first.doc_id").eqNullSafe(col("doc_id")) & (
        col("first.text_hash") == col("text_hash")
    )
    fingerprints_df = materialize(compute_fingerprints(documents_df, shingle_size))
    num_rows = fingerprints_df.count()
    duplicates_df = _groups(fingerprints_df, max_distance).where("group_size > 1")
    keep_flags_df = (
        duplicates_df.groupBy(*key_cols, is_canonical.alias("stays"))
        .count()
        .where("NOT stays OR count > 1")
    )
    keep_flags_df = materialize(
        compact_partitions(keep_flags_df.select(*key_cols, "stays"), num_rows)
    )

    wrapped_df = wrap_rows(
        documents_df, doc_id=col("doc_id"), text_hash=xxhash64("text")
    )
    deduped_df = Lookup(keep_flags_df, key_cols).join(wrapped_df, "left_anti")
    repeated_canonical_keys = Lookup(keep_flags_df.where("stays"), key_cols)
    if repeated_canonical_keys.size:
        deduped_df = deduped_df.union(
            repeated_canonical_keys.join(wrapped_df, "left_semi").dropDuplicates(
                key_cols
            )
        )
    return unwrap_rows(deduped_df)


def _groups(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Assign rows to near-duplicate groups. Fingerprints are deduplicated first, so exact copies add no search cost."""
    num_rows = fingerprints_df.count()
    distinct_df = materialize(
        compact_partitions(fingerprints_df.select("fingerprint").distinct(), num_rows)
    )
    labels_df = connected_components(
        find_hamming_edges(distinct_df, max_distance), num_rows
    ).toDF("fingerprint", "label")
    labelled_df = salted_join(
        fingerprints_df, labels_df, ["fingerprint"], ["doc_id"], "left"
    )
    labelled_df = materialize(
        compact_partitions(
            labelled_df.withColumn("label", coalesce("label", "fingerprint")), num_rows
        )
    )
    drop_materialized(fingerprints_df, distinct_df)

    canonical_row = F.min(
        struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    ).alias("first")
    groups_df = labelled_df.groupBy("label").agg(
        canonical_row, count("*").alias("group_size")
    )
    return salted_join(labelled_df, groups_df, ["label"], ["doc_id"])


def _get_shingle_tokens(
    tokens: Column, start: Column, shingle_size: int
) -> list[Column]:
    return [get(tokens, start + offset) for offset in range(shingle_size)]


def _majority_bits(hashes: pa.Array) -> pa.Array:
    """Return the bitwise majority of each hash list. Counting byte values instead of bits takes 8 passes, not 64."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.float64)
    sizes = hashes.value_lengths().to_numpy()
    result = np.zeros((len(sizes), 8), np.uint8)
    for chunk in chunk_by_size(sizes + 256, _HASH_BATCH_SIZE):
        hash_bytes = hashes[chunk].flatten().to_numpy().view(np.uint8).reshape(-1, 8)
        bin_offsets = np.repeat(256 * np.arange(len(sizes[chunk])), sizes[chunk])
        for byte_index in range(8):
            counts = np.bincount(
                bin_offsets + hash_bytes[:, byte_index],
                minlength=256 * len(sizes[chunk]),
            ).reshape(-1, 256)
            result[chunk, byte_index] = np.packbits(
                2 * (counts @ byte_to_bits) > sizes[chunk, None], axis=1
            )[:, 0]
    return pa.array(result.view(np.int64)[:, 0])
