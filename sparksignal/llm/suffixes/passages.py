"""Exact substring deduplication: removes every byte covered by a long substring that occurs more than once."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from sparksignal.llm.columns import text_or_empty, unwrap_rows, wrap_rows
from sparksignal.llm.suffixes.difference_cover import (
    BlockedText,
    find_repeated_prefixes,
)
from sparksignal.llm.suffixes.layout import build_blocks, locate_repeats
from sparksignal.llm.suffixes.ranking import records_per_range
from sparksignal.llm.suffixes.suspects import find_candidate_spans
from sparksignal.runtime import (
    materialize,
    drop_materialized,
    setting,
    get_shuffle_partition_count,
)

MIN_PASSAGE_BYTES = 16
BLOCK_BYTES = 1 << 20

# Each step is materialized, so its shuffle files can be deleted when it ends instead of accumulating during recursion.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def remove_repeated_passages(
    documents_df: DataFrame, length: int = 200, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``removed``, the duplicated UTF-8 byte spans of each text, and ``kept``, the remaining bytes.

    A byte is removed if it is covered by a substring of ``length`` bytes that also occurs at another position, in the
    same document or another, overlapping or not. All occurrences are removed, and substrings never cross document
    boundaries. Spans are maximal, with a zero-based ``start`` and an exclusive ``end``. They can split a multi-byte
    character, so ``kept`` is binary.

    Null text is treated as empty, and texts shorter than ``length`` bytes are unchanged. Very long texts are split
    across several blocks of ``block_bytes``. Each row is a separate document regardless of its id, so duplicate rows
    count as repeats of each other. Empty input returns no rows.
    """
    if length < MIN_PASSAGE_BYTES:
        raise ValueError(f"Passages must be at least {MIN_PASSAGE_BYTES} bytes long.")
    text = text_or_empty().cast("binary")
    document_key = struct(
        xxhash64("doc_id").alias("id_hash"), xxhash64(text).alias("text_hash")
    )
    wrapped_df = wrap_rows(documents_df, document=document_key, text=text)
    with setting(documents_df.sparkSession, _SHUFFLE_CLEANUP_CONF, True):
        spans_df = _find_repeated_spans(
            wrapped_df.select("document", "text"), length, block_bytes
        )
    wrapped_df = wrapped_df.join(spans_df, "document", "left").withColumn(
        "removed", coalesce("removed", array())
    )
    return unwrap_rows(
        wrapped_df.withColumn("kept", _remove_spans(col("text"), col("removed"))),
        "removed",
        "kept",
    )


def _find_repeated_spans(
    texts_df: DataFrame, length: int, block_bytes: int
) -> DataFrame:
    candidates_df = materialize(
        find_candidate_spans(texts_df.where(octet_length("text") >= length), length)
    )
    total_bytes = candidates_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = min(
        get_shuffle_partition_count(texts_df.sparkSession),
        math.ceil((total_bytes + 1) / block_bytes),
    )
    blocks_df = materialize(
        build_blocks(candidates_df, num_partitions, length, block_bytes)
    )
    drop_materialized(candidates_df)

    text = BlockedText(
        blocks_df.select("block", "symbols", "wanted"),
        records_per_range(total_bytes, block_bytes // 4),
    )
    repeated_df = find_repeated_prefixes(text, length)
    spans_df = locate_repeats(
        blocks_df.drop("symbols").join(repeated_df, "block"), length
    )
    spans_df = spans_df.groupBy("document").agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )
    spans_df = materialize(
        spans_df.select("document", _merge_spans(col("spans")).alias("removed"))
    )
    drop_materialized(blocks_df, repeated_df)
    return spans_df


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. The input must be ascending in both start and end."""

    def has_gap_before(i: Column) -> Column:
        return coalesce(get(spans, i)["start"] > get(spans, i - 1)["end"], lit(True))

    first_spans = F.filter(spans, lambda _, i: has_gap_before(i))
    last_spans = F.filter(spans, lambda _, i: has_gap_before(i + 1))
    return zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = concat(array(lit(0)), spans["end"]).cast("array<int>")
    ends = concat(spans["start"], array(octet_length(text))).cast("array<int>")
    # array_join only accepts strings, and casting between binary and string preserves the bytes.
    parts = zip_with(
        starts,
        ends,
        lambda start, end: substring(text, start + 1, end - start).cast("string"),
    )
    return array_join(parts, "").cast("binary")
