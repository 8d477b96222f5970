"""Exact deduplication: group documents by a 128-bit hash, then compare bytes within each group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    isnull,
    lit,
    md5,
    monotonically_increasing_id,
    struct,
    unhex,
)

from sparksignal.llm.columns import unwrap_rows, wrap_rows
from sparksignal.llm.salting import salted_join
from sparksignal.operators.keyed import Lookup
from sparksignal.runtime import materialize, drop_materialized

HashFunction = Callable[[Column], Column]


def md5_bytes(content: Column) -> Column:
    """Return the 128-bit MD5 digest. Collisions are safe because candidates are also compared byte for byte."""
    return unhex(md5(content))


def mark_exact_duplicates(
    documents: DataFrame,
    content: Column,
    keep_largest: bool = False,
    content_hash: HashFunction = md5_bytes,
) -> DataFrame:
    """Group documents with byte-identical ``content`` and add ``keep_id``, ``group_size`` and ``kept`` columns.

    Each group keeps its smallest ``doc_id``, or its largest if ``keep_largest`` is set. A null ID is kept only if the
    group has no non-null ID. Null content is treated as empty, and content is never truncated. Identical rows all
    count towards the group size, and exactly one row per group is kept. Empty input returns no rows.
    """
    return unwrap_rows(
        _group_duplicates(documents, content, keep_largest, content_hash),
        "keep_id",
        "group_size",
        "kept",
    )


def drop_exact_duplicates(
    documents: DataFrame, content: Column, keep_largest: bool = False
) -> DataFrame:
    """Return the rows kept by :func:`mark_exact_duplicates`, with only the input columns."""
    return unwrap_rows(
        _group_duplicates(documents, content, keep_largest, md5_bytes).where("kept")
    )


def _group_duplicates(
    documents: DataFrame,
    content: Column,
    keep_largest: bool,
    content_hash: HashFunction,
) -> DataFrame:
    """Group by hash first, so that only documents with a duplicate hash need to be shuffled for byte comparison."""
    content = coalesce(content.cast("binary"), lit(b""))
    hashes = materialize(
        documents.select("doc_id", content_hash(content).alias("hash"))
    )
    duplicate_hashes = hashes.groupBy("hash").count().where("count > 1")
    candidate_ids = (
        salted_join(hashes, duplicate_hashes, ["hash"], ["doc_id"])
        .select("doc_id")
        .distinct()
    )
    candidate_lookup = Lookup(
        candidate_ids.withColumn("suspect", lit(True)), ["doc_id"]
    )
    drop_materialized(hashes)

    rows = candidate_lookup.join(wrap_rows(documents, doc_id=col("doc_id")), "left")
    if not candidate_lookup.is_broadcast:
        # Materialize the join, or each of the two branches below would shuffle all the text again.
        rows = materialize(rows)
    unique_rows = rows.where("suspect IS NULL").select(
        "row",
        col("doc_id").alias("keep_id"),
        lit(1).cast("long").alias("group_size"),
        lit(True).alias("kept"),
    )
    candidates = wrap_rows(
        unwrap_rows(rows.where("suspect")), doc_id=col("doc_id"), content=content
    )
    candidates = candidates.withColumn("hash", content_hash(col("content")))
    return unique_rows.unionByName(_verify_candidates(candidates, keep_largest))


def _verify_candidates(candidates: DataFrame, keep_largest: bool) -> DataFrame:
    # The generated row ID distinguishes identical rows. Materializing it keeps it stable across reads.
    candidates = materialize(
        candidates.withColumn("serial", monotonically_increasing_id())
    )
    sort_key = bitwise_not("doc_id") if keep_largest else col("doc_id")
    canonical = F.min(
        struct(
            isnull("doc_id").alias("unnamed"),
            sort_key.alias("stable_id"),
            "serial",
            "doc_id",
        )
    )
    groups = candidates.groupBy("hash", "content").agg(
        canonical.alias("keeper"), count("*").alias("group_size")
    )
    return salted_join(candidates, groups, ["hash", "content"], ["serial"]).select(
        "row",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("serial") == col("keeper.serial")).alias("kept"),
    )
