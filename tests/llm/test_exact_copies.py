from __future__ import annotations

from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, when

from sparksignal.llm import queries, queries_sql
from sparksignal.llm.exact_copies import drop_exact_duplicates, mark_exact_duplicates
from sparksignal.llm.salting import salt_hot_keys, salted_join
from sparksignal.sources.tables import table_path
from tests.llm.corpus import (
    assert_extra_columns_kept,
    make_documents_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows, data_folder, records


def count_dedup_decisions(marked_df) -> Counter:
    return Counter(
        map(
            tuple, marked_df.select("doc_id", "keep_id", "group_size", "kept").collect()
        )
    )


def test_query_matches_reference_sql(spark):
    data_dir = data_folder("sf0.01")
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(data_dir, "documents")).create_view("documents")
        assert_same_rows(
            queries.exact_duplicates(spark, data_dir),
            pa.table(conn.sql(queries_sql.EXACT_DUPLICATES)),
        )


def test_hash_collisions_are_not_marked_as_duplicates(spark):
    df = make_documents_df(spark, ["ab", "cd", "AB", "É", "é", "cd"])
    marked_df = mark_exact_duplicates(
        df, queries.normalised_text(), content_hash=octet_length
    )
    expected = [
        (0, 0, 2, True),
        (1, 1, 2, True),
        (2, 0, 2, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 1, 2, False),
    ]
    assert count_dedup_decisions(marked_df) == Counter(expected)


def test_handles_nulls_duplicate_rows_and_long_texts(spark, either_join):
    long_text = "x" * 10**6
    texts = [None, "", "a", "a", "a", "b", long_text + "1", long_text + "2", "c"]
    ids = [0, 1, 2, 2, None, None, 6, 7, 2]
    marked_df = mark_exact_duplicates(
        with_clashing_columns(make_documents_df(spark, texts, doc_id=ids)),
        col("text"),
        keep_largest=True,
    )
    duplicates = [
        (0, 1, 2, False),
        (1, 1, 2, True),
        (2, 2, 3, True),
        (2, 2, 3, False),
        (None, 2, 3, False),
    ]
    assert count_dedup_decisions(marked_df) == Counter(
        duplicates + [(doc_id, doc_id, 1, True) for doc_id in (None, 6, 7, 2)]
    )
    assert_extra_columns_kept(records(marked_df), "kept")


def test_drop_duplicates_keeps_one_row_of_large_group_and_handles_empty_input(spark):
    df = make_documents_df(spark, ["same"] * 1000 + ["other"])
    assert [
        row["doc_id"]
        for row in records(drop_exact_duplicates(df, col("text")), "doc_id")
    ] == [0, 1000]
    empty_df = drop_exact_duplicates(make_documents_df(spark, []), col("text"))
    assert empty_df.columns == df.columns and empty_df.count() == 0


def test_salting_distributes_hot_key_and_preserves_rows(spark):
    df = spark.range(6000).select(
        "id", when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    )
    lookup_df = spark.range(5000).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    salted_df, _ = salt_hot_keys(df, lookup_df, ["key"], ["id"])
    assert salted_df.groupBy("key", "salt").count().agg(F.max("count")).first()[0] < 300
    assert_same_rows(
        salted_join(df, lookup_df, ["key"], ["id"], "left"),
        df.join(lookup_df, "key", "left"),
    )
