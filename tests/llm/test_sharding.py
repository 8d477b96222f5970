from __future__ import annotations

from collections import Counter

import pytest

from sparksignal.llm.sharding import (
    assign_shards,
    build_slot_table,
    shard_names,
    write_shards,
)
from tests.llm.corpus import (
    assert_extra_columns_kept,
    make_documents_df,
    with_clashing_columns,
)
from tests.support import physical_plan, records


def test_slot_table_is_balanced_and_independent_of_shard_order():
    slot_table = build_slot_table(shard_names(13), 1009)
    assert set(Counter(slot_table).values()) == {77, 78}
    assert slot_table == build_slot_table(shard_names(13)[::-1], 1009)


def test_adding_shard_reassigns_few_slots_between_existing_shards():
    before = build_slot_table(shard_names(20))
    after = build_slot_table(shard_names(21))
    assert sum(
        old != new and new != "shard-00020" for old, new in zip(before, after)
    ) < 0.01 * len(before)


@pytest.mark.parametrize(
    "shards, slots",
    [([], 7), (["a", "a"], 7), (["a"], 9), ([*"abc"], 2), (["a"], 2**31 - 1)],
)
def test_rejects_invalid_slot_table_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_slot_table(shards, slots)


def test_shards_edge_case_rows_by_key_without_shuffle(spark):
    docs_df = make_documents_df(
        spark, ["a", "a", None, "", "x" * 10**6, "b"], doc_id=[1, 1, None, None, 4, 5]
    )
    sharded_df = assign_shards(
        with_clashing_columns(docs_df), shard_names(5), slots=101
    )
    actual = records(sharded_df)
    slot_table = build_slot_table(shard_names(5), 101)
    assert len(actual) == 6 and all(
        row["shard"] == slot_table[row["slot"]] for row in actual
    )
    assert len({(row["doc_id"], row["slot"]) for row in actual}) == 4
    assert_extra_columns_kept(actual, "Shard")
    assert "BroadcastHashJoin" in physical_plan(
        sharded_df
    ) and "hashpartitioning" not in physical_plan(sharded_df)
    assert assign_shards(make_documents_df(spark, []), ["only"], slots=2).count() == 0


def test_shards_round_trip_through_parquet(spark, tmp_path):
    sharded_df = assign_shards(
        make_documents_df(spark, [f"text {i}" for i in range(300)]),
        shard_names(3),
        slots=307,
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert records(spark.read.parquet(str(tmp_path / "shards")), "doc_id") == records(
        sharded_df, "doc_id"
    )


def test_writes_skewed_key_with_multiple_tasks_and_preserves_map_column(
    spark, tmp_path
):
    docs_df = make_documents_df(spark, ["text"] * 300).selectExpr(
        "*", "map('place', doc_id) AS metadata"
    )
    sharded_df = assign_shards(docs_df, shard_names(3), key="source", slots=307)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert records(spark.read.parquet(str(tmp_path / "shards")), "doc_id") == records(
        sharded_df, "doc_id"
    )
    (partition_dir,) = tmp_path.glob("shards/shard=*")
    assert len(list(partition_dir.glob("*.parquet"))) > 1
