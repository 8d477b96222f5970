from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from sparksignal.llm import queries
from sparksignal.llm.columns import WORD_PATTERN
from sparksignal.llm.mixing import (
    MixConfig,
    allocate_copies,
    mix_sources,
    weights_by_source,
)
from tests.llm.corpus import (
    assert_extra_columns_kept,
    make_documents_df,
    load_shared_rows,
    with_clashing_columns,
)
from tests.support import data_folder, records


def reference_source_targets(
    sizes: dict, budget: float = 1.5, max_copies: int = 2
) -> dict:
    """Compute per-source targets by repeatedly capping over-limit sources and redistributing the remaining budget."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining = budget * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: max_copies * sizes[source]
            for source in shares
            if shares[source] > max_copies * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_matches_targets(actual: list[dict], repeats: int = 1) -> None:
    rows_by_source = defaultdict(list)
    for row in actual:
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in reference_source_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in rows
        )
        sampled_size = sum(row["size"] * row["copies"] for row in rows)
        assert (
            abs(sampled_size - target)
            <= repeats * max(row["size"] for row in rows) / 2 + 1e-6
        )
        assert all(
            abs(row["copies"] - target / max(sizes[source], 1)) < 1 for row in rows
        )


def test_query_meets_redistributed_targets(spark):
    actual = records(queries.source_mix(spark, data_folder("sf0.01")))
    sizes = {
        row["doc_id"]: len(re.findall(WORD_PATTERN, row["text"]))
        for row in load_shared_rows("documents")
    }
    assert {row["doc_id"]: row["size"] for row in actual} == sizes
    assert all(
        row["taken"] == row["size"] * row["copies"] <= 2 * row["size"] for row in actual
    )
    assert_matches_targets(actual)


def test_mixing_edge_case_rows_is_independent_of_partitioning(spark, either_join):
    texts = [None, "", "w " * 50_000, "a b", "a b", "c", *["one two three"] * 300]
    sources = ["blank", "blank", "é", None, None, None, *["Z", "a", None] * 100]
    docs_df = with_clashing_columns(
        make_documents_df(
            spark, texts, source=sources, doc_id=[0, 1, 2, 3, 3, None, *range(9, 309)]
        )
    )
    allocations = records(allocate_copies(docs_df, queries.training_mix_config()))
    assert len(allocations) == len(texts)
    assert_matches_targets(allocations, repeats=2)
    assert_extra_columns_kept(allocations, "size")

    mixed_df = mix_sources(docs_df.repartition(3), queries.training_mix_config())
    assert mixed_df.columns == docs_df.columns
    expected = Counter(
        row["doc_id"] for row in allocations for _ in range(row["copies"])
    )
    assert Counter(row["doc_id"] for row in records(mixed_df)) == expected


def test_sample_has_fixed_size_and_follows_preference_weights(spark):
    docs_df = spark.range(8000).selectExpr(
        "id AS doc_id", "if(id < 6000, 'used', 'unused') AS source", "id % 2 AS good"
    )
    config = MixConfig(
        weights_by_source({"used": 1}),
        lit(1),
        budget=0.3,
        preference=1 + 2 * col("row.good"),
    )
    counts = Counter(
        (row["source"], row["good"]) for row in records(mix_sources(docs_df, config))
    )
    assert counts["used", 0] + counts["used", 1] == counts.total() == 2400
    assert counts["used", 1] == pytest.approx(1800, abs=70)


def test_empty_input_returns_no_rows(spark):
    assert (
        allocate_copies(
            make_documents_df(spark, []), queries.training_mix_config()
        ).count()
        == 0
    )
