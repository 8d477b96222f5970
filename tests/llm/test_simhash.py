from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from sparksignal.llm import queries
from sparksignal.llm.components import connected_components
from sparksignal.llm.pigeonring import (
    Ring,
    find_hamming_edges,
    filter_by_chain_thresholds,
)
from sparksignal.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import (
    assert_extra_columns_kept,
    make_documents_df,
    load_shared_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import data_folder, records


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def test_query_matches_brute_force(spark):
    fingerprints = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in load_shared_rows("documents", "sf0.1")
    }
    ids = np.array(list(fingerprints))
    hashes = np.array(list(fingerprints.values()), np.uint64)
    edges = [
        (src, dst)
        for src, src_hash in zip(ids, hashes)
        for dst in ids[np.bitwise_count(hashes ^ src_hash) <= 2]
    ]
    labels = reference_connected_components(fingerprints, edges)
    actual = records(queries.near_duplicates(spark, data_folder("sf0.1")))
    expected = {
        doc_id: (f"{fingerprints[doc_id]:016x}", labels[doc_id])
        for doc_id in fingerprints
    }
    assert {
        row["doc_id"]: (row["fingerprint"], row["component_id"]) for row in actual
    } == expected
    assert any(fingerprints[src] != fingerprints[dst] for src, dst in edges)


@pytest.mark.parametrize(
    "distance, bucket_size", [(0, 1024), (1, 1024), (2, 24), (3, 1024)]
)
def test_hamming_edge_components_match_brute_force_even_with_split_buckets(
    spark, distance, bucket_size
):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    for _ in range(700):
        fingerprints.append(
            rng.choice(fingerprints[:40])
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    signed = np.array(sorted(set(fingerprints)), np.uint64).view(np.int64).tolist()
    close_pairs = {
        pair
        for pair in combinations(sorted(signed), 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= distance
    }
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": signed}))
    edges = set(
        map(tuple, find_hamming_edges(fingerprints_df, distance, bucket_size).collect())
    )
    assert reference_connected_components(
        signed, edges
    ) == reference_connected_components(signed, close_pairs)


def test_prunes_chains_over_threshold_before_full_distance_check():
    one_early_one_late = 1 << 30 | 1 << 60
    two_early = 1 << 30 | 1 << 40
    two_late = 3 << 60
    differences = np.array([one_early_one_late, two_early, two_late], np.uint64)
    assert filter_by_chain_thresholds(
        differences, np.zeros(3, int), Ring(64, 2)
    ).tolist() == [0, 2]


def test_path_and_star_graphs_each_form_one_component(spark):
    edges = [(node, node + 1) for node in range(40)] + [
        (100, node) for node in range(101, 600)
    ]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), names=["low", "high"]))
    labels = dict(connected_components(edges_df, 600).collect())
    assert Counter(labels.values()) == {labels[0]: 41, labels[100]: 500}


def test_groups_and_deduplicates_edge_case_rows(spark, either_join):
    long_text = random_text(1, 200_000)
    texts = [
        None,
        " \t",
        long_text,
        f"{long_text.upper()} more",
        "É b",
        "É b",
        "é b",
        "É  B",
        "alone",
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, texts, doc_id=[1, 0, 2, 3, 4, 4, 4, None, None])
    )
    actual = group_near_duplicates(docs_df).collect()
    expected = zip(
        map(plain_fingerprint, texts),
        [0, 0, 2, 2, 4, 4, 4, 4, None],
        [2, 2, 2, 2, 3, 3, 1, 3, 1],
    )
    assert Counter(
        (row.fingerprint % 2**64, row.component_id, row.group_size) for row in actual
    ) == Counter(expected)

    deduplicated = records(drop_near_duplicates(docs_df))
    expected_docs = [
        (0, " \t"),
        (2, long_text),
        (4, "É b"),
        (4, "é b"),
        (None, "alone"),
    ]
    assert Counter((row["doc_id"], row["text"]) for row in deduplicated) == Counter(
        expected_docs
    )
    assert_extra_columns_kept(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).count() == 0
