from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from sparksignal.llm import queries
from sparksignal.llm.suffixes.difference_cover import BlockedText, rank_suffixes
from sparksignal.llm.suffixes.passages import remove_repeated_passages
from sparksignal.llm.suffixes.records import pack_matrix, unpack_matrix
from tests.llm.corpus import (
    assert_extra_columns_kept,
    make_documents_df,
    load_shared_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import data_folder, records


def brute_force_dedup(
    texts: list[str | None], min_length: int
) -> dict[str | None, tuple[list[dict], bytes]]:
    """Return each text's duplicate spans and retained bytes by counting all substrings of ``min_length`` bytes."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + min_length]
        for data in encoded
        for i in range(len(data) - min_length + 1)
    )
    results = {}
    for text, data in zip(texts, encoded):
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if counts[data[i : i + min_length]] > 1:
                duplicate_mask[i : i + min_length] = b"x" * min_length
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
        results[text] = spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return results


def test_ranks_suffixes_lexicographically_across_blocks(spark):
    depth, rng = 30, np.random.default_rng(0)
    texts = [
        rng.choice([0, 1, 255], size, p=[0.9, 0.05, 0.05]).astype(np.uint8)
        for size in (30, 31, 900, 1001, 1502)
    ]
    masks = [
        (np.arange(len(text)) <= len(text) - depth) & (np.arange(len(text)) % 11 < 7)
        for text in texts
    ]
    packed = {
        name: [pack_matrix(array[:, None]) for array in arrays]
        for name, arrays in (("symbols", texts), ("wanted", masks))
    }
    blocks_df = spark.createDataFrame(pa.table({"block": range(len(texts)), **packed}))
    ranked_blocks = records(
        rank_suffixes(BlockedText(blocks_df, range_records=200), depth).rows, "block"
    )

    ranks = [
        rank.tobytes() for row in ranked_blocks for rank in unpack_matrix(row["answer"])
    ]
    prefixes = [
        text[i : i + depth].tobytes()
        for text, mask in zip(texts, masks)
        for i in np.flatnonzero(mask)
    ]
    by_rank = sorted(set(zip(ranks, prefixes, strict=True)))
    assert [prefix for _, prefix in by_rank] == sorted(set(prefixes)) and len(
        by_rank
    ) == len(set(ranks))


def test_query_matches_brute_force(spark):
    rows = sorted(
        load_shared_rows("documents", "sf0.001"), key=lambda row: row["doc_id"]
    )
    results = brute_force_dedup([row["text"] for row in rows], 200)
    expected = []
    for row in rows:
        (spans, retained), size = results[row["text"]], len(row["text"].encode())
        expected.append(
            (
                row["doc_id"],
                size,
                size - len(retained),
                len(spans),
                sha256(retained).hexdigest(),
            )
        )
    assert (
        sorted(
            map(
                tuple,
                queries.repeated_passages(spark, data_folder("sf0.001")).collect(),
            )
        )
        == expected
    )
    assert any(0 < removed < size for _, size, removed, *_ in expected)


@pytest.mark.parametrize("length", [24, 31])
def test_handles_edge_case_rows_overlaps_and_exact_length_threshold(spark, length):
    rng = random.Random(4)
    passages = [
        random_text(seed, 30)[:size]
        for seed, size in enumerate((length - 1, length, length + 1, 60))
    ]
    mixed = [
        "".join(
            rng.choice([*passages, random_text(rng.random(), 2, "abé😀")])
            for _ in range(5)
        )
        for _ in range(60)
    ]
    cross_boundary = [
        "x" + random_text(9, 9)[:15],
        random_text(9, 9)[15:],
        random_text(9, 9),
    ]
    periodic = ["a" * length, "b" * (length + 1), "cd" * 40_000, "\0" * 40]
    texts = [
        None,
        "",
        *[random_text(8, 20)] * 2,
        *cross_boundary,
        *periodic,
        *mixed,
        f"{random_text(7, 30_000)}{passages[1]}!",
    ]
    docs_df = with_clashing_columns(
        make_documents_df(
            spark, texts, doc_id=[0, 1, 2, 2, *[None] * 10, *range(14, len(texts))]
        )
    )
    actual = records(remove_repeated_passages(docs_df, length, block_bytes=4096))
    expected = brute_force_dedup(texts, length)
    assert Counter(row["text"] for row in actual) == Counter(texts)
    assert all((row["removed"], row["kept"]) == expected[row["text"]] for row in actual)
    assert_extra_columns_kept(actual, "kept")


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, []), 16).count() == 0
