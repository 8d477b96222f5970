from __future__ import annotations

import json
import pickle
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sparksignal.llm import queries
from sparksignal.llm.packing import PackingConfig, assemble_sequences, pack_pieces
from sparksignal.llm.tokens import (
    CachingEncoder,
    tokenize_and_split,
    uses_byte_level_split,
)
from tests.llm.corpus import (
    assert_extra_columns_kept,
    make_documents_df,
    load_shared_rows,
    random_text,
    tokenizer_file,
    with_clashing_columns,
)
from tests.support import data_folder, records

FRAGMENTS = [
    *"aZ9'.,<é😀 \n\t\r\x00\x1c\x85\xa0  　",
    "  ",
    "'s",
    "'re",
    "the",
    "<|endoftext|>",
]


@cache
def encoders(name: str = "byte_bpe_50k.json") -> tuple[Tokenizer, CachingEncoder]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return tokenizer, CachingEncoder(
        tokenizer, uses_byte_level_split(json.loads(tokenizer.to_str()))
    )


def reference_chunks(
    doc_id: int | None, text: str | None, max_length: int
) -> list[tuple]:
    token_ids = np.array(
        [*encoders()[0].encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )
    ends = range(len(token_ids), 0, -max_length)[::-1]
    return [
        (doc_id, i, max(end - max_length, 0), token_ids[:end][-max_length:].tobytes())
        for i, end in enumerate(ends)
    ]


def assert_contiguous(rows: list[dict], max_length: int) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= max_length
        )
    return len(sequences)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_caching_encoder_matches_tokenizer(name, texts):
    tokenizer, caching_encoder = encoders(name)
    token_ids, counts = caching_encoder.encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(token_ids, np.cumsum(counts)[:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_query_packs_all_tokens_with_near_optimal_sequence_count(spark):
    actual = records(
        queries.packed_sequences(spark, data_folder("sf0.01")), "doc_id", "piece"
    )
    rows = load_shared_rows("documents")
    pieces = sorted(
        piece
        for row in rows
        for piece in reference_chunks(row["doc_id"], row["text"], 1024)
    )
    expected = [
        (*position, len(token_bytes) // 4, zlib.crc32(token_bytes))
        for *position, token_bytes in pieces
    ]
    assert [tuple(row.values())[:5] for row in actual] == expected
    assert (
        assert_contiguous(actual, 1024)
        < 1.02 * sum(row["length"] for row in actual) / 1024
    )


@pytest.mark.parametrize("rule", ["residual_norm", "dot_product"])
def test_respects_token_document_and_attention_limits(rule):
    config = PackingConfig(
        100, max_documents=4, max_attention=4000, weights=(1, 1, 1), rule=rule
    )
    lengths = np.sort(
        np.random.default_rng(3).integers(1, config.longest_piece + 1, 2000)
    )[::-1]
    sequence_ids, _ = config.place(lengths)
    loads = np.array(
        [np.bincount(sequence_ids, demand) for demand in (lengths, None, lengths**2)]
    ).T
    assert (loads <= config.capacity).all()
    assert len(loads) < 1.25 * (loads.sum(axis=0) / config.capacity).max()


def test_weights_determine_sequence_assignment():
    lengths = np.array([70, 40, 35, 20])
    assert PackingConfig(100, weights=(1, 0, 0)).place(lengths)[0].tolist() == [
        0,
        1,
        1,
        1,
    ]
    assert PackingConfig(100, weights=(0, 0, 1)).place(lengths)[0].tolist() == [
        0,
        1,
        1,
        0,
    ]
    with pytest.raises(ValueError):
        PackingConfig(100, max_attention=4000).place(lengths)


def test_edge_case_rows_round_trip_through_assembled_sequences(spark, either_join):
    texts = [None, "", random_text(1, 30_000), "a" + " a" * 62, *["again"] * 200]
    ids = [0, None, 2, 3, *[4] * 200]
    pieces_df = tokenize_and_split(
        with_clashing_columns(make_documents_df(spark, texts, doc_id=ids)),
        tokenizer_file(),
        2,
        64,
    )
    packed_df = pack_pieces(
        with_clashing_columns(pieces_df), PackingConfig(64), pieces_per_group=500
    )
    actual = records(packed_df)
    sequences = {
        row["sequence_id"]: row["ids"] for row in records(assemble_sequences(packed_df))
    }
    assert assert_contiguous(actual, 64) == len(sequences)

    def get_token_bytes(row: dict) -> bytes:
        return sequences[row["sequence_id"]][4 * row["offset"] :][: 4 * row["length"]]

    recovered = Counter(
        (row["doc_id"], row["piece"], row["start"], get_token_bytes(row))
        for row in actual
    )
    assert recovered == Counter(
        piece
        for doc_id, text in zip(ids, texts)
        for piece in reference_chunks(doc_id, text, 64)
    )
    assert_extra_columns_kept(actual, "offset")


def test_broadcast_tokenizer_does_not_require_sparksignal_on_executors(
    spark, monkeypatch
):
    broadcast_values = []
    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_values.append)
    tokenize_and_split(make_documents_df(spark, []), tokenizer_file(), 2, 64)
    assert broadcast_values and b"sparksignal" not in pickle.dumps(broadcast_values)


def test_empty_input_returns_no_rows(spark):
    assert queries.packing_layout(make_documents_df(spark, [])).count() == 0
