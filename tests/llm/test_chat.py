"""Tests for chat formatting. All conversation turns built here are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from sparksignal.llm.chat import ChatTemplate, format_conversations, parse_turns
from sparksignal.llm.queries import chat_digests
from tests.llm.corpus import load_shared_rows, with_clashing_columns
from tests.support import physical_plan, records

SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


def assert_round_trip(spark, rows) -> None:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = chat_digests(with_clashing_columns(make_turns_df(spark, rows)))
    assert physical_plan(digests).count(
        "Exchange"
    ) == 1 and "Python" not in physical_plan(digests)
    actual = records(digests)
    assert len(actual) == len(conversations)
    for row in actual:
        turns = sorted(conversations[row["conv_id"]])
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        assert (row["n_turns"], row["turns_sha256"]) == (
            len(turns),
            sha256(transcript.encode()).hexdigest(),
        )
        assert (row["loss_chars"], row["loss_sha256"]) == (
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 2, "assistant", "c</s>"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", "😀"),
        (1, 3, "user", "d"),
    ]
    (actual,) = records(format_conversations(make_turns_df(spark, rows)))
    messages = ["user\na", "assistant\n😀<|im_sep|>c&#60;/s>", "user\nd"]
    assert actual["formatted"] == "".join(
        f"<|im_start|>{message}<|im_end|>" for message in messages
    )
    assert [
        actual["formatted"][span["start"] :][: span["length"]]
        for span in actual["loss_spans"]
    ] == ["😀", "c&#60;/s>"]


def test_shared_conversations_round_trip(spark):
    assert_round_trip(
        spark, [tuple(row.values()) for row in load_shared_rows("conversations")]
    )


def test_adversarial_texts_nulls_ties_and_duplicates_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *ChatTemplate().controls,
        "&",
        "#",
        "60;",
        "&#60;",
        "&#38;#",
        "&#10;",
        "/s>",
        "<",
        "|im_end|>",
        "\n",
        "😀",
        "x",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    def make_random_turn() -> tuple:
        turn_key = rng.choice([None, *range(40)]), rng.choice(
            [None, -1, 5000, *range(6)]
        )
        return (
            *turn_key,
            rng.choice(["assistant", "user", None, make_adversarial_text()]),
            rng.choice([None, make_adversarial_text(), make_adversarial_text()]),
        )

    rows = [make_random_turn() for _ in range(900)]
    assert_round_trip(
        spark, [*rows, *rows[:50], (99, 0, "assistant", "é<s>" * 250_000)]
    )


def test_splits_long_conversation_into_parts(spark):
    rows = [(1, turn, "user", f"turn {turn}") for turn in range(25)]
    parts = format_conversations(make_turns_df(spark, rows), turns_per_part=10)
    actual = records(
        parts.select("part", parse_turns(col("formatted"))["text"].alias("texts")),
        "part",
    )
    assert [row["texts"] for row in actual] == [
        [row[3] for row in rows[start : start + 10]] for start in (0, 10, 20)
    ]


def test_empty_input_returns_no_rows(spark):
    assert chat_digests(make_turns_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    "markers",
    [{"end": ""}, {"end": "<|im_start|>"}, {"start": "<<s>>"}, {"reserved": ("&x",)}],
)
def test_rejects_markers_that_cannot_be_escaped_safely(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)
