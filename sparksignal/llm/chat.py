"""Format conversations as training text with a loss mask, and parse them back, using only Spark expressions."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    char_length,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    lit,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from sparksignal.llm.columns import text_or_empty

TURNS_PER_PART = 1024
_ESCAPE_PREFIX = "&#"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats each message as ``start``, the role, a newline, the text and ``end``.

    Consecutive turns with the same role are merged into one message, joined by ``separator``. When a text contains one
    of these tokens or a ``reserved`` token, the token's first character is escaped as a character reference such as
    ``&#60;``. This prevents turn injection and is fully reversible.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    separator: str = "<|im_sep|>"
    # Control tokens of widely used tokenizers.
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        tokens = self.controls
        if not all(re.fullmatch(r"[^\w&#;][^&;]*", token) for token in tokens[1:]):
            raise ValueError(
                "A control string must start with a symbol and can't look like a character reference."
            )
        has_prefix_conflict = any(
            token.startswith(other)
            for token in tokens
            for other in tokens
            if token != other
        )
        if (
            has_prefix_conflict
            or len(set(tokens[:4])) < 4
            or any(token[0] in other[1:] for token in tokens for other in tokens)
        ):
            raise ValueError(
                "Control strings must differ and must not be able to overlap."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control tokens to escape, starting with the escape prefix itself."""
        return _ESCAPE_PREFIX, self.start, self.end, self.separator, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape all control tokens in the text."""
        for token in self.controls:
            text = replace(text, lit(token), lit(_escape_control_token(token)))
        return text

    def unescape(self, text: Column) -> Column:
        """Restore the control tokens escaped by :meth:`escape`."""
        for token in reversed(self.controls):
            text = replace(text, lit(_escape_control_token(token)), lit(token))
        return text


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as ``conv_id, part, formatted, loss_spans``.

    Loss spans give the zero-based ``start`` and the ``length``, in code points, of each text from a trained role, and
    never include control tokens. Each conversation produces one row, with a new ``part`` whenever its turn numbers
    cross a multiple of ``turns_per_part``, to spread very long conversations across tasks. Parts concatenate in order.

    Turns are sorted by number (nulls last), then role and text. Duplicate rows are kept as repeated turns. Null roles
    and texts become empty strings, long texts are not truncated, and all rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces no rows.
    """
    turn_number = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    turn_struct = struct(
        turn_number.alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    parts_df = turns_df.select(
        "conv_id",
        floor(turn_number / turns_per_part).alias("part"),
        turn_struct.alias("turn"),
    )
    parts_df = parts_df.groupBy("conv_id", "part").agg(
        sort_array(collect_list("turn")).alias("turns")
    )
    parts_df = parts_df.select(
        "conv_id",
        "part",
        _build_segments(_merge_turns(col("turns"), template), template).alias(
            "segments"
        ),
    )
    return parts_df.select(
        "conv_id",
        "part",
        array_join("segments.text", "").alias("formatted"),
        _compute_loss_spans(col("segments")).alias("loss_spans"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into an ordered array of turns, each with its ``role`` and ``text``."""

    def parse_message(message: Column) -> Column:
        escaped_role = substring(message[0], len(template.start) + 1, 2**31 - 1)
        role = template.unescape(
            replace(escaped_role, lit(_escape_control_token("\n")), lit("\n"))
        )
        texts = split(message[1], _escape_regex(template.separator))
        return transform(
            texts,
            lambda text: struct(
                role.alias("role"), template.unescape(text).alias("text")
            ),
        )

    messages = array_remove(split(formatted, _escape_regex(template.end)), "")
    return flatten(
        transform(
            transform(messages, lambda message: split(message, "\n", 2)), parse_message
        )
    )


def extract_trained_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract the text covered by the loss spans, unescaped and concatenated without a separator."""
    texts = transform(
        loss_spans, lambda span: substring(formatted, span["start"] + 1, span["length"])
    )
    return array_join(transform(texts, lambda text: template.unescape(text)), "")


def _escape_control_token(token: str) -> str:
    return f"{_ESCAPE_PREFIX}{ord(token[0])};{token[1:]}"


def _escape_regex(token: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in token)


def _merge_turns(turns: Column, template: ChatTemplate) -> Column:
    """Merge consecutive sorted turns with the same ``role`` into one message holding their escaped ``texts``."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last_message = try_element_at(messages, lit(-1))
        texts = array(template.escape(turn["text"]))
        merged_message = last_message.withField(
            "texts", concat(last_message["texts"], texts)
        )
        with_merged_message = concat(
            F.slice(messages, 1, size(messages) - 1), array(merged_message)
        )
        with_new_message = concat(
            messages, array(struct(turn["role"].alias("role"), texts.alias("texts")))
        )
        return when(
            last_message["role"] == turn["role"], with_merged_message
        ).otherwise(with_new_message)

    return aggregate(
        turns,
        array().cast("array<struct<role:string,texts:array<string>>>"),
        append_turn,
    )


def _build_segments(messages: Column, template: ChatTemplate) -> Column:
    """Build the output segments, each with its ``text`` and a ``trained`` flag for the loss mask."""

    def make_segment(text: Column, is_trained: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(is_trained).alias("trained"))

    def build_message_segments(message: Column) -> Column:
        escaped_role = replace(
            template.escape(message["role"]),
            lit("\n"),
            lit(_escape_control_token("\n")),
        )
        header = concat(lit(template.start), escaped_role, lit("\n"))
        is_trained = message["role"].isin(*template.trained_roles)

        def build_turn_segments(text: Column, index: Column) -> Column:
            return array(
                make_segment(when(index == 0, header).otherwise(template.separator)),
                make_segment(text, is_trained),
            )

        return concat(
            flatten(transform(message["texts"], build_turn_segments)),
            array(make_segment(lit(template.end))),
        )

    return flatten(transform(messages, build_message_segments))


def _compute_loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        length = char_length(segment["text"])
        span = array(struct(acc["length"].alias("start"), length.alias("length")))
        spans = when(segment["trained"], concat(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct((acc["length"] + length).alias("length"), spans.alias("spans"))

    initial_state = struct(
        lit(0).alias("length"),
        array().cast("array<struct<start:int,length:int>>").alias("spans"),
    )
    return aggregate(
        segments, initial_state, accumulate_spans, lambda acc: acc["spans"]
    )
