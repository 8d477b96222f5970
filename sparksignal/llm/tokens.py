"""Tokenizes documents and splits the token ids into pieces that each fit one training sequence."""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from sparksignal.llm.buffers import (
    to_binary_array,
    enumerate_repeats,
    to_byte_buffer,
    limit_arrow_batches,
    chunk_by_size,
    split_batches,
)
from sparksignal.llm.columns import text_or_empty

MAX_TOKENIZER_BYTES = 64 << 20

_TEXT_BATCH_BYTES = 4 << 20
_WORD_BATCH_BYTES = 16 << 10
_MAX_CACHE_BYTES = 48 << 20


def tokenize_and_split(
    documents_df: DataFrame, tokenizer_file: str, eos_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and return ``doc_id, piece, start, length, ids``, without a shuffle.

    ``ids`` holds little-endian uint32 token ids, and ``start`` is the piece's token offset within the document. Only
    documents longer than ``max_tokens`` are split: the first piece holds the remainder, and all others are full. Null
    or empty text yields only the EOS token. Each row is processed independently, even if its id is null or duplicated.
    Other columns are ignored, and empty input returns no rows. The tokenizer file is read on the driver and broadcast
    to the executors.
    """
    if Path(tokenizer_file).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{tokenizer_file} is too large to send to every executor.")
    # Python workers reuse broadcast values across tasks, so an encoder cached in this dict is reused too.
    broadcast = documents_df.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = broadcast.value
        if "encoder" not in cache:
            config_json = cache["definition"]
            cache["encoder"] = CachingEncoder(
                Tokenizer.from_str(config_json),
                uses_byte_level_split(json.loads(config_json)),
            )
        for batch in split_batches(batches, "text", _TEXT_BATCH_BYTES):
            yield _build_piece_batch(
                batch["doc_id"],
                *cache["encoder"].encode(batch["text"]),
                eos_id,
                max_tokens,
            )

    limit_arrow_batches(documents_df.sparkSession)
    texts_df = documents_df.select(
        documents_df["doc_id"].cast("long"), text_or_empty().alias("text")
    )
    return texts_df.mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


class CachingEncoder:
    """Tokenizer wrapper that returns the same token ids but caches them per distinct word.

    Set ``split_words`` only if the tokenizer never merges across word boundaries. Otherwise each text is treated as a
    single word.
    """

    def __init__(self, tokenizer: Tokenizer, split_words: bool):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._by_words = split_words
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        data, offsets = to_byte_buffer(texts)
        boundaries = self._cuts(texts, data, offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()

        dictionary_idx = pc.index_in(self._words, words.dictionary)
        cache_idx = np.full(len(words.dictionary), -1)
        cache_idx[dictionary_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            dictionary_idx.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_idx < 0)
        cache_idx[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._learn(words.dictionary.take(cache_misses))

        ids = self._ids.take(cache_idx[words.indices.to_numpy()])
        return ids.flatten().to_numpy(), np.diff(
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        )

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_words:
            is_boundary[:-1] = _word_boundary_mask(data)
            for token in self._added:
                for row in pc.indices_nonzero(
                    pc.match_substring_regex(texts, rf"\Q{token}\E")
                ).to_pylist():
                    is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _learn(self, words: pa.Array) -> None:
        id_arrays = [self._ids]
        for rows in chunk_by_size(
            pc.binary_length(words).to_numpy(), _WORD_BATCH_BYTES
        ):
            strings = (
                words[rows].cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
            )
            encoding = self._tokenizer.encode(
                strings, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(
                encoding.word_ids, np.arange(len(strings) + 1)
            ).astype(np.int32)
            id_arrays.append(
                pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.uint32()))
            )
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays(id_arrays)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )


def uses_byte_level_split(config: dict) -> bool:
    """Return whether a tokenizer config applies the standard byte-level split pattern to unmodified text."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    preserves_text = not config.get("normalizer") and not pre_tokenizer.get(
        "add_prefix_space"
    )
    return (
        preserves_text
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
    )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes at which the byte-level split pattern starts a new word regardless of context.

    These are ASCII symbols and spaces after an ASCII letter or digit, and spaces and newlines after any character
    that can't be whitespace. Non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    """
    padded = np.pad(data, (3, 0))
    is_alnum = ((padded | 32) - ord("a") < 26) | (padded - ord("0") < 10)
    after_non_space = (
        (padded[2:-1] > 32) & (padded[1:-2] != 0xC2) & (padded[:-3] - 0xE1 > 2)
    )
    return is_alnum[2:-1] & ~is_alnum[3:] & (data < 128) | after_non_space & (
        (data == 32) | (data == 10)
    )


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, eos_id: int, max_tokens: int
) -> pa.RecordBatch:
    ids = np.insert(ids, np.cumsum(counts), eos_id).astype("<u4", copy=False)
    counts = counts.astype(np.int64) + 1
    doc_idx, piece_idx = enumerate_repeats(-(-counts // max_tokens))
    ends = (counts[doc_idx] - 1) % max_tokens + 1 + piece_idx * max_tokens
    lengths = np.minimum(ends, max_tokens)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": to_binary_array(
                ids.view(np.uint8), 4 * np.append(0, np.cumsum(lengths))
            ),
        }
    )
