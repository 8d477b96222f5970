"""Language identification with a byte-level convolutional network over fixed-length windows of the full text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    substring,
    when,
    xxhash64,
)

from sparksignal.llm.buffers import (
    enumerate_repeats,
    to_byte_buffer,
    limit_arrow_batches,
)
from sparksignal.llm.byte_network import PAD_ID, ByteNetwork, log_softmax
from sparksignal.llm.columns import uniform, unwrap_rows, wrap_rows
from sparksignal.operators.keyed import Lookup

UNDETERMINED_LANGUAGE = "und"
WINDOW_BYTES = 128
FILTER_WIDTHS = (1, 2, 3, 5)

_MAX_WINDOWS_PER_TEXT = 64
_WINDOW_BATCH_SIZE = 8192


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each output class."""

    languages: list[str]
    network: ByteNetwork

    def predict(self, texts: pa.Array) -> pa.Array:
        """Predict each text's language and score from the length-weighted log probabilities of its windows.

        Windows overlap just enough that every byte n-gram up to the widest filter fits within one window.
        """
        data, offsets = to_byte_buffer(texts)
        lengths = np.diff(offsets)
        stride = WINDOW_BYTES - self.network.reach + 1
        text_indices, window_indices = enumerate_repeats(-(-lengths // stride))
        starts = offsets[text_indices] + window_indices * stride
        ends = offsets[text_indices + 1]
        weights = np.minimum(ends - starts, stride) / lengths[text_indices]

        logits = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_indices), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            log_probs = self.network.log_probabilities(
                _extract_windows(data, starts[batch], ends[batch])
            )
            np.add.at(logits, text_indices[batch], log_probs * weights[batch, None])
        labels = pa.array(self.languages).take(logits.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, np.exp(log_softmax(logits).max(axis=1))], ["lang", "score"]
        )


def train_language_model(
    labelled_docs: DataFrame,
    max_windows: int = 32_768,
    num_filters: int = 16,
    steps: int = 2_000,
    seed: int = 42,
) -> LanguageModel | None:
    """Train on rows with a non-null ``lang`` and at least one letter in ``text``. Return None if there are none.

    Training uses at most ``max_windows`` windows, sampled in Spark from random offsets with an equal quota per
    language. Sampling depends only on the texts, so partitioning doesn't affect the model and duplicate texts add no
    windows. ``num_filters`` is the number of filters per width; increase it and ``steps`` for many languages.
    """
    sample = (
        _sample_windows(labelled_docs, max_windows, seed)
        .toArrow()
        .sort_by("lot")
        .sort_by("lang")
    )
    if not len(sample):
        return None
    labels = sample["lang"].combine_chunks().dictionary_encode()
    data, offsets = to_byte_buffer(sample["window"].combine_chunks())
    network = ByteNetwork(len(labels.dictionary), FILTER_WIDTHS, num_filters, seed=seed)
    network.fit(
        _extract_windows(data, offsets[:-1], offsets[1:]),
        labels.indices.to_numpy(),
        steps,
    )
    return LanguageModel(labels.dictionary.to_pylist(), network)


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, using only the text and no shuffle.

    Text that is null, empty or has no letters is labelled ``und`` with score 0, as is all text if ``model`` is None.
    Long texts are not truncated. Ties go to the first language in the model, identical rows get the same prediction,
    and empty input returns no rows.
    """
    return unwrap_rows(_predict_languages(documents, model), "lang_pred", "score")


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel | None, min_score: float = 0.5
) -> DataFrame:
    """Return documents with a detected language scoring at least ``min_score``, with only the input columns.

    If ``model`` is None, there are no scores to filter on, so every document that contains a letter is kept.
    """
    if model is None:
        return documents.where(_has_letter())
    is_accepted = _has_letter("row.text") & (col("score") >= min_score)
    return unwrap_rows(_predict_languages(documents, model).where(is_accepted))


def _has_letter(text_col: str = "text") -> Column:
    return coalesce(col(text_col).rlike(r"\p{L}"), lit(False))


def _predict_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    if model is None:
        return wrap_rows(
            documents, lang_pred=lit(UNDETERMINED_LANGUAGE), score=lit(0.0)
        )

    @arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    limit_arrow_batches(documents.sparkSession)
    prediction = predict(coalesce(col("text").cast("binary"), lit(b"")))
    rows = wrap_rows(documents, found=when(_has_letter(), prediction))
    return rows.withColumns(
        {
            "lang_pred": coalesce("found.lang", lit(UNDETERMINED_LANGUAGE)),
            "score": coalesce("found.score", lit(0.0)),
        }
    )


def _sample_windows(labelled_docs: DataFrame, max_windows: int, seed: int) -> DataFrame:
    """Return a stratified sample of at most ``max_windows`` rows: ``lang``, ``window`` and random sort key ``lot``."""
    texts = labelled_docs.where(col("lang").isNotNull() & _has_letter()).select(
        "lang", col("text").cast("binary")
    )
    language_counts = Lookup(texts.groupBy("lang").count(), ["lang"])
    if language_counts.size > max_windows:
        raise ValueError(
            f"{max_windows} windows are too few for {language_counts.size} languages."
        )
    quota = max_windows // max(language_counts.size, 1)

    sample_rate = least(quota / col("count"), lit(_MAX_WINDOWS_PER_TEXT))
    samples = language_counts.join(texts).withColumn(
        "text_hash", xxhash64(lit(seed), "text")
    )
    samples = samples.withColumn("draw", explode(sequence(lit(1), ceil(sample_rate))))
    samples = samples.withColumn("lot", uniform("text_hash", "draw")).where(
        col("lot") < sample_rate / ceil(sample_rate)
    )
    start = pmod(
        xxhash64("lot"), greatest(octet_length("text") - WINDOW_BYTES + 1, lit(1))
    ).cast("int")
    windows = samples.select(
        "lang", "lot", substring("text", start + 1, WINDOW_BYTES).alias("window")
    ).distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy("lot"))
    return windows.withColumn("place", rank).where(col("place") <= quota).drop("place")


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Extract a byte window at each start, lowercasing A-Z and padding past its end. ``starts`` must be ascending."""
    buffer = np.pad(
        data[starts[0] : starts[-1] + WINDOW_BYTES].astype(np.int16), (0, WINDOW_BYTES)
    )
    buffer[(buffer >= ord("A")) & (buffer <= ord("Z"))] += ord("a") - ord("A")
    windows = sliding_window_view(buffer, WINDOW_BYTES)[starts - starts[0]]
    windows[np.arange(WINDOW_BYTES) >= (ends - starts)[:, None]] = PAD_ID
    return windows
