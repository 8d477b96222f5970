"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sparksignal.sources.tables import table_path
from tests.support import data_folder

# Names that operators use for intermediate and output columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    *(
        "row",
        "count",
        "salt",
        "hash",
        "content",
        "serial",
        "key",
        "label",
        "group",
        "document",
        "draw",
        "a.b",
    ),
    *("Shard", "size", "kept", "score", "licence", "fingerprint", "offset", "part"),
)


def make_documents_df(
    spark: SparkSession, texts: Sequence[str | None], **overrides: Sequence
) -> DataFrame:
    """Build a documents DataFrame with IDs from 0. ``overrides`` may set ``doc_id``, ``lang`` and ``source``."""
    defaults = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["en"] * len(texts),
        "source": ["web"] * len(texts),
    }
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    )
    return spark.createDataFrame(pa.table(defaults | overrides, schema)).coalesce(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add every column in ``CLASHING_COLUMNS`` with the sentinel value ``mine``."""
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("mine")))


def assert_extra_columns_kept(actual: list[dict], *output_columns: str) -> None:
    """Assert that every clashing column is unchanged, except for ``output_columns``."""
    assert actual and all(
        row[name] == "mine"
        for row in actual
        for name in CLASHING_COLUMNS
        if name not in output_columns
    )


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate ``num_words`` random space-separated words from ``alphabet``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def load_shared_rows(table_name: str, scale: str = "sf0.01") -> list[dict]:
    """Load a shared test table as a list of dicts."""
    return pq.read_table(table_path(data_folder(scale), table_name)).to_pylist()


def tokenizer_file(filename: str = "byte_bpe_50k.json") -> str:
    """Return the path to a public tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
