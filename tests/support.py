"""Helpers for building small inputs and comparing tables."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Sequence
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparksignal.operators.series import BLOCK_ROWS_SETTING, Series
from sparksignal.runtime import setting
from sparksignal.sources.tables import SCHEMAS, table_path

START = datetime(2024, 1, 1)


def data_folder(scale_factor: str) -> str:
    """Return the folder containing the shared test tables for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in a folder and return the result."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            if os.path.exists(table_path(folder, table_name)):
                conn.read_parquet(table_path(folder, table_name)).create_view(
                    table_name
                )
        return pa.table(conn.sql(query))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats may differ by ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    fields_floats_last = sorted(
        (field for field in actual.schema if not pa.types.is_list(field.type)),
        key=_is_float_field,
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), f"lengths differ in {name}"
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"null elements differ in {name}"
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type}, not {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-10,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {name}"


def _is_float_field(field: pa.Field) -> bool:
    return pa.types.is_floating(field.type)


def physical_plan(df: DataFrame) -> str:
    """Return the output of ``df.explain()`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def records(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect the rows as dictionaries, sorted by ``sort_cols``."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_cols]
    )


def override_block_size(spark: SparkSession, block_rows: int):
    """Override the block size so that series longer than ``block_rows`` are split across tasks."""
    return setting(spark, BLOCK_ROWS_SETTING, block_rows)


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing columns are filled with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_input_df(
    spark: SparkSession, table_name: str, rows: Sequence[dict]
) -> DataFrame:
    """Build a DataFrame with the named input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_table(folder: Path, table_name: str, rows: Sequence[dict]) -> str:
    """Write rows as a Parquet input table in ``folder`` and return its path."""
    pq.write_table(
        make_arrow_table(table_name, rows), table_path(str(folder), table_name)
    )
    return table_path(str(folder), table_name)


def write_files(folder: Path, files: dict[str, list[str]]) -> str:
    """Write text files from a mapping of file names to lines and return the folder path."""
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def make_bar_deliveries(
    symbol: str,
    closes: Sequence[float | None],
    first_id: int = 0,
    start: datetime = START,
    step: timedelta = timedelta(days=1),
) -> list[dict]:
    """Build evenly spaced bars for one symbol, each received one minute after its event time."""
    return [
        {
            "bar_id": first_id + i,
            "symbol": symbol,
            "ts": start + i * step,
            **dict.fromkeys(
                ("open", "high", "low", "close"),
                None if close is None else float(close),
            ),
            "volume": 100.0 + i % 7,
            "received_at": start + i * step + timedelta(minutes=1),
        }
        for i, close in enumerate(closes)
    ]


def random_closes(count: int, seed: int) -> list[float]:
    """Generate closing prices from a geometric random walk, rounded down to whole cents."""
    return (
        np.floor(
            5000 * np.exp(np.random.default_rng(seed).normal(0, 0.02, count).cumsum())
        )
        / 100
    ).tolist()


def make_single_series(
    spark: SparkSession, **columns: Sequence[float | None]
) -> Series:
    """Build a single series from the given numeric columns, ordered by ``ts`` = 0, 1, 2 and so on."""
    arrays = {name: pa.array(values, pa.float64()) for name, values in columns.items()}
    num_rows = len(next(iter(arrays.values())))
    df = spark.createDataFrame(
        pa.table({"key": ["a"] * num_rows, "ts": range(num_rows), **arrays})
    )
    return Series.of(df, ["key"], ["ts"])


def collect_ordered_values(data: Series | DataFrame, col_name: str) -> list:
    """Collect one column's values, ordered by ``ts``."""
    return (
        (data.rows() if isinstance(data, Series) else data)
        .toArrow()
        .sort_by("ts")[col_name]
        .to_pylist()
    )


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Return ROC AUC: the fraction of positive-negative pairs where the positive scores higher. Ties count as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1]
    negatives = np.sort(scores[labels == 0])
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return (
        doubled_ranks.sum() / (2 * len(positives) * len(negatives))
        if len(positives) and len(negatives)
        else math.nan
    )
