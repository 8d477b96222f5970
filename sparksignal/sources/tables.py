"""Input table schemas, schema validation and readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# The 50 time-step columns of ``sample_rows``, in chronological order.
SAMPLE_COLUMNS = tuple(f"t{step:02}" for step in range(50))

_FILE_LINES_SCHEMA = "file_name string, line_no bigint, line string"
_TENSORS_SCHEMA = "tensor_name string, dims array<int>, weights array<double>"

SCHEMAS = {
    "bars": "bar_id bigint, symbol string, ts timestamp_ntz, open double, high double, low double, close double,"
    " volume double, received_at timestamp_ntz",
    "bar_file_lines": _FILE_LINES_SCHEMA,
    "monthly_file_lines": _FILE_LINES_SCHEMA,
    "walk_points": "series_id bigint, idx bigint, value double",
    "sample_rows": f"sample_id bigint, {', '.join(f'{column} double' for column in SAMPLE_COLUMNS)}, label int",
    "price_paths": "path_id bigint, cohort_id bigint, points array<double>, label int",
    "pattern_library": "pattern_id bigint, points array<double>, label int",
    "model_scores": "score_id bigint, model string, symbol string, ts timestamp_ntz, fold int, p_up double,"
    " scored_at timestamp_ntz",
    "load_requests": "request_id bigint, symbol string, start_ts timestamp_ntz, end_ts timestamp_ntz",
    "corporate_actions": "action_id bigint, symbol string, ex_date date, kind string, amount double",
    "model_weights": _TENSORS_SCHEMA,
    "token_vocab": "token_id bigint, token string",
    "token_vectors": "token string, vector array<double>",
    "encoder_weights": _TENSORS_SCHEMA,
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong data type."""


def require_columns(df: DataFrame, schema: str) -> DataFrame:
    """Validate that all columns of ``schema`` are present with the expected types, then select them."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    errors = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    return (
        df if list(actual_types) == list(expected_types) else df.select(*expected_types)
    )


def read_input(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet data at ``path`` and validate it against the named input table's schema."""
    return require_columns(spark.read.parquet(path), SCHEMAS[table_name])


def table_path(input_dir: str, table_name: str) -> str:
    """Return the path of the named table in the input directory."""
    return f"{input_dir}/{table_name}.parquet"


def load_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read the named table from the input directory."""
    return read_input(spark, table_path(input_dir, table_name), table_name)
