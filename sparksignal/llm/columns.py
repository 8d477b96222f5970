"""Text column expressions, and helpers that prevent name collisions between input and intermediate columns."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    char_length,
    coalesce,
    col,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

# Words are delimited by ASCII whitespace only.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def wrap_rows(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add working columns without name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in working_cols.items()),
    )


def unwrap_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append the result columns, which replace input columns of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with NULL replaced by the empty string."""
    return coalesce(col(col_name), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == char_length(text)
    # lower() is many times faster than translate() and gives the same result for ASCII-only text.
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: Column) -> Column:
    """Split text into an array of words, preserving order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for NULL."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def uniform(*cols: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in the open interval (0, 1), deterministic across retries."""
    return (shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / float(2**52)
