"""Strict CSV parsing. Spark's casts are lenient (``1d`` parses as 1.0), so cells are validated before casting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, regexp_extract_all

from sparksignal.functions.numeric import to_column, finite

# Matches a comma and the following cell, which is either fully quoted or contains no commas.
_CELL_PATTERN = r',( *+"[^"]*+(?:""[^"]*+)*+" *+(?=,|\z)|[^,]*+)'

_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d?-\d\d?"
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?"


def split_csv_line(line: Column | str) -> Column:
    """Split a CSV line into cells, preserving quotes and spaces."""
    return regexp_extract_all(concat(lit(","), to_column(line)), lit(_CELL_PATTERN))


def extract_cell_text(cell: Column, pattern: str = '[^"]*?') -> Column:
    """Strip quotes and surrounding spaces. Return an empty string if the result does not match ``pattern``."""
    return regexp_extract(cell, rf'^ *+("?) *+({pattern}) *+\1 *+\z', 2)


def parse_number(cell: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent. Return NULL if invalid."""
    return finite(extract_cell_text(cell, _NUMBER_PATTERN).try_cast("double"))


def parse_date(cell: Column) -> Column:
    """Parse a year-month-day date with a one- or two-digit month and day. Return NULL if invalid."""
    return extract_cell_text(cell, _DATE_PATTERN).try_cast("date")


def parse_timestamp(cell: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` (midnight) or ``yyyy-MM-dd HH:mm:ss`` timestamp. Return NULL if invalid."""
    return extract_cell_text(cell, _TIMESTAMP_PATTERN).try_cast("timestamp_ntz")
