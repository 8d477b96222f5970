"""Conversions between Arrow columns and NumPy matrices for executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int = -1) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list. Null elements become NaN."""
    return (
        pc.list_flatten(list_array)
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


def stack_columns(table: pa.Table, column_names: Sequence[str]) -> np.ndarray:
    """Stack the given numeric columns into a matrix."""
    return np.column_stack([table[name].to_numpy() for name in column_names])


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def batches_to_tables(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Concatenate consecutive batches into tables of at least ``min_rows`` rows. The last table may be smaller."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


class LengthGroup(NamedTuple):
    """The row indices and values of all lists in a column that have the same length."""

    rows: np.ndarray
    matrix: np.ndarray


def group_by_length(list_array: pa.Array | pa.ChunkedArray) -> list[LengthGroup]:
    """Group variable-length lists into one matrix per length, shortest first."""
    lengths = pc.list_value_length(list_array).to_numpy()
    index_groups = [np.flatnonzero(lengths == length) for length in np.unique(lengths)]
    return [
        LengthGroup(indices, to_matrix(list_array.take(indices)))
        for indices in index_groups
    ]
