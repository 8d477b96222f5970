"""Partition sizing for the narrow intermediate tables that iterative operators materialize."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparksignal.runtime import get_shuffle_partition_count

_ROWS_PER_FILE = 50_000


def compact_partitions(df: DataFrame, max_rows: int) -> DataFrame:
    """Repartition a small shuffle result into as few partitions as needed, to avoid writing many small files.

    The session is tuned for document text, and id or edge tables are often far smaller. Large results are unchanged.
    """
    num_files = max_rows // _ROWS_PER_FILE + 1
    return (
        df.repartition(num_files)
        if 16 * num_files <= get_shuffle_partition_count(df.sparkSession)
        else df
    )
