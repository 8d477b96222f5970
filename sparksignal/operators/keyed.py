"""Deduplication and join helpers for tables with key columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, max_by

from sparksignal.runtime import MAX_BROADCAST_ROWS, checkpoint


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` per key. Rows with the same key and version must be identical.

    Partial aggregation runs before the shuffle, so a key may have any number of duplicates or versions.
    """
    latest_values = [
        max_by(name, version_col).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_values).select(*df.columns)


class Lookup:
    """A narrow, checkpointed lookup table with one row per key that supports skew-tolerant joins.

    Joins are null-safe: NULL keys match each other, as they do in ``groupBy``.
    """

    def __init__(
        self,
        lookup_df: DataFrame,
        keys: Sequence[str],
        broadcast_rows: int = MAX_BROADCAST_ROWS,
    ):
        self._entries = checkpoint(lookup_df)
        self._keys = keys
        self._broadcast_rows = broadcast_rows
        self.size = self._entries.count()

    @property
    def is_broadcast(self) -> bool:
        """Whether the lookup table is small enough to broadcast. If not, every join shuffles its input."""
        return self.size <= self._broadcast_rows

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table with an inner, left, semi or anti join.

        A small table is broadcast in full. For a larger one, only the entries for the hot keys in ``df`` are
        broadcast, so no key in the remaining shuffle join holds more than a tiny fraction of the rows.
        """
        if self.is_broadcast:
            return self._join(df, broadcast(self._entries), how)
        hot_keys = (
            df.groupBy(*self._keys)
            .count()
            .orderBy(desc("count"))
            .limit(self._broadcast_rows // 10)
        )
        hot_keys = broadcast(checkpoint(hot_keys.select(*self._keys)))
        hot_df, remaining_df = (
            self._join(df, hot_keys, join_type)
            for join_type in ("left_semi", "left_anti")
        )
        hot_lookup_df = broadcast(self._join(self._entries, hot_keys, "left_semi"))
        return self._join(hot_df, hot_lookup_df, how).union(
            self._join(remaining_df, self._entries, how)
        )

    def _join(self, df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        aliases = {key: f"_lookup_{key}" for key in self._keys}
        join_conditions = [
            col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
        ]
        return df.join(
            lookup_df.withColumnsRenamed(aliases), join_conditions, how
        ).drop(*aliases.values())
