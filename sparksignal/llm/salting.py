"""Salted shuffle joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Salt only the most frequent keys. This bounds the broadcast, and keys past the cap hold at most 1/50,000 of the rows each.
MAX_HOT_KEYS = 50_000
MAX_SALTS = 16_384
ROWS_PER_SALT = 200


def salt_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` column to both DataFrames so that they can be joined on ``join_keys`` and the salt.

    Rows with a hot key are distributed over several salts by hashing ``salt_cols``, and the matching lookup rows are
    replicated for each salt. ``df`` is read twice, so it should be materialized.
    """
    key_hash = xxhash64(*join_keys)
    counts_df = (
        df.groupBy(key_hash.alias("hot_hash"))
        .count()
        .where(col("count") > rows_per_salt)
    )
    required_salts = least(ceil(col("count") / rows_per_salt), lit(MAX_SALTS))
    hot_keys_df = (
        counts_df.orderBy(desc("count"), "hot_hash")
        .limit(MAX_HOT_KEYS)
        .select("hot_hash", required_salts.alias("salts"))
    )
    df, lookup_df = (
        side.join(broadcast(hot_keys_df), key_hash == col("hot_hash"), "left")
        for side in (df, lookup_df)
    )
    num_salts = coalesce("salts", lit(1))
    return (
        df.withColumn("salt", pmod(xxhash64(*salt_cols), num_salts)).drop(
            *hot_keys_df.columns
        ),
        lookup_df.withColumn("salt", explode(sequence(lit(0), num_salts - 1))).drop(
            *hot_keys_df.columns
        ),
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a lookup of any size, with one row per non-null key, to a materialized table whose keys may be skewed."""
    df, lookup_df = salt_hot_keys(df, lookup_df, join_keys, salt_cols)
    return df.join(lookup_df, [*join_keys, "salt"], how).drop("salt")
