"""Sharding with Maglev consistent hashing (Eisenbud et al., "Maglev", NSDI 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim their next free slot
in round-robin order. Slot counts differ by at most one, and adding or removing a shard moves few documents between
the other shards.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from sparksignal.llm.columns import unwrap_rows, wrap_rows
from sparksignal.runtime import get_shuffle_partition_count

DEFAULT_SLOTS = 65_537
# Bounds the lookup table that is broadcast to every executor. Its size is independent of the data.
MAX_SLOTS = 5_000_011


def shard_names(num_shards: int) -> list[str]:
    """Return ``num_shards`` shard names. Existing names are stable as the count grows."""
    return [f"shard-{index:05}" for index in range(num_shards)]


def build_slot_table(shards: Sequence[str], slots: int = DEFAULT_SLOTS) -> list[str]:
    """Build the slot-to-shard lookup table. The result is independent of the order of ``shards``."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("Give at least one shard, and no name twice.")
    if not len(shards) <= slots <= MAX_SLOTS or not _is_prime(slots):
        raise ValueError(
            f"The number of slots must be a prime between the number of shards and {MAX_SLOTS}."
        )
    slot_table: list[str | None] = [None] * slots
    permutations = [
        (shard, _slot_permutation(shard, slots)) for shard in sorted(shards)
    ]
    for shard, permutation in islice(cycle(permutations), slots):
        slot_table[next(slot for slot in permutation if slot_table[slot] is None)] = (
            shard
        )
    return slot_table


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add each document's ``slot`` and ``shard``, without a shuffle.

    Only the key is hashed, so texts may be null, empty or of any length. Rows with equal keys, including duplicate
    rows, share a shard, as do all null keys. Empty input returns no rows. Keep ``slots`` fixed when the set of shards
    changes, and use at least 100 slots per shard to keep the shards balanced within 1%.
    """
    slot_table = pa.table(
        {
            "slot": pa.array(range(slots), pa.int64()),
            "shard": build_slot_table(shards, slots),
        }
    )
    lookup_df = broadcast(df.sparkSession.createDataFrame(slot_table))
    return unwrap_rows(
        wrap_rows(df, slot=pmod(xxhash64(key), lit(slots))).join(lookup_df, "slot"),
        "slot",
        "shard",
    )


def write_shards(df: DataFrame, output_path: str) -> None:
    """Write the result of :func:`assign_shards` to a new path as Parquet, partitioned by shard.

    Each shard is written by as many tasks as the session's shuffle partitions allow.
    """
    num_partitions = get_shuffle_partition_count(df.sparkSession)
    # Cast the row to a string before hashing, because Spark cannot hash map columns.
    hashed_df = wrap_rows(df, shard=col("shard")).withColumn(
        "place", xxhash64(col("row").cast("string"))
    )
    sorted_df = hashed_df.repartitionByRange(
        num_partitions, "shard", "place"
    ).sortWithinPartitions("shard", "place")
    unwrap_rows(sorted_df, "shard").write.partitionBy("shard").parquet(output_path)


def _slot_permutation(shard: str, slots: int) -> Iterator[int]:
    """Return the shard's slot permutation. Any step size visits every slot once, because the slot count is prime."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:16]) % slots
    step = int.from_bytes(digest[16:]) % (slots - 1) + 1
    return ((offset + i * step) % slots for i in range(slots))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )
