"""Hamming-distance search with the pigeonring principle (Qin and Xiao, VLDB 2018).

Split the bits into m segments arranged in a ring. If two fingerprints differ in at most d bits, there is a starting
segment from which the first l segments contain at most l*d/m differing bits, for every l. The leading segments whose
threshold is below one must match exactly and serve as a shuffle key. The rest of the chain prunes the candidates that
share the key, and the full distance is computed only for those that remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from sparksignal.llm.buffers import chunk_by_size
from sparksignal.llm.scratch import compact_partitions
from sparksignal.operators.keyed import Lookup
from sparksignal.runtime import materialize

BUCKET_SIZE = 1024
_FINGERPRINT_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Ring:
    """The lowest ``bits`` bits of a value as a ring of 2d+1 segments, so a chain's first two segments must match."""

    bits: int
    max_distance: int

    @property
    def segments(self) -> int:
        """The number of segments, which is also the number of chains."""
        return 2 * self.max_distance + 1

    def chain_bits(self, start: int, length: int) -> int:
        """Return the number of bits in ``length`` consecutive segments beginning at segment ``start``."""
        return (
            start + length
        ) * self.bits // self.segments - start * self.bits // self.segments

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in the first ``length`` segments of a chain."""
        return length * self.max_distance // self.segments

    def key_bits(self, start: int) -> int:
        """Return the number of leading bits of a chain that must match exactly."""
        return self.chain_bits(start, 2)

    def remainder(self) -> Ring:
        """Return the ring over the bits that remain after removing the key."""
        return Ring(
            self.bits - min(map(self.key_bits, range(self.segments))), self.max_distance
        )

    def turn(self, value: Column, start: int) -> Column:
        """Rotate ``value`` so that segment ``start`` occupies the lowest bits."""
        shift = self.chain_bits(0, start)
        wrapped = shiftleft(value.bitwiseAND((1 << shift) - 1), self.bits - shift)
        return shiftrightunsigned(value, shift).bitwiseOR(wrapped)


def find_hamming_edges(
    fingerprints_df: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges ``low < high`` that connect exactly the fingerprints transitively within ``max_distance`` bits.

    The input must be a materialized table of distinct 64-bit ``fingerprint`` values. Each bucket emits a spanning
    forest instead of all matching pairs. A bucket larger than ``bucket_size`` is split recursively on its non-key
    bits, until it is small enough or too few bits remain for it to be large; splitting preserves connectivity.
    """
    if not 0 <= max_distance <= 10:
        raise ValueError("The distance must be between 0 and 10 bits.")
    if max_distance == 0:
        return fingerprints_df.selectExpr(
            "fingerprint as low", "fingerprint as high"
        ).limit(0)
    df = fingerprints_df.select(
        "fingerprint", lit(0).alias("bucket"), col("fingerprint").alias("open_bits")
    )
    ring, bucket_dfs = Ring(64, max_distance), []
    while True:
        chains_df = _explode_chains(df, ring)
        size_limit = bucket_size if ring.remainder() != ring else 2**62
        oversized = (
            chains_df.groupBy("bucket")
            .count()
            .where(col("count") > size_limit)
            .select("bucket")
        )
        oversized = Lookup(
            compact_partitions(oversized, df.count() * ring.segments // size_limit),
            ["bucket"],
        )
        bucket_dfs.append(
            _group_into_buckets(oversized.join(chains_df, "left_anti"), ring)
        )
        if not oversized.size:
            return _find_bucket_edges(reduce(DataFrame.union, bucket_dfs), max_distance)
        df = materialize(oversized.join(chains_df, "left_semi").select(*df.columns))
        ring = ring.remainder()


def _explode_chains(df: DataFrame, ring: Ring) -> DataFrame:
    """Explode each fingerprint into one row per chain, bucketed by parent bucket, chain start and chain key."""

    def build_chain(start: int) -> Column:
        rotated = ring.turn(col("open_bits"), start)
        key_bits = ring.key_bits(start)
        return struct(
            xxhash64(
                "bucket", lit(start), rotated.bitwiseAND((1 << key_bits) - 1)
            ).alias("bucket"),
            lit(start).alias("start"),
            rotated.alias("turned"),
            shiftrightunsigned(rotated, key_bits).alias("open_bits"),
        )

    return df.select(
        "fingerprint", inline(array(*map(build_chain, range(ring.segments))))
    )


def _group_into_buckets(chains_df: DataFrame, ring: Ring) -> DataFrame:
    members = collect_list(struct("fingerprint", "start", "turned")).alias("members")
    buckets_df = chains_df.groupBy("bucket").agg(members).where(size("members") > 1)
    return buckets_df.select(lit(ring.bits).alias("bits"), "members")


def _find_bucket_edges(buckets_df: DataFrame, max_distance: int) -> DataFrame:
    """Find edges for the buckets of all rings in one ``mapInArrow`` call, so each task needs only one Python worker."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit_widths = batch["bits"].to_numpy()
            for width in np.unique(bit_widths).tolist():
                yield from _build_spanning_edges(
                    batch["members"].filter(bit_widths == width),
                    Ring(width, max_distance),
                )

    return buckets_df.mapInArrow(find_edges, "low bigint, high bigint")


def _build_spanning_edges(
    buckets: pa.ListArray, ring: Ring
) -> Iterator[pa.RecordBatch]:
    sizes = buckets.value_lengths().to_numpy()
    for chunk in chunk_by_size(sizes, _FINGERPRINT_BATCH_SIZE):
        fingerprints, starts, rotated = (
            field.to_numpy() for field in buckets[chunk].flatten().flatten()
        )
        roots = _find_component_roots(
            len(fingerprints),
            *_find_close_pairs(sizes[chunk], fingerprints, starts, rotated, ring),
        )
        low, high = np.sort([fingerprints, fingerprints[roots]], axis=0)
        yield pa.record_batch({"low": low[low < high], "high": high[low < high]})


def filter_by_chain_thresholds(
    differences: np.ndarray, starts: np.ndarray, ring: Ring
) -> np.ndarray:
    """Return the indices of the rotated XOR differences that meet the threshold for every proper chain prefix."""
    candidates = np.arange(len(differences))
    for length in range(3, ring.segments):
        masks = np.array(
            [
                (1 << ring.chain_bits(start, length)) - 1
                for start in range(ring.segments)
            ],
            np.uint64,
        )
        candidates = candidates[
            np.bitwise_count(differences[candidates] & masks[starts[candidates]])
            <= ring.budget(length)
        ]
    return candidates


def _find_close_pairs(
    sizes: np.ndarray,
    fingerprints: np.ndarray,
    starts: np.ndarray,
    rotated: np.ndarray,
    ring: Ring,
) -> tuple[np.ndarray, np.ndarray]:
    """Return same-bucket pairs that pass the chain filter and distance check, as indices into the flattened buckets."""
    fingerprints = fingerprints.view(np.uint64)
    rotated = rotated.view(np.uint64)
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    indices = np.arange(len(fingerprints))
    pairs = []
    for offset in range(1, sizes.max()):
        indices = indices[indices + offset < bucket_ends[indices]]
        candidates = indices[
            filter_by_chain_thresholds(
                rotated[indices] ^ rotated[indices + offset], starts[indices], ring
            )
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= ring.max_distance
        ]
        pairs.append([matches, matches + offset])
    return tuple(np.concatenate(pairs, axis=1))


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's connected component, given the edges ``(left, right)``."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
