"""Pack document pieces into training sequences with best-fit vector bin packing (Panigrahy et al., 2011).

A piece consumes three resources: its tokens, one document slot, and the square of its length, which is its attention
cost when cross-document attention is masked. Pieces are processed longest first, and each is assigned to the
best-fitting sequence that has enough remaining capacity for all three.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sparksignal.llm.columns import unwrap_rows, wrap_rows
from sparksignal.operators.keyed import Lookup
from sparksignal.runtime import materialize, get_shuffle_partition_count

PIECES_PER_GROUP = 16_384


@dataclass(frozen=True)
class PackingConfig:
    """Per-sequence capacities and the best-fit heuristic. An unset capacity adds no constraint beyond ``max_tokens``.

    With each resource normalised by its capacity, ``residual_norm`` picks the sequence with the smallest weighted sum
    of squared residuals, and ``dot_product`` the one whose load has the largest weighted dot product with the piece.
    ``weights`` apply to tokens, documents and attention, in that order.
    """

    max_tokens: int
    max_documents: int | None = None
    max_attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: Literal["residual_norm", "dot_product"] = "residual_norm"

    def __post_init__(self):
        if self.rule not in ("residual_norm", "dot_product") or self.capacity.min() < 1:
            raise ValueError(
                "Capacities must be positive, and the rule residual_norm or dot_product."
            )

    @property
    def capacity(self) -> np.ndarray:
        """The token, document and attention limits of one sequence."""
        document_limit = (
            self.max_tokens if self.max_documents is None else self.max_documents
        )
        attention_limit = (
            self.max_tokens**2 if self.max_attention is None else self.max_attention
        )
        return np.array([self.max_tokens, document_limit, attention_limit])

    @property
    def longest_piece(self) -> int:
        """The maximum piece length that fits in an empty sequence. Longer documents must be split."""
        return min(self.max_tokens, math.isqrt(self.capacity[2]))

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's zero-based sequence index and token offset. ``lengths`` must be sorted descending."""
        if len(lengths) and lengths[0] > self.longest_piece:
            raise ValueError(
                f"A piece of {lengths[0]} tokens fits no sequence; cut at {self.longest_piece}."
            )
        capacity = self.capacity
        scale = np.array(self.weights) / capacity.astype(float) ** 2
        demands = np.column_stack([lengths, np.ones_like(lengths), lengths**2])
        remaining = np.asfortranarray(np.tile(capacity, (len(lengths), 1)))
        sequence_indices = np.arange(len(lengths))
        offsets = np.zeros(len(lengths), np.int64)

        # Two pieces longer than half the token limit cannot share a sequence, so each starts a new one.
        num_sequences = np.count_nonzero(2 * lengths > self.max_tokens)
        remaining[:num_sequences] -= demands[:num_sequences]
        for i in range(num_sequences, len(lengths)):
            demand = demands[i]
            candidates = np.flatnonzero(remaining[:num_sequences, 0] >= demand[0])
            candidates = candidates[
                (remaining[candidates, 1] >= demand[1])
                & (remaining[candidates, 2] >= demand[2])
            ]
            if not len(candidates):
                chosen = num_sequences
                num_sequences = num_sequences + 1
            elif self.rule == "residual_norm":
                chosen = candidates[
                    (
                        (remaining[candidates] - demand.astype(float)) ** 2 @ scale
                    ).argmin()
                ]
            else:
                chosen = candidates[
                    ((capacity - remaining[candidates]) @ (demand * scale)).argmax()
                ]
            sequence_indices[i], offsets[i] = (
                chosen,
                self.max_tokens - remaining[chosen, 0],
            )
            remaining[chosen] -= demand
        return sequence_indices, offsets


def pack_pieces(
    pieces_df: DataFrame,
    config: PackingConfig,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to pieces that have a ``doc_id``, ``piece`` and ``length``.

    Pieces are hash-partitioned into groups of about ``pieces_per_group``, each with a representative sample of
    lengths, and the groups are packed in parallel. Length ties are broken by a hash of id and piece, so reruns are
    reproducible. Duplicate rows and null ids are packed normally, a null length is treated as 0, and empty input
    returns no rows.
    """
    length = coalesce(col("length").cast("long"), lit(0))
    df = wrap_rows(
        pieces_df,
        length=length,
        key=xxhash64("doc_id", "piece"),
        serial=monotonically_increasing_id(),
    )
    df = materialize(df)
    num_groups = max(1, math.ceil(df.count() / pieces_per_group))
    # Hot keys would skew a group, so distribute their rows by the materialized serial number instead.
    hot_keys = Lookup(
        df.groupBy("key").count().where(col("count") > max(pieces_per_group // 64, 8)),
        ["key"],
    )
    group_hash = when(isnull("count"), col("key")).otherwise(xxhash64("serial"))
    df = hot_keys.join(df, "left").select(
        "row", "length", "key", pmod(group_hash, lit(num_groups)).alias("group")
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("key", "ascending")])
        sequence_indices, offsets = config.place(group["length"].to_numpy())
        sequence_ids = sequence_indices * num_groups + group["group"][0].as_py()
        return pa.table(
            {"row": group["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = df.select("row").schema.add("sequence_id", "long").add("offset", "long")
    partitioned_df = df.repartition(
        min(num_groups, get_shuffle_partition_count(pieces_df.sparkSession)), "group"
    )
    return unwrap_rows(
        partitioned_df.groupBy("group").applyInArrow(pack_group, schema),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces and their ``ids`` into one row per sequence: ``sequence_id, ids, doc_ids, lengths``."""
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
