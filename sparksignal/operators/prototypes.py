"""Prototype-based clustering of paths under dynamic time warping.

Prototypes are selected one at a time, each step taking the candidate that most reduces the total cost. This is the
greedy initialisation of k-medoids, and it achieves at least 1 - 1/e of the optimal gain over the same candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, col, get, lit, row_number, size, xxhash64

from sparksignal.functions.distances import DynamicTimeWarping
from sparksignal.operators.matching import (
    SearchSpec,
    prepare_shapes,
    find_nearest_matches,
)
from sparksignal.operators.splits import SEED
from sparksignal.runtime import materialize, drop_materialized

# Shorter paths have too few points to form a meaningful shape.
MIN_POINTS = 8
CANDIDATES_PER_PROTOTYPE = 12
# Fit scores are scaled by this factor and rounded to integers, so their sums don't depend on row order.
_FIT_QUANTIZATION_SCALE = 10_000


def choose_prototypes(
    paths: DataFrame, count: int, measure: DynamicTimeWarping
) -> DataFrame:
    """Return the ``path_id`` and ``points`` of ``count`` representative paths, or of all eligible paths if fewer.

    Expects valid paths. Candidates are sampled by id hash, twelve per prototype, and scored against every path. A
    path's cost is its distance per point to the nearest prototype, capped at 1.
    """
    sample_hash = xxhash64(lit(SEED), "path_id")
    sampled_df = (
        paths.where(size("points") >= MIN_POINTS)
        .orderBy(sample_hash)
        .limit(count * CANDIDATES_PER_PROTOTYPE)
    )
    candidate_idx = (row_number().over(Window.orderBy(sample_hash)) - 1).alias("label")
    candidates = materialize(sampled_df.select("path_id", "points", candidate_idx))
    num_candidates = candidates.count()
    if num_candidates <= count:
        return candidates.drop("label")

    scores_df = materialize(
        _compute_fit_scores(paths, candidates, num_candidates, measure)
    )
    selected_indices = []
    for _ in range(count):
        totals = _sum_fit_scores(scores_df, selected_indices, num_candidates)
        totals[selected_indices] = -1
        selected_indices.append(int(totals.argmax()))
    drop_materialized(scores_df)
    return candidates.where(col("label").isin(selected_indices)).drop("label")


def assign_to_prototypes(
    paths: DataFrame, prototypes: DataFrame, measure: DynamicTimeWarping
) -> DataFrame:
    """Return each path's ``is_prototype`` flag and its nearest ``prototype_id`` and ``distance`` (NULL if no match)."""
    shapes = prepare_shapes(prototypes.withColumn("label", lit(0)), "path_id")
    matches_df = find_nearest_matches(
        paths.select("path_id", "points"),
        shapes,
        SearchSpec({"nearest": measure}, nearest=1),
    )
    prototype_ids = [row.path_id for row in prototypes.select("path_id").collect()]
    nearest = get("nearest", 0)
    return matches_df.select(
        "path_id",
        col("path_id").isin(prototype_ids).alias("is_prototype"),
        nearest["match_id"].alias("prototype_id"),
        nearest["distance"].alias("distance"),
    )


def _compute_fit_scores(
    paths: DataFrame,
    candidates: DataFrame,
    num_candidates: int,
    measure: DynamicTimeWarping,
) -> DataFrame:
    """Compute each path's fit score (1 - cost) for every candidate, packed as int16 values in candidate order."""
    paths = paths.select("path_id", size("points").alias("n"), "points")
    matches_df = find_nearest_matches(
        paths,
        prepare_shapes(candidates, "path_id"),
        SearchSpec({"matches": measure}, nearest=num_candidates),
    )

    def pack_scores(lengths, candidate_indices, distances):
        path_idx = pc.list_parent_indices(candidate_indices).to_numpy()
        costs = np.fmin(
            distances.flatten().to_numpy() / lengths.to_numpy()[path_idx], 1
        )
        scores = np.zeros((len(lengths), num_candidates), np.int16)
        scores[path_idx, candidate_indices.flatten().to_numpy()] = np.rint(
            (1 - costs) * _FIT_QUANTIZATION_SCALE
        )
        return pa.array([row.tobytes() for row in scores], pa.binary())

    return matches_df.select(
        arrow_udf(pack_scores, "binary")(
            "n", "matches.match_label", "matches.distance"
        ).alias("fits")
    )


def _sum_fit_scores(
    scores_df: DataFrame, selected_indices: list[int], num_candidates: int
) -> np.ndarray:
    """Return, for each candidate, the total fit score over all paths if it were added to the selected prototypes."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_candidates, np.int64)
        for batch in batches:
            scores = np.frombuffer(
                b"".join(batch["fits"].to_numpy(zero_copy_only=False)), np.int16
            ).reshape(-1, num_candidates)
            totals += np.maximum(
                scores,
                scores[:, selected_indices].max(axis=1, keepdims=True, initial=0),
            ).sum(axis=0)
        yield pa.record_batch({"number": np.arange(num_candidates), "total": totals})

    totals = (
        scores_df.mapInArrow(sum_partition, "number bigint, total bigint")
        .groupBy("number")
        .sum("total")
    )
    return np.array([total for _, total in sorted(totals.collect())])
