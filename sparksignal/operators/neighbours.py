"""Approximate nearest neighbours under dynamic time warping, for two datasets that are both too large to broadcast.

Sequences of similar length are reduced to low-dimensional sketches and sorted along a space-filling curve, so that
similar ones end up close together (Chan, 1998; Tao et al., 2009). The sorted shapes are partitioned into equal-sized
cells, and each path is searched exactly within its cell. Using several randomly rotated curves recovers neighbours
that a single curve separates. The cost per path is independent of the size of either dataset.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log,
    percentile_approx,
    posexplode,
    size,
)

from sparksignal.functions.arrays import group_by_length, to_list_array, to_matrix
from sparksignal.functions.distances import DynamicTimeWarping
from sparksignal.operators.matching import (
    POINTS_PER_PAGE,
    PATHS_PER_CHUNK,
    SearchSpec,
    merge_nearest_matches,
    search_in_tiles,
)
from sparksignal.operators.series import Series
from sparksignal.operators.splits import SEED
from sparksignal.runtime import broadcast_if_small, checkpoint, materialize

_SKETCH_SIZE = 8
_BITS_PER_AXIS = 6
# Maximum ratio of the longest to the shortest sequence in one length bucket (``_stretch``) of a curve.
_LENGTH_RATIO = 1.3


def approximate_neighbours(
    paths: DataFrame,
    shapes: DataFrame,
    measure: DynamicTimeWarping = DynamicTimeWarping(),
    curves: int = 4,
    cell_size: int = 256,
) -> DataFrame:
    """Return ``matches`` for each ``(path_id, points)``: an approximate nearest shape and its exact distance.

    Paths whose cells contain no shape of comparable length fall back to an exact search, so the array is empty
    only if no shape is at a finite distance.
    """
    spec = SearchSpec({"matches": measure}, nearest=1)
    cells = materialize(
        _assign_cells(paths, shapes, curves, cell_size).withColumn("_pages", lit(1))
    )
    path_cells = (
        cells.where("not is_shape").drop("is_shape").withColumnRenamed("id", "path_id")
    )
    paths_with_cells = paths.join(path_cells, "path_id")
    shapes_with_cells = shapes.join(
        cells.where("is_shape").withColumnRenamed("id", "match_id"), "match_id"
    )
    matches_df = search_in_tiles(
        paths_with_cells, shapes_with_cells, spec, ["_curve", "_stretch", "_cell"]
    )
    matches_df = checkpoint(merge_nearest_matches(matches_df, spec))
    unmatched_df = paths.join(
        matches_df.where("size(matches) = 0"), "path_id", "left_semi"
    )
    fallback_df = _search_by_length(unmatched_df, shapes, spec, measure)
    return (
        matches_df
        if fallback_df is None
        else merge_nearest_matches(matches_df.unionByName(fallback_df), spec)
    )


def _assign_cells(
    paths: DataFrame, shapes: DataFrame, curves: int, cell_size: int
) -> DataFrame:
    """Assign each sequence a cell per curve, with the cell's path chunk count ``_pieces``. Drop cells without paths."""
    sequences = paths.select(
        col("path_id").alias("id"), lit(False).alias("is_shape"), "points"
    ).union(shapes.select("match_id", lit(True), "points"))
    sketch = arrow_udf(_compute_dct_sketches, "array<double>")("points")
    sketches = materialize(
        sequences.select(
            "id", "is_shape", size("points").alias("n"), sketch.alias("sketch")
        )
    )
    positions = sketches.select(
        "*", posexplode(_z_order_positions(sketches, curves)).alias("_curve", "place")
    ).select(
        "_curve",
        floor(log(_LENGTH_RATIO, "n") + col("_curve") / curves).alias("_stretch"),
        # Sort paths after shapes at the same position, so a path shares a cell with an identical shape.
        expr("2 * place + int(not is_shape) as place"),
        "id",
        "is_shape",
    )
    shape_count = (F.sum, col("is_shape").cast("int"))
    cell_id = expr(
        f"greatest(passed - 1, 0) div greatest(ceil(shapes / greatest(ceil(shapes / {cell_size}), 1)), 1)"
    )
    return (
        Series.of(materialize(positions), ["_curve", "_stretch"], ["place", "id"])
        .accumulate({"passed": shape_count}, {"shapes": shape_count})
        .with_columns({"_cell": cell_id})
        .regroup(["_curve", "_stretch", "_cell"])
        .accumulate(overall={"paths": (F.sum, expr("int(not is_shape)"))})
        .rows("is_shape", ceil(col("paths") / PATHS_PER_CHUNK).alias("_pieces"))
        .where("_pieces > 0")
        .drop("place")
    )


def _compute_dct_sketches(points):
    """Return the leading discrete cosine transform coefficients of each sequence, normalised by its length."""
    sketches = np.empty((len(points), _SKETCH_SIZE))
    for row_indices, matrix in group_by_length(points):
        times = (np.arange(matrix.shape[1]) + 0.5) / matrix.shape[1]
        sketches[row_indices] = matrix @ (
            np.cos(np.pi * np.outer(times, np.arange(_SKETCH_SIZE))) / matrix.shape[1]
        )
    return to_list_array(sketches)


def _z_order_positions(sketches: DataFrame, curves: int) -> Column:
    """Return an array of each sketch's position per Z-order curve, on a grid fitted to the sketches' quartiles."""
    quartiles = [
        percentile_approx(col("sketch")[axis], [0.25, 0.5, 0.75])
        for axis in range(_SKETCH_SIZE)
    ]
    q1, median, q3 = np.array(
        [values or [0.0] * 3 for values in sketches.agg(*quartiles).first()]
    ).T
    scale = np.linalg.norm(q3 - q1) / 4 or 1.0
    rng = np.random.default_rng(SEED)
    rotations = np.linalg.qr(rng.normal(size=(curves, _SKETCH_SIZE, _SKETCH_SIZE))).Q
    shifts = rng.uniform(-0.3, 0.3, (curves, 1, _SKETCH_SIZE))

    def encode_z_order(batch):
        rotated = np.nan_to_num(
            (to_matrix(batch, _SKETCH_SIZE) - median) / scale @ rotations + shifts
        )
        grid_coords = (
            ((np.arctan(rotated) / np.pi + 0.5) * 2**_BITS_PER_AXIS)
            .astype(np.int64)
            .clip(0, 2**_BITS_PER_AXIS - 1)
        )
        axis = np.arange(_SKETCH_SIZE)
        interleaved = sum(
            ((grid_coords >> bit) & 1) << (bit * _SKETCH_SIZE + axis)
            for bit in range(_BITS_PER_AXIS)
        )
        return to_list_array(interleaved.sum(axis=2).T)

    return arrow_udf(encode_z_order, "array<bigint>")("sketch")


def _search_by_length(
    paths: DataFrame, shapes: DataFrame, spec: SearchSpec, measure: DynamicTimeWarping
) -> DataFrame | None:
    """Compare paths with all shapes of comparable length. Return ``None`` if there are no such pairs."""
    paths = paths.withColumn("_n", size("points"))
    radius_sql = f"int(_n * {measure.billionths}L div {10**9})"
    shape_counts = shapes.groupBy(size("points").alias("_m")).count()
    length_pairs = checkpoint(
        paths.groupBy("_n")
        .agg(ceil(count("*") / PATHS_PER_CHUNK).alias("_pieces"))
        .where(expr(f"{radius_sql} > 0") | lit(measure.symmetric))
        .withColumn(
            "_m", explode(expr(f"sequence(_n - {radius_sql}, _n + {radius_sql})"))
        )
        .join(shape_counts, "_m")
        .select(
            "_n",
            "_m",
            "_pieces",
            ceil(col("count") * col("_m") / POINTS_PER_PAGE).alias("_pages"),
        )
    )
    num_pairs = length_pairs.count()
    if num_pairs == 0:
        return None
    length_pairs = broadcast_if_small(length_pairs, num_pairs)
    shapes = shapes.withColumn("_m", size("points"))
    return search_in_tiles(
        paths.join(length_pairs, "_n"),
        shapes.join(length_pairs, "_m"),
        spec,
        ["_n", "_m"],
    )
