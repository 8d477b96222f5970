"""Exact nearest-neighbour and range search of paths against labelled shapes.

``paths`` has valid ``points``, and its other columns must form a unique key. ``shapes`` has ``match_id``,
``match_label`` and valid ``points``. The cross join is never materialised: each task takes a batch of paths and a
bounded page of shapes, prunes pairs by length or lower bound, and emits only the matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    inline,
    lit,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from sparksignal.functions.arrays import LengthGroup, group_by_length
from sparksignal.functions.distances import DistanceMeasure, batch_slices
from sparksignal.operators.sequences import filter_valid_sequences
from sparksignal.runtime import materialize, get_shuffle_partition_count

_MATCHES_SCHEMA = "array<struct<distance: double, match_id: bigint, match_label: int>>"
# Shape tables with at most this many points in total are broadcast. Larger ones are split into pages of this size.
POINTS_PER_PAGE = 250_000
# Number of paths compared with a page in one task.
PATHS_PER_CHUNK = 2_000
# A lower bound is summed in a different order from the distance, so it may exceed it by floating-point error.
_BOUND_TOLERANCE_FACTOR = 1 + 1e-9
_EMPTY_MATCHES = np.empty((3, 0))


def prepare_shapes(df: DataFrame, id_col: str) -> DataFrame:
    """Filter a table with ``points`` and ``label`` to valid sequences and rename columns to the ``shapes`` schema."""
    return filter_valid_sequences(df).select(
        col(id_col).alias("match_id"), col("label").alias("match_label"), "points"
    )


@dataclass(frozen=True)
class SearchSpec:
    """Search criteria: keep up to ``nearest`` shapes per path and named measure, at a maximum distance ``within``."""

    measures: Mapping[str, DistanceMeasure]
    nearest: int | None = None
    within: float = math.inf

    def schema(self, paths: DataFrame) -> StructType:
        """Return the output schema: the path key columns, then one array of matches per measure."""
        key_fields = [
            field
            for field in paths.schema
            if field.name != "points" and not field.name.startswith("_")
        ]
        return StructType(
            [
                *key_fields,
                *(
                    StructField(name, StructType.fromDDL(_MATCHES_SCHEMA))
                    for name in self.measures
                ),
            ]
        )

    def run(self, paths: pa.Table, shapes: pa.Table) -> pa.Table:
        """Add each measure's matches to ``paths``, ordered by distance and then id."""
        shapes = shapes.sort_by("match_id")
        path_groups = group_by_length(paths["points"])
        shape_groups = group_by_length(shapes["points"])
        for name, measure in self.measures.items():
            hits = [
                batch_hits
                for group in path_groups
                for batch_hits in self._hits(measure, group, shape_groups)
            ]
            paths = paths.append_column(
                name,
                self._match_lists(
                    np.hstack([_EMPTY_MATCHES, *hits]), len(paths), shapes
                ),
            )
        return paths

    def _match_lists(
        self, hits: np.ndarray, num_paths: int, shapes: pa.Table
    ) -> pa.ListArray:
        """Group hits into one sorted list per path, truncated to ``nearest`` matches if set."""
        shape_idx, distances, path_idx = hits[:, np.lexsort(hits)]
        is_top_k = np.arange(len(path_idx)) - np.searchsorted(path_idx, path_idx) < (
            self.nearest or math.inf
        )
        matched = shapes.select(["match_id", "match_label"]).take(
            shape_idx[is_top_k].astype(int)
        )
        fields = [
            pa.array(distances[is_top_k]),
            *(column.combine_chunks() for column in matched.columns),
        ]
        offsets = np.searchsorted(path_idx[is_top_k], np.arange(num_paths + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets,
            pa.StructArray.from_arrays(fields, ["distance", *matched.column_names]),
        )

    def _hits(
        self,
        measure: DistanceMeasure,
        path_group: LengthGroup,
        shape_groups: list[LengthGroup],
    ) -> Iterator[np.ndarray]:
        """Yield matches for equal-length paths as matrices with three rows: shape index, distance and path index."""
        path_rows, paths = path_group
        groups = [
            group
            for group in shape_groups
            if measure.comparable(paths.shape[1], group.matrix.shape[1])
        ]
        if not groups:
            return
        shape_rows = np.concatenate([rows for rows, _ in groups])
        matrices = [matrix for _, matrix in groups]
        lengths = np.concatenate([np.full(*matrix.shape) for matrix in matrices])
        padded = np.concatenate(
            [
                np.pad(matrix, ((0, 0), (0, lengths[-1] - matrix.shape[1])))
                for matrix in matrices
            ]
        )

        for path_slice in batch_slices(len(paths), len(padded)):
            bounds = (
                measure.lower_bounds(paths[path_slice], matrices)
                / _BOUND_TOLERANCE_FACTOR
            )
            distances = np.full(bounds.shape, np.inf)
            max_distance = self.within
            # Evaluate the shapes with the smallest lower bounds first; their distances prune most of the rest.
            for max_bound in (self._kth(bounds), np.inf):
                path_idx, shape_idx = np.nonzero(
                    (bounds <= np.minimum(max_bound, max_distance))
                    & np.isinf(distances)
                )
                for pair_slice in batch_slices(len(path_idx), paths.shape[1]):
                    i, j = path_idx[pair_slice], shape_idx[pair_slice]
                    distances[i, j] = measure.distances(
                        paths[path_slice][i], padded[j], lengths[j]
                    )
                max_distance = np.minimum(max_distance, self._kth(distances))
            path_idx, shape_idx = np.nonzero(
                np.isfinite(distances) & (distances <= max_distance)
            )
            yield np.stack(
                [
                    shape_rows[shape_idx],
                    distances[path_idx, shape_idx],
                    path_rows[path_slice][path_idx],
                ]
            )

    def _kth(self, values: np.ndarray) -> np.ndarray | float:
        """Return the k-th smallest value per row (k = ``nearest``), or infinity if k is unset or out of range."""
        if self.nearest is None or self.nearest > values.shape[1]:
            return np.inf
        return np.partition(values, self.nearest - 1, axis=1)[:, [self.nearest - 1]]


def search_in_tiles(
    paths: DataFrame, shapes: DataFrame, spec: SearchSpec, cell_cols: Sequence[str] = ()
) -> DataFrame:
    """Match paths to shapes with the same ``cell_cols``, returning one row per path and page of shapes.

    Both inputs need ``_pieces`` and ``_pages``, the number of hash buckets for their cell's paths and shapes.
    Each (piece, page) pair is a separate cogroup, so every group fits in a task regardless of the cell's size.
    """
    schema = spec.schema(paths)
    path_keys = [name for name in schema.names if name not in spec.measures]
    tile_keys = [*cell_cols, "_piece", "_page"]
    num_partitions = get_shuffle_partition_count(paths.sparkSession)

    def group_by_tile(
        df: DataFrame, hash_cols: Sequence[str], bucket_col: str, replica_col: str
    ):
        df = df.withColumn(bucket_col, pmod(xxhash64(*hash_cols), f"{bucket_col}s"))
        df = df.withColumn(
            replica_col, explode(expr(f"sequence(0L, {replica_col}s - 1)"))
        )
        return (
            df.select(*[col(name).alias(name) for name in df.columns])
            .repartition(num_partitions, *tile_keys)
            .groupBy(*tile_keys)
        )

    tiles = group_by_tile(paths, path_keys, "_piece", "_page").cogroup(
        group_by_tile(shapes, ["match_id"], "_page", "_piece")
    )
    return tiles.applyInArrow(
        lambda path_chunk, page: spec.run(path_chunk, page).select(schema.names), schema
    )


def merge_nearest_matches(matches_df: DataFrame, spec: SearchSpec) -> DataFrame:
    """Merge partial results into one row per path, keeping the nearest distinct matches for each measure."""
    top_k_aggs = [
        F.slice(
            array_distinct(sort_array(flatten(collect_list(name)))), 1, spec.nearest
        ).alias(name)
        for name in spec.measures
    ]
    return matches_df.groupBy(
        *[name for name in matches_df.columns if name not in spec.measures]
    ).agg(*top_k_aggs)


def _search(
    paths: DataFrame, shapes: DataFrame, spec: SearchSpec, points_per_page: int
) -> tuple[DataFrame, bool]:
    """Return the matches and whether they span multiple pages. A single page is broadcast to avoid a shuffle."""
    num_pages = math.ceil(
        (shapes.agg(F.sum(size("points"))).first()[0] or 0) / points_per_page
    )
    if num_pages > 1:
        paths = materialize(paths)
        bucket_counts = {
            "_pieces": lit(max(1, math.ceil(paths.count() / PATHS_PER_CHUNK))),
            "_pages": lit(num_pages),
        }
        return (
            search_in_tiles(
                paths.withColumns(bucket_counts),
                shapes.withColumns(bucket_counts),
                spec,
            ),
            True,
        )

    broadcast_shapes = paths.sparkSession.sparkContext.broadcast(shapes.toArrow())
    schema = spec.schema(paths)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from spec.run(pa.table(batch), broadcast_shapes.value).select(
                schema.names
            ).to_batches()

    return paths.mapInArrow(search_partition, schema), False


def find_nearest_matches(
    paths: DataFrame,
    shapes: DataFrame,
    spec: SearchSpec,
    points_per_page: int = POINTS_PER_PAGE,
) -> DataFrame:
    """Return one row per path, with a possibly empty array of up to ``spec.nearest`` matches for each measure."""
    matches_df, is_paged = _search(paths, shapes, spec, points_per_page)
    return merge_nearest_matches(matches_df, spec) if is_paged else matches_df


def distance_join(
    paths: DataFrame,
    shapes: DataFrame,
    measure: DistanceMeasure,
    max_distance: float = math.inf,
    points_per_page: int = POINTS_PER_PAGE,
) -> DataFrame:
    """Return each path-shape pair with a finite ``distance`` of at most ``max_distance``, and its per-path ``rank``."""
    matches_df, is_paged = _search(
        paths,
        shapes,
        SearchSpec({"matches": measure}, within=max_distance),
        points_per_page,
    )
    path_keys = matches_df.columns[:-1]
    pairs = matches_df.select(*path_keys, posexplode("matches")).select(
        *path_keys, "col.*", expr("pos + 1 as rank")
    )
    rank_across_pages = row_number().over(
        Window.partitionBy(*path_keys).orderBy("distance", "match_id")
    )
    return pairs.withColumn("rank", rank_across_pages) if is_paged else pairs


def majority_label(matches: Column) -> Column:
    """Return the most frequent label in an array of matches, or NULL if it is empty. Ties go to the lowest label."""
    labels = matches["match_label"]

    def build_sort_key(label: Column) -> Column:
        return struct(
            (-size(F.filter(labels, lambda other: other == label))).alias("behind"),
            label.alias("label"),
        )

    return array_min(transform(labels, build_sort_key))["label"]


def compare_measures(
    paths: DataFrame, shapes: DataFrame, measures: Mapping[str, DistanceMeasure]
) -> DataFrame:
    """Return match counts and nearest-neighbour classification accuracy on labelled paths for each ``method``."""
    matches_df = find_nearest_matches(
        paths.where("label is not null"), shapes, SearchSpec(measures, nearest=1)
    )
    count_exprs = [
        f"""struct('{name}' as method, count(*) as n_paths, count_if(size(`{name}`) > 0) as n_matched,
                   count_if(get(`{name}`, 0).match_label = label) as n_correct)"""
        for name in measures
    ]
    counts_df = matches_df.agg(
        expr(f"array({', '.join(count_exprs)}) as tallies")
    ).select(inline("tallies"))
    return counts_df.withColumn("accuracy", try_divide("n_correct", "n_matched"))
