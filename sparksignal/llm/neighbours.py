"""Approximate nearest neighbour search using shifted Hilbert curves (Liao, Lopez and Leutenegger, ICDE 2001).

Vectors are range-partitioned and sorted along each of several curves, then split into pages. Each query scans the
pages within a window around its position, and the candidates from all curves are merged and ranked by exact distance.

The required window size depends on the data, so it is estimated by running a few probe queries by brute force and
choosing the smallest window that reaches the target recall.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    floor,
    forall,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    percentile,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    zip_with,
)

from sparksignal.functions.arrays import to_matrix
from sparksignal.llm.columns import uniform
from sparksignal.llm.hilbert import ShiftedCurves
from sparksignal.llm.salting import salt_hot_keys
from sparksignal.runtime import (
    materialize,
    drop_materialized,
    get_shuffle_partition_count,
)

_NEIGHBOURS_SCHEMA = "query_id bigint, vec_id bigint, distance double"
_DISTANCE_BATCH_SIZE = 1 << 16

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CurveSearchConfig:
    """Configuration for the approximate nearest neighbour search.

    Each of the ``curves`` spans ``axes`` projected dimensions, with scaling fitted on at most ``fit_vectors`` vectors.
    The window is sized to reach the target ``recall`` on a sample of at most ``probe_queries`` queries. More curves
    allow smaller windows, but every vector is shuffled once per curve.
    """

    curves: int = 16
    axes: int = 12
    recall: float = 0.95
    page_vectors: int = 1024
    fit_vectors: int = 4096
    probe_queries: int = 256
    seed: int = 42


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 10,
    search: CurveSearchConfig = CurveSearchConfig(),
) -> DataFrame:
    """Find the ``count`` approximate nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. The result has ``query_id``, a
    one-based ``rank``, ``vec_id`` and the Euclidean ``distance``, computed in double precision on the input vectors.
    A query never matches its own ID, ties go to the smaller ID, and all vectors are returned if there are fewer than
    ``count``. A duplicate ID appears once, at its minimum distance.

    Rows are skipped if the ID or vector is null, or if the vector is all zeros, contains a null or non-finite value,
    or doesn't have the most common dimension. If either input has no valid rows, the result is empty.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    modal_dim_row = (
        vectors.groupBy(size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    has_expected_dim = size("vector") == (
        modal_dim_row["length"] if modal_dim_row else 0
    )
    points = vectors.withColumn("indexed", lit(True)).union(
        queries.withColumn("indexed", lit(False))
    )
    points = materialize(
        points.where(has_expected_dim)
        .distinct()
        .withColumn("point", monotonically_increasing_id())
    )

    probes = _sample_points(
        points.where("NOT indexed"), search.probe_queries, search.seed
    )
    if not len(probes):
        return _select_top_k(
            points.sparkSession.createDataFrame([], _NEIGHBOURS_SCHEMA), count
        )
    sample = _to_vector_matrix(
        _sample_points(points.where("indexed"), search.fit_vectors, search.seed)
    )
    positioned_points, num_vectors = _add_curve_positions(
        points, ShiftedCurves.fit(sample, search.curves, search.axes, search.seed)
    )
    drop_materialized(points)
    window_size = _estimate_window_size(positioned_points, probes, count, search.recall)
    _log.info(
        "Searching %d of %d places on either side along %d curves.",
        window_size,
        num_vectors,
        search.curves,
    )
    return _select_top_k(
        _search_pages(positioned_points, window_size, num_vectors, count, search), count
    )


def find_exact_neighbours(
    vectors: DataFrame, queries: pa.Table, count: int
) -> DataFrame:
    """Find the exact neighbours of a few queries in one scan. Both inputs need an ``id`` and a valid ``vector``."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rerank(queries, pa.table(batch), count).to_batches()

    return _select_top_k(
        vectors.select("id", "vector").mapInArrow(scan_batches, _NEIGHBOURS_SCHEMA),
        count,
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    df = df.select(
        col("vec_id").cast("long").alias("id"), col("embedding").alias("vector")
    )
    return df.where(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )


def _sample_points(points: DataFrame, limit: int, seed: int) -> pa.Table:
    """Sample at most ``limit`` points, pre-filtering so that each task doesn't send ``limit`` rows of its own."""
    keyed_points = points.select(
        "id", "vector", uniform(lit(seed), "id", "vector").alias("lot")
    )
    return (
        keyed_points.where(col("lot") * points.count() < 2 * limit + 32)
        .orderBy("lot")
        .limit(limit)
        .toArrow()
    )


def _to_vector_matrix(points: pa.Table | pa.RecordBatch) -> np.ndarray:
    return to_matrix(points["vector"]).astype(np.float64)


def _add_curve_positions(
    points: DataFrame, curves: ShiftedCurves
) -> tuple[DataFrame, int]:
    """Return the points with their position on each curve in ``places``, and the total number of indexed vectors.

    A position is the number of indexed vectors that precede the point on a curve. Only keys are sorted, not vectors.
    Positions are computed within each range partition, then offset by the sizes of the preceding partitions.
    """
    num_curves = len(curves.shifts)
    num_partitions = get_shuffle_partition_count(points.sparkSession)
    id_cols = ["point", "id", "indexed"]
    base_schema = "point bigint, id bigint, indexed boolean, curve bigint"

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for curve, keys in enumerate(curves.keys(_to_vector_matrix(batch)).T):
                entries = batch.select(id_cols).append_column(
                    "curve", pa.repeat(curve, len(batch))
                )
                yield entries.append_column("key", pa.array(keys))

    def add_running_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_count = 0
        for batch in batches:
            is_indexed = batch["indexed"].to_numpy(zero_copy_only=False)
            yield batch.append_column(
                "before", pa.array(running_count + np.cumsum(is_indexed) - is_indexed)
            )
            running_count += is_indexed.sum()

    sort_cols = ["curve", "key", "indexed", "id"]
    partitioned = points.mapInArrow(
        add_keys, f"{base_schema}, key bigint"
    ).repartitionByRange(num_partitions, *sort_cols)
    partitioned = partitioned.sortWithinPartitions(*sort_cols).select(
        *id_cols, "curve", spark_partition_id().alias("range")
    )
    partitioned = materialize(
        partitioned.mapInArrow(
            add_running_counts, f"{base_schema}, range int, before bigint"
        )
    )

    partition_sizes = dict(
        partitioned.where("indexed").groupBy("range").count().collect()
    )
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes) + 1)),
            initial=0,
        )
    )
    num_vectors = offsets[-1] // num_curves
    offset = coalesce(get(lit(np.array(offsets)), "range"), lit(offsets[-1]))
    position = struct(
        "curve", (offset + col("before") - col("curve") * num_vectors).alias("place")
    )
    positions = partitioned.groupBy("point").agg(
        sort_array(collect_list(position))["place"].alias("places")
    )
    positioned_points = materialize(points.join(positions, "point"))
    drop_materialized(partitioned)
    return positioned_points, num_vectors


def _estimate_window_size(
    points: DataFrame, probes: pa.Table, count: int, recall: float
) -> int:
    """Estimate the window radius that covers a ``recall`` fraction of the exact neighbours on at least one curve."""
    ground_truth = find_exact_neighbours(points.where("indexed"), probes, count)
    query_positions = points.where("NOT indexed").select(
        col("id").alias("query_id"), col("places").alias("query_places")
    )
    vector_positions = points.where("indexed").select(
        col("id").alias("vec_id"), "places"
    )
    pairs = vector_positions.join(
        broadcast(query_positions.join(broadcast(ground_truth), "query_id")), "vec_id"
    )
    min_gap = array_min(
        zip_with("places", "query_places", lambda left, right: F.abs(left - right))
    )
    window_size = pairs.agg(ceil(percentile(min_gap, recall))).first()[0]
    return max(window_size or 0, count + 1)


def _search_pages(
    points: DataFrame,
    window_size: int,
    num_vectors: int,
    count: int,
    search: CurveSearchConfig,
) -> DataFrame:
    """Return each query's top candidates from every page its window overlaps. Hot pages are salted and replicated."""

    def get_page_index(position: Column) -> Column:
        return floor(
            least(greatest(position, lit(0)), lit(num_vectors - 1))
            / search.page_vectors
        )

    def rerank(queries: pa.Table, page: pa.Table) -> pa.Table:
        return _rerank(queries, page, count)

    position = col("place")
    entries = points.select(
        "indexed", "id", "vector", posexplode("places").alias("curve", "place")
    )
    pages = entries.where("indexed").select(
        "id", "vector", "curve", get_page_index(position).alias("page")
    )
    pages_in_window = explode(
        sequence(
            get_page_index(position - window_size),
            get_page_index(position + window_size),
        )
    )
    query_pages = entries.where("NOT indexed").select(
        "id", "vector", "curve", pages_in_window.alias("page")
    )
    salted_dfs = salt_hot_keys(
        query_pages,
        pages,
        ["curve", "page"],
        ["id"],
        rows_per_salt=4 * search.page_vectors,
    )
    query_pages, pages = (
        df.toDF(*df.columns).groupBy("curve", "page", "salt") for df in salted_dfs
    )
    return query_pages.cogroup(pages).applyInArrow(rerank, _NEIGHBOURS_SCHEMA)


def _rerank(queries: pa.Table, page: pa.Table, count: int) -> pa.Table:
    """Return each query's nearest vectors within a page.

    Candidates are selected with a matrix product, allowing a tolerance for its rounding error. Their exact distances
    are then computed from the vector differences.
    """
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(page):
        ids = page["id"].to_numpy()
        vectors = _to_vector_matrix(page)
        squared_norms = (vectors**2).sum(axis=1)
        k = min(count + len(ids) - len(np.unique(ids)), len(ids))
        for batch in queries.combine_chunks().to_batches(
            max(1, _DISTANCE_BATCH_SIZE // len(ids))
        ):
            query_ids = batch["id"].to_numpy()
            query_vectors = _to_vector_matrix(batch)
            non_self_mask = query_ids[:, None] != ids
            approx_scores = np.where(
                non_self_mask, squared_norms - 2 * query_vectors @ vectors.T, np.inf
            )
            tolerance = 1e-11 * (squared_norms.max() + (query_vectors**2).sum(axis=1))
            thresholds = (
                np.partition(approx_scores, k - 1, axis=1)[:, k - 1] + tolerance
            )
            rows, columns = np.nonzero(
                non_self_mask & (approx_scores <= thresholds[:, None])
            )
            distances = np.linalg.norm(query_vectors[rows] - vectors[columns], axis=1)
            order = np.lexsort((ids[columns], distances, rows))
            top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
            results.append(
                (query_ids[rows[top_k]], ids[columns[top_k]], distances[top_k])
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        names=["query_id", "vec_id", "distance"],
    )


def _select_top_k(candidates: DataFrame, count: int) -> DataFrame:
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("distance").alias("distance")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "distance"
    ).where(col("rank") <= count)
