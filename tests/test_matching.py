"""Tests for similarity search against a brute-force dynamic time warping (DTW) reference."""

from __future__ import annotations

import math
from functools import cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from sparksignal.functions.distances import DynamicTimeWarping
from sparksignal.operators import matching
from sparksignal.operators.neighbours import approximate_neighbours
from sparksignal.operators.sequences import filter_valid_sequences
from sparksignal.plans import indicators_sql, sequences
from sparksignal.sources.tables import load_table
from tests import odd_tables
from tests.support import assert_same_rows, data_folder, make_input_df, records, run_sql


def plain_distance(a, b, percent=10, symmetric=False) -> float:
    """Return the cost of the optimal warping path within the band, recursing from the last cell."""
    n, m = len(a), len(b)
    band_radius = int(min(n, m) * percent // 100)

    @cache
    def min_cost(i: int, j: int) -> float:
        if min(i, j) < 1 or not -band_radius <= j - i < band_radius + symmetric:
            return math.inf
        prev_cost = (
            0
            if i == j == 1
            else min(min_cost(i - di, j - dj) for di, dj in ((1, 1), (1, 0), (0, 1)))
        )
        return prev_cost + abs(a[i - 1] - b[j - 1]) * (1 + abs(i / n - j / m))

    return min_cost(n, m)


def _filter_valid_rows(rows):
    return [
        row
        for row in rows
        if row["points"]
        and all(x is not None and math.isfinite(x) for x in row["points"])
    ]


PATHS = _filter_valid_rows(odd_tables.make_paths())
PATTERNS = _filter_valid_rows(odd_tables.make_patterns())


def _rank_patterns(points, distance_fn=plain_distance, library=PATTERNS):
    """Return ``(distance, pattern_id, label)`` for each pattern at a finite distance, nearest first."""
    matches = sorted(
        (distance_fn(points, row["points"]), row["pattern_id"], row["label"])
        for row in library
    )
    return [match for match in matches if math.isfinite(match[0])]


def _pair_distance(measure, a, b) -> float:
    if not measure.comparable(len(a), len(b)):
        return math.inf
    return measure.distances(
        np.array([a], float), np.array([b], float), np.array([len(b)])
    )[0]


def test_default_dtw_band_is_asymmetric():
    assert _pair_distance(DynamicTimeWarping(), [1, 2, 3], [1, 2, 3]) == math.inf
    assert _pair_distance(DynamicTimeWarping(50), [0, 0, 1], [0, 1, 1]) == 0
    assert _pair_distance(DynamicTimeWarping(50), [0, 1, 1], [0, 0, 1]) == 1
    assert (
        _pair_distance(DynamicTimeWarping(50, symmetric=True), [0, 1, 1], [0, 0, 1])
        == 0
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 30),
    st.integers(-4, 4),
    st.integers(0, 100),
    st.booleans(),
    st.integers(0, 999),
)
def test_dtw_matches_reference_and_respects_lower_bound(
    n, length_diff, percent, symmetric, seed
):
    rng = np.random.default_rng(seed)
    measure = DynamicTimeWarping(percent, symmetric)
    a = rng.normal(size=n)
    b = rng.normal(size=max(1, n + length_diff))
    distance = _pair_distance(measure, a, b)
    assert distance == plain_distance(a, b, percent, symmetric)
    if math.isfinite(distance):
        assert measure.lower_bounds(a[None], [b[None]])[0, 0] <= distance + 1e-12


def test_paged_and_broadcast_libraries_give_same_matches(spark):
    paths_df = make_input_df(spark, "price_paths", PATHS).select(
        "path_id", "label", "points"
    )
    shapes = matching.prepare_shapes(
        make_input_df(spark, "pattern_library", PATTERNS), "pattern_id"
    )
    paged_df, broadcast_df = (
        matching.distance_join(paths_df, shapes, DynamicTimeWarping(), 40, max_points)
        for max_points in (200, 10**6)
    )
    assert_same_rows(paged_df, broadcast_df)
    search_spec = matching.SearchSpec({"matches": DynamicTimeWarping()}, nearest=3)
    paged_df, broadcast_df = (
        matching.find_nearest_matches(paths_df, shapes, search_spec, max_points)
        for max_points in (200, 10**6)
    )
    assert records(paged_df, "path_id") == records(broadcast_df, "path_id")


def test_pattern_scan(spark):
    folder = data_folder("sf0.001")
    library = _filter_valid_rows(records(load_table(spark, folder, "pattern_library")))
    expected = []
    for symbol, bars in (
        run_sql(folder, indicators_sql.PRICES)
        .to_pandas()
        .sort_values("ts")
        .groupby("symbol")
    ):
        for start in range(0, len(bars) - 59, 20):
            closes = bars["close"].to_numpy()[start : start + 60]
            timestamps = list(bars["ts"][start : start + 60])
            if np.ptp(closes) > 0:
                zscores = ((closes - closes.mean()) / closes.std()).tolist()
                distance, *pattern = _rank_patterns(zscores, library=library)[0]
                expected += [
                    (symbol, timestamps[0], timestamps[-1], *pattern, approx(distance))
                ] * (distance <= 15)
    assert (
        expected
        and sorted(map(tuple, sequences.pattern_scan(spark, folder).collect()))
        == expected
    )


def test_approximate_neighbours_are_within_tolerance_of_exact_search(spark):
    folder = data_folder("sf0.1")
    paths_df = filter_valid_sequences(load_table(spark, folder, "price_paths"))
    paths_by_id = {row["path_id"]: row for row in records(paths_df)}
    unlabelled_df = paths_df.where("label is null")
    shapes = matching.prepare_shapes(paths_df.where("label is not null"), "path_id")
    exact_df = matching.find_nearest_matches(
        unlabelled_df,
        shapes,
        matching.SearchSpec({"matches": DynamicTimeWarping()}, nearest=1),
    )
    min_distances = {
        row["path_id"]: row["matches"][0]["distance"]
        for row in records(exact_df)
        if row["matches"]
    }

    actual = records(sequences.near_labelled_paths(spark, folder))
    matched = [row for row in actual if row["neighbour_id"] is not None]
    assert len(actual) == unlabelled_df.count() and {
        row["path_id"] for row in matched
    } == set(min_distances)
    assert (
        np.mean(
            [row["distance"] <= 1.2 * min_distances[row["path_id"]] for row in matched]
        )
        >= 0.97
    )
    for row in matched:
        path = paths_by_id[row["path_id"]]
        neighbour = paths_by_id[row["neighbour_id"]]
        assert row["prediction"] == neighbour["label"]
        assert row["distance"] == _pair_distance(
            DynamicTimeWarping(), path["points"], neighbour["points"]
        )


def test_falls_back_to_exact_search_when_cells_have_no_comparable_shape(spark):
    paths_df = make_input_df(spark, "price_paths", PATHS)
    shapes = matching.prepare_shapes(paths_df.where("label is not null"), "path_id")
    unlabelled_df = paths_df.where("label is null").select("path_id", "points")
    result_df = approximate_neighbours(unlabelled_df, shapes, curves=1, cell_size=1)
    lengths = {len(row["points"]) for row in PATHS if row["label"] is not None}
    assert {row["path_id"]: len(row["matches"]) for row in records(result_df)} == {
        row["path_id"]: any(
            DynamicTimeWarping().comparable(len(row["points"]), length)
            for length in lengths
        )
        for row in PATHS
        if row["label"] is None
    }
