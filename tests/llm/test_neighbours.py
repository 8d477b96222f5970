from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from sparksignal.llm import queries
from sparksignal.llm.hilbert import hilbert_index
from sparksignal.llm.neighbours import CurveSearchConfig, find_nearest_neighbours
from tests.llm.corpus import load_shared_rows, with_clashing_columns
from tests.support import data_folder, records


def make_embeddings_df(spark, ids, vectors):
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns))


def recall(
    neighbours: list[dict], vectors: np.ndarray, query_ids: range, distance_col: str
) -> float:
    """Return recall@10, also asserting rank order and distances. Vector IDs are row indices into ``vectors``."""
    hits = 0
    for query_id in query_ids:
        rows = [row for row in neighbours if row["query_id"] == query_id]
        ids = [row["vec_id"] for row in rows]
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        assert [row["rank"] for row in rows] == list(
            range(1, 11)
        ) and query_id not in ids
        assert [row[distance_col] for row in rows] == pytest.approx(
            sorted(distances[ids]), rel=1e-12
        )
        hits += len(set(ids) & set(np.argsort(distances)[1:11]))
    return hits / (10 * len(query_ids))


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_query_meets_recall_target(spark):
    rows = sorted(
        load_shared_rows("embeddings", "sf0.1"), key=lambda row: row["vec_id"]
    )
    actual = records(
        queries.nearest_embeddings(spark, data_folder("sf0.1")), "query_id", "rank"
    )
    assert (
        recall(
            actual,
            np.array([row["embedding"] for row in rows]),
            range(0, len(rows), 100),
            "score",
        )
        >= 0.9
    )


def test_low_rank_vectors_meet_recall_target_with_small_window(spark, caplog):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 5)) @ rng.normal(size=(5, 32))
    df = make_embeddings_df(spark, range(len(vectors)), vectors.tolist())
    with caplog.at_level("INFO", "sparksignal.llm.neighbours"):
        config = CurveSearchConfig(page_vectors=64, probe_queries=40)
        actual = records(
            find_nearest_neighbours(df, df.where("vec_id % 50 = 0"), 10, config),
            "query_id",
            "rank",
        )
    window, num_vectors, _ = caplog.records[-1].args
    assert num_vectors == len(vectors) and window < num_vectors / 100
    assert recall(actual, vectors, range(0, len(vectors), 50), "distance") >= 0.9


def test_handles_invalid_vectors_ties_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0] * 5000,
    ]
    vectors = [
        [1.0, 0.0],
        [1.0, 1.0],
        [1.0, 1.0],
        [1.0, -1.0],
        [1.0, 0.0],
        [1.0, 0.5],
        *invalid_vectors,
    ]
    df = with_clashing_columns(
        make_embeddings_df(spark, [0, 7, 7, 3, 9, None, *range(10, 17)], vectors)
    )
    neighbours_df = find_nearest_neighbours(
        df, df.where("vec_id = 0 OR vec_id >= 10"), search=CurveSearchConfig(curves=2)
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 9, 0.0),
        (0, 2, 3, 1.0),
        (0, 3, 7, 1.0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_nearest_neighbours(
            make_embeddings_df(spark, [], []), make_embeddings_df(spark, [0], [[1.0]])
        ).count()
        == 0
    )
