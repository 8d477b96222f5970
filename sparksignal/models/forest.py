"""Random forests trained on the pooled rows of many series, grown level by level (Panda et al., 2009).

The rows are materialized once, with one byte per feature. In each pass, tasks build class histograms per node and bin,
a shuffle sums them by tree, and the best splits by Gini impurity extend the trees. Bootstrap weights are derived from
a hash of the row's keys, so no state is stored per row and tree, and the model depends only on the training rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from sparksignal.functions.arrays import to_list_array
from sparksignal.functions.numeric import all_not_null
from sparksignal.models.tallies import decide_by_counts, limit_partitions
from sparksignal.operators.splits import SEED
from sparksignal.runtime import materialize, drop_materialized
from sparksignal.sources.tables import SchemaError

BIN_BITS = 5
BINS = 2**BIN_BITS
# Probability that a row appears at most 0, 1, 2, ... times in a bootstrap sample.
POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(9)))
_POISSON_LOOKUP = np.searchsorted(
    POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)
# Bin edges are quantiles of this many rows, sampled by hash.
_BINNING_SAMPLE_ROWS = 10_000
# Rows traverse a tree in batches of this size, which fit in the CPU cache.
_BATCH_ROWS = 50_000
# A level with more histogram cells than this across all trees takes multiple passes.
_MOST_COUNTS = 20_000_000
# The binary columns of a packed batch and the NumPy dtype that each one encodes.
_BATCH_DTYPES = {"lots": np.uint64, "labels": np.int8, "bins": np.uint8}


class Tree(NamedTuple):
    """A decision tree stored as arrays with one entry per node, in level order.

    A row moves to node ``left``, or to ``left + 1`` if its bin exceeds ``cut``. A leaf's ``left`` points to itself,
    with a threshold that no bin exceeds. ``counts`` holds the bootstrap-weighted row count of each class.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    depth: np.ndarray
    counts: np.ndarray

    @classmethod
    def leaves(cls, first_id: int, depth: np.ndarray, counts: np.ndarray) -> Tree:
        """Create leaf nodes numbered from ``first_id``."""
        return cls(
            np.zeros_like(depth),
            np.full_like(depth, BINS - 1),
            first_id + np.arange(len(depth)),
            depth,
            counts,
        )

    def descend(self, bins: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row, given the ``row_offsets`` into the flattened ``bins``."""
        nodes = np.zeros(len(row_offsets), np.int64)
        transitions = self.left * BINS + BINS - 1 - self.cut
        for _ in range(self.depth[-1]):
            indices = self.feature.take(nodes, mode="wrap")
            nodes = transitions.take(nodes, mode="wrap")
            indices += row_offsets
            nodes += bins.take(indices, mode="wrap")
            nodes >>= BIN_BITS
        return nodes

    def split(self, nodes: np.ndarray, splits: np.ndarray) -> Tree:
        """Return a copy of the tree with the splits from :func:`_find_best_splits` applied to the given leaves."""
        tree = Tree(*map(np.copy, self))
        splits = splits.reshape(len(nodes), -1)
        child_counts = splits[:, 2:].reshape(len(nodes), 2, -1)
        has_split = splits[:, 0] >= 0
        tree.counts[nodes], parents = child_counts.sum(axis=1), nodes[has_split]
        tree.feature[parents], tree.cut[parents] = splits[has_split, :2].T
        tree.left[parents] = len(tree.left) + 2 * np.arange(len(parents))
        counts = child_counts[has_split].reshape(-1, child_counts.shape[2])
        children = Tree.leaves(
            len(tree.left), np.repeat(tree.depth[parents] + 1, 2), counts
        )
        return Tree(*map(np.concatenate, zip(tree, children)))


@dataclass(frozen=True)
class ForestModel:
    """A trained random forest: its feature names, bin edges and trees."""

    features: list[str]
    edges: list[np.ndarray]
    trees: list[Tree]

    def table(self, spark: SparkSession) -> DataFrame:
        """Serialize the forest to a DataFrame with one row per tree."""
        metadata = {
            "features": self.features,
            "edges": [feature_edges.tolist() for feature_edges in self.edges],
        }
        tree_fields = [
            {name: array.ravel() for name, array in tree._asdict().items()}
            for tree in self.trees
        ]
        rows = [
            {"tree": tree_id, **metadata, **fields}
            for tree_id, fields in enumerate(tree_fields)
        ]
        return spark.createDataFrame(pa.Table.from_pylist(rows))

    @classmethod
    def of(cls, model_df: DataFrame) -> ForestModel:
        """Load a forest from a DataFrame produced by :meth:`table`."""
        rows = model_df.toArrow().sort_by("tree").to_pylist()
        trees = [Tree(*(np.array(row[name]) for name in Tree._fields)) for row in rows]
        trees = [
            tree._replace(counts=tree.counts.reshape(len(tree.left), -1))
            for tree in trees
        ]
        return cls(rows[0]["features"], list(map(np.array, rows[0]["edges"])), trees)


@dataclass(frozen=True)
class ForestEstimator:
    """Random forest estimator. Each split considers ``ceil(sqrt(n))`` of the ``n`` features, chosen at random."""

    trees: int = 100
    depth: int = 10
    seed: int = SEED

    def fit(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        features: Sequence[str],
        label: str = "label",
        classes: int = 2,
    ) -> ForestModel | None:
        """Train on all ``rows``, scanning them three times. Return ``None`` if the input is empty."""
        row_count, valid_count = rows.agg(
            count("*"), count_if(col(label).isin(*range(classes)))
        ).first()
        if row_count == 0:
            return None
        if valid_count < row_count:
            raise ValueError(
                f"Every {label} must be a whole number from 0 to {classes - 1}."
            )
        row_hash = xxhash64(lit(self.seed), *keys)
        feature_cols = [col(name).cast("double") for name in features]
        sample = (
            rows.orderBy(row_hash, *features)
            .limit(_BINNING_SAMPLE_ROWS)
            .select(*feature_cols)
            .toArrow()
        )
        edges = [_edges(column.to_numpy()) for column in sample.columns]

        def encode_bins(*columns):
            bins = pa.py_buffer(_bin_features(columns, edges))
            return pa.Array.from_buffers(
                pa.binary(len(edges)), len(columns[0]), [None, bins]
            ).cast(pa.binary())

        bins = arrow_udf(encode_bins, "binary")(*feature_cols)
        examples_df = materialize(
            rows.select(row_hash, col(label).cast("tinyint"), bins).toDF(
                "lot", "label", "bins"
            )
        )
        packed_df = _pack_batches(
            limit_partitions(examples_df, row_count), len(features)
        ).persist(StorageLevel.MEMORY_ONLY)
        try:
            trees = self._grow(packed_df, len(features), classes)
        finally:
            packed_df.unpersist()
            drop_materialized(examples_df)
        return ForestModel(list(features), edges, trees)

    def _grow(self, packed_df: DataFrame, width: int, classes: int) -> list[Tree]:
        rng = np.random.default_rng(self.seed % 2**64)
        subset_size = math.ceil(math.sqrt(width))
        hash_factors = rng.integers(2**64, size=self.trees, dtype=np.uint64) | 1
        max_nodes = max(1, _MOST_COUNTS // (self.trees * subset_size * BINS * classes))
        trees = [
            Tree.leaves(0, np.zeros(1, np.int64), np.zeros((1, classes), np.int64))
        ] * self.trees
        pending = dict.fromkeys(range(self.trees), np.zeros(1, np.int64))
        while pending:
            frontiers = {}
            for tree_id, nodes in pending.items():
                candidate_features = rng.random(
                    (len(nodes[:max_nodes]), width)
                ).argsort(axis=1)[:, :subset_size]
                frontiers[tree_id] = _Frontier(
                    trees[tree_id],
                    hash_factors[tree_id],
                    nodes[:max_nodes],
                    candidate_features.T.copy(),
                )
            for tree_id, splits in _find_frontier_splits(
                packed_df, frontiers, width, classes, may_split=self.depth > 0
            ).items():
                tree = trees[tree_id] = trees[tree_id].split(
                    frontiers[tree_id].nodes, splits
                )
                splittable = np.flatnonzero(
                    (np.count_nonzero(tree.counts, axis=1) > 1)
                    & (tree.depth < self.depth)
                )
                pending[tree_id] = splittable[splittable > frontiers[tree_id].nodes[-1]]
            pending = {
                tree_id: nodes for tree_id, nodes in pending.items() if len(nodes)
            }
        return trees


def _pack_batches(examples_df: DataFrame, width: int) -> DataFrame:
    """Pack each batch of examples into one row, so cached passes avoid Spark's per-row cost of sending data to Python.

    Packed batches that don't fit in memory are recomputed from the examples rather than spilled to disk.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.frombuffer(
                batch["bins"].cast(pa.binary(width)).buffers()[1],
                np.uint8,
                len(batch) * width,
            )
            arrays = batch["lot"].to_numpy(), batch["label"].to_numpy(), bins
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in zip(_BATCH_DTYPES, arrays)}
            )

    return examples_df.mapInArrow(
        pack, ", ".join(f"{name} binary" for name in _BATCH_DTYPES)
    )


def _unpack_batches(table: pa.Table) -> Iterator[np.ndarray]:
    for name, dtype in _BATCH_DTYPES.items():
        yield np.concatenate(
            [np.frombuffer(cell.as_buffer(), dtype) for cell in table[name]]
        )


class _Frontier(NamedTuple):
    """The leaves of a tree that one pass tries to split, and their candidate features (``offers``).

    A row's hash multiplied by the odd ``factor`` determines its bootstrap weight in this tree.
    """

    tree: Tree
    factor: np.uint64
    nodes: np.ndarray
    offers: np.ndarray


def _find_frontier_splits(
    packed_df: DataFrame,
    frontiers: dict[int, _Frontier],
    width: int,
    classes: int,
    may_split: bool,
) -> dict[int, np.ndarray]:
    """Run :func:`_find_best_splits` for each tree's frontier, using a single pass over the packed batches."""
    # Broadcast plain tuples, since the library may not be installed on the executors.
    frontier_tuples = {
        tree_id: (tuple(tree), *rest) for tree_id, (tree, *rest) in frontiers.items()
    }
    frontiers_bc = packed_df.sparkSession.sparkContext.broadcast(frontier_tuples)

    def compute_histograms(table: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        hashes, labels, bins = _unpack_batches(table)
        batches = [
            (hashes[i : i + _BATCH_ROWS], labels[i:], bins[i * width :])
            for i in range(0, len(hashes), _BATCH_ROWS)
        ]
        for tree_id, (tree, *rest) in frontiers_bc.value.items():
            frontier = _Frontier(Tree(*tree), *rest)
            counts = np.zeros(
                (len(frontier.offers), (len(frontier.nodes) + 1) * classes * BINS)
            )
            for batch in batches:
                _update_histograms(counts, frontier, *batch, width, classes)
            yield tree_id, counts[:, : -classes * BINS]

    def select_splits(tree_id: int, counts: np.ndarray) -> np.ndarray:
        candidate_features = _Frontier(*frontiers_bc.value[tree_id]).offers
        return _find_best_splits(
            counts.reshape(*candidate_features.shape, classes, BINS),
            candidate_features,
            may_split,
        )

    try:
        return decide_by_counts(packed_df, compute_histograms, select_splits)
    finally:
        frontiers_bc.destroy()


def _update_histograms(
    counts: np.ndarray,
    frontier: _Frontier,
    lots: np.ndarray,
    labels: np.ndarray,
    bins: np.ndarray,
    width: int,
    classes: int,
) -> None:
    """Add each row's bootstrap weight to ``counts`` in place, by candidate feature, node, class and bin.

    ``lots`` holds the row hashes. Rows outside the frontier are counted in a trailing dummy node.
    """
    weights = _POISSON_LOOKUP.take(
        ((lots * frontier.factor) >> 48).view(np.int64), mode="wrap"
    )
    sampled = np.flatnonzero(weights > 0)
    row_offsets = sampled * width
    weights = weights.take(sampled, mode="wrap").astype(np.float64)
    slots = np.full(len(frontier.tree.left), len(frontier.nodes))
    slots[frontier.nodes] = np.arange(len(frontier.nodes))
    slots = slots.take(frontier.tree.descend(bins, row_offsets), mode="wrap")
    histogram_offsets = (
        slots * classes + labels.take(sampled, mode="wrap")
    ) << BIN_BITS
    for histogram, feature_ids in zip(counts, frontier.offers):
        bin_ids = bins.take(
            feature_ids.take(slots, mode="wrap") + row_offsets, mode="wrap"
        )
        np.add.at(histogram, histogram_offsets + bin_ids, weights)


def _weighted_gini_purity(counts: np.ndarray) -> np.ndarray:
    """Return the row count times (1 - Gini impurity). Classes are on the first axis."""
    return np.square(counts, dtype=np.float64).sum(axis=0) / np.maximum(
        counts.sum(axis=0), 1
    )


def _find_best_splits(
    counts: np.ndarray, candidate_features: np.ndarray, may_split: bool
) -> np.ndarray:
    """Return one row per node: the feature (-1 if no split has any gain), threshold, and left and right class counts."""
    left = (
        counts.transpose(2, 1, 0, 3)
        .cumsum(axis=3)
        .reshape(counts.shape[2], counts.shape[1], -1)
    )
    total = left[:, :, -1:]
    nodes = np.arange(counts.shape[1])
    gains = (
        _weighted_gini_purity(left)
        + _weighted_gini_purity(total - left)
        - _weighted_gini_purity(total)
    ) / np.maximum(total.sum(axis=0), 1)
    best = gains.argmax(axis=1)
    feature = np.where(
        may_split & (gains[nodes, best] > 1e-14),
        candidate_features[best // BINS, nodes],
        -1,
    )
    return np.column_stack(
        [
            feature,
            best % BINS,
            *left[:, nodes, best],
            *(total[:, :, 0] - left[:, nodes, best]),
        ]
    )


def _edges(values: np.ndarray) -> np.ndarray:
    """Return each bin's upper edge, midway between two values. Bins are equal-frequency or hold one distinct value."""
    distinct, counts = np.unique(values[np.isfinite(values)], return_counts=True)
    edges = distinct[:-1] / 2 + distinct[1:] / 2
    if len(edges) >= BINS:
        quantile_indices = np.searchsorted(
            counts.cumsum(), np.arange(1, BINS) * counts.sum() / BINS
        )
        edges = np.unique(edges[quantile_indices.clip(max=len(edges) - 1)])
    return np.append(edges, np.inf)


def _bin_features(
    columns: Sequence[pa.Array], edges: Sequence[np.ndarray]
) -> np.ndarray:
    bins = [
        np.searchsorted(feature_edges[:-1], column.to_numpy(zero_copy_only=False))
        for column, feature_edges in zip(columns, edges)
    ]
    return np.column_stack(bins).astype(np.uint8).ravel()


def _normalise(values: np.ndarray) -> np.ndarray:
    """Scale the last axis to sum to 1, unless it is all zeros."""
    totals = values.sum(axis=-1, keepdims=True)
    return values / np.where(totals > 0, totals, 1)


def predict_probabilities(model: ForestModel | None, rows: DataFrame) -> DataFrame:
    """Add the ``probabilities`` array column, which is NULL if any feature is NULL or no model was trained."""
    if model is None:
        return rows.withColumn("probabilities", lit(None).cast("array<double>"))
    if missing := [name for name in model.features if name not in rows.columns]:
        raise SchemaError(f"The model needs the missing features {', '.join(missing)}.")
    edges = model.edges
    trees_bc = rows.sparkSession.sparkContext.broadcast(
        [(tuple(tree), _normalise(tree.counts)) for tree in model.trees]
    )

    def predict_batch(*columns):
        bins = _bin_features(columns, edges)
        row_offsets = np.arange(len(columns[0])) * len(columns)
        tree_probs = (
            node_probs.take(Tree(*tree).descend(bins, row_offsets), axis=0)
            for tree, node_probs in trees_bc.value
        )
        return to_list_array(_normalise(sum(tree_probs)))

    probabilities = arrow_udf(predict_batch, "array<double>")(
        *[col(name).cast("double") for name in model.features]
    )
    return rows.withColumn(
        "probabilities", when(all_not_null(*model.features), probabilities)
    )


def predict_direction(model: ForestModel | None, rows: DataFrame) -> DataFrame:
    """Add ``p_up``, the probability of class 1, and ``prediction``, which is 1 only if ``p_up`` exceeds 0.5."""
    scored_df = predict_probabilities(model, rows).withColumn(
        "p_up", col("probabilities")[1]
    )
    return scored_df.withColumn("prediction", expr("int(p_up > 0.5)")).drop(
        "probabilities"
    )


def _impurity_decrease(tree: Tree, width: int) -> np.ndarray:
    purity = _weighted_gini_purity(tree.counts.T)
    parents = np.flatnonzero(tree.left > np.arange(len(tree.left)))
    gains = (
        purity[tree.left[parents]] + purity[tree.left[parents] + 1] - purity[parents]
    )
    return np.bincount(tree.feature[parents], gains, width)


def feature_importances(
    spark: SparkSession, model: ForestModel | None, features: Sequence[str]
) -> DataFrame:
    """Return each ``feature`` with its ``importance`` (normalized mean decrease in impurity) and ``rank``."""
    by_tree = [
        _normalise(_impurity_decrease(tree, len(features)))
        for tree in (model.trees if model else [])
    ]
    importances = _normalise(sum(by_tree, np.zeros(len(features)))).tolist()
    ranked = sorted(zip(features, importances), key=lambda entry: (-entry[1], entry[0]))
    entries = [
        struct(
            lit(name).alias("feature"),
            lit(importance).alias("importance"),
            lit(rank).alias("rank"),
        )
        for rank, (name, importance) in enumerate(ranked, start=1)
    ]
    return spark.tvf.inline(F.array(*entries))
