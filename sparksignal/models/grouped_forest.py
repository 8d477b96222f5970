"""Train a separate binary random forest classifier for each group of rows.

Each level counts the classes on either side of every node's candidate splits, picks the best split by Gini impurity,
and routes the rows to the child nodes. A group that fits in one task is shuffled once and trained locally. A larger
group stays distributed across tasks, and a shuffle sums their histograms at each level. Counts are integers, so both
paths produce identical trees, and neither persists state per row and tree. A node is identified by a 64-bit hash of
its group, tree and path, which also determines its random split candidates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched, combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    min_by,
    pmod,
    when,
)

from sparksignal.functions.arrays import batches_to_tables, stack_columns
from sparksignal.functions.hashing import xxhash64
from sparksignal.models.forest import BIN_BITS, BINS, POISSON_CDF, ForestEstimator
from sparksignal.models.tallies import decide_by_counts
from sparksignal.operators.keyed import Lookup
from sparksignal.operators.series import BLOCK_ROWS_SETTING
from sparksignal.operators.splits import TRAIN, has_role
from sparksignal.runtime import materialize, drop_materialized

# All of a row's bin indices are packed into one 64-bit integer.
MAX_FEATURES = 63 // BIN_BITS
# A node evaluates every eighth threshold of each candidate feature, starting at a random offset.
_STRIDE_BITS = 3
_STRIDE = 2**_STRIDE_BITS
_CANDIDATE_SPLITS = BINS // _STRIDE
# Votes are summed as fixed-point integers with this scale factor.
_VOTE_SCALE = 2**40
# Target number of rows per task, unless the session configures a block size.
_ROWS_PER_TASK = 100_000
# A task trains trees in batches of up to this many (row, tree) pairs.
_MEMBERS = 100_000
# The number of large groups whose trees are broadcast together.
_FITS_PER_BATCH = 10


def score_groups(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: str,
    features: Sequence[str],
    estimator: ForestEstimator = ForestEstimator(),
    assign_groups: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Train on each group's rows whose ``role`` is train, and return the remaining rows with their ``p_up``.

    ``order`` identifies a row within its group, and ``label`` is 0 or 1. The input is scanned several times.
    ``assign_groups`` runs after the shuffle and may replicate each row into several groups, adding its role and the
    trailing ``group_cols``.
    """
    if len(features) > MAX_FEATURES:
        raise ValueError(f"Grouped forests take at most {MAX_FEATURES} features.")
    spark = rows.sparkSession
    keys = [name for name in group_cols if name in rows.columns]
    task_rows = int(spark.conf.get(BLOCK_ROWS_SETTING, str(_ROWS_PER_TASK)))
    parallelism = spark.sparkContext.defaultParallelism
    large_groups = Lookup(
        rows.groupBy(*keys).count().where(col("count") > task_rows).select(*keys), keys
    )
    helper_cols = {
        "_fit": F.xxhash64(*group_cols),
        "_row": (
            col(order)
            if dict(rows.dtypes)[order] in ("int", "bigint")
            else F.xxhash64(order)
        ),
        "_lot": F.xxhash64(lit(estimator.seed), order),
        "_label": coalesce(when(has_role(TRAIN), col("label").cast("long")), lit(-1)),
    }
    small_groups_df = large_groups.join(rows, "left_anti").repartition(
        max(parallelism, rows.count() // _ROWS_PER_TASK), *keys
    )
    scored_dfs = [
        _score_small_groups(
            assign_groups(small_groups_df).withColumns(helper_cols),
            keys,
            features,
            estimator,
        )
    ]
    if large_groups.size:
        scored_dfs += _score_large_groups(
            assign_groups(large_groups.join(rows, "left_semi")).withColumns(
                helper_cols
            ),
            features,
            estimator,
        )
    return reduce(DataFrame.unionByName, scored_dfs).drop(*helper_cols)


class _TreeLevel(NamedTuple):
    """The nodes at one tree depth. A row moves to node ``left``, or to ``left + 1`` if its bin exceeds ``cut``.

    A leaf has a ``left`` of -1 and a ``vote``, which is -1 if its tree's bootstrap sample is empty.
    """

    shift: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    vote: np.ndarray

    def descend(
        self, nodes: np.ndarray, bins: np.ndarray, *extra_cols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the child nodes, bins and extra columns of the rows that have not reached a leaf."""
        active = np.flatnonzero((self.left >= 0)[nodes])
        if len(active) < len(nodes):
            nodes, bins, *extra_cols = (
                column[active] for column in (nodes, bins, *extra_cols)
            )
        transitions = (self.left * BINS + BINS - 1 - self.cut)[nodes]
        return (
            (transitions + ((bins >> self.shift[nodes]) & BINS - 1)) >> BIN_BITS,
            bins,
            *extra_cols,
        )

    def children(self, names: np.ndarray) -> np.ndarray:
        """Derive the child node hashes from this level's node hashes (``names``)."""
        return xxhash64(
            names[self.left >= 0, None], np.arange(2, dtype=np.int32)
        ).ravel()


def _seeded(seed: int, *columns: np.ndarray) -> np.ndarray:
    return xxhash64(
        np.array([seed], np.int32 if -(2**31) <= seed < 2**31 else np.int64), *columns
    )


def _bootstrap_sample(
    seed: int,
    trees: np.ndarray,
    roots: np.ndarray,
    rows: np.ndarray,
    *columns: np.ndarray,
) -> tuple:
    """Draw a Poisson bootstrap sample and return the root, ``columns`` and weight of each sampled (tree, row) pair."""
    uniforms = _seeded(seed, trees[:, None], rows).ravel() / 2.0**64 + 0.5
    sampled = np.flatnonzero(uniforms > POISSON_CDF[0])
    uniforms = uniforms[sampled]
    weights = sum((uniforms > limit).view(np.uint8) for limit in POISSON_CDF).astype(
        np.float64
    )
    return (
        roots.ravel()[sampled],
        *(np.tile(column, len(trees))[sampled] for column in columns),
        weights,
    )


def _sample_split_candidates(
    names: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit offsets of the candidate features and the first threshold for each node hash in ``names``."""
    subsets = np.array(list(combinations(range(width), math.isqrt(width)))).T * BIN_BITS
    return (
        subsets.take(((names >> 32) & 2**32 - 1) % subsets.shape[1], axis=1),
        names & _STRIDE - 1,
    )


def _build_histograms(
    candidates: tuple,
    nodes: np.ndarray,
    bins: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Sum the bootstrap weights by candidate feature, interval between thresholds, class and node."""
    shifts, first_threshold = candidates
    n_nodes = len(first_threshold)
    offsets = (
        (np.arange(n_nodes) * 2 * (_CANDIDATE_SPLITS + 1) + 1) * _STRIDE
        - 1
        - first_threshold
    )[nodes] + labels * (BINS + _STRIDE)
    cell_indices = (
        (((bins >> shift[nodes]) & BINS - 1) + offsets) >> _STRIDE_BITS
        for shift in shifts
    )
    counts = np.stack(
        [
            np.bincount(indices, weights, n_nodes * 2 * (_CANDIDATE_SPLITS + 1))
            for indices in cell_indices
        ],
        dtype=np.float64,
    )
    return counts.reshape(len(shifts), n_nodes, 2, _CANDIDATE_SPLITS + 1).transpose(
        0, 3, 2, 1
    )


def _split_nodes(candidates: tuple, counts: np.ndarray, last: bool) -> _TreeLevel:
    """Split each impure node to minimize Gini impurity, breaking ties by the highest feature and bin."""
    shifts, first_threshold = candidates
    negatives, positives = sum(counts[0])
    n = negatives + positives
    level = _TreeLevel(*np.zeros((2, len(n)), np.int64), *np.full((2, len(n)), -1))
    level.vote[:] = np.where(n > 0, positives / np.maximum(n, 1) * _VOTE_SCALE, -1)
    splittable = np.flatnonzero((positives > 0) & (negatives > 0) & (not last))
    left = np.ascontiguousarray(counts[:, :_CANDIDATE_SPLITS, :, splittable])
    n = n[splittable]
    positives = positives[splittable]
    for split_index in range(1, _CANDIDATE_SPLITS):
        left[:, split_index] += left[:, split_index - 1]
    left_n = left[:, :, 0] + left[:, :, 1]
    left_positives = left[:, :, 1]
    with np.errstate(invalid="ignore"):
        purity = np.fmax(
            left_positives**2 / left_n
            + (positives - left_positives) ** 2 / (n - left_n),
            -1,
        )
    purity = purity.reshape(len(shifts) * _CANDIDATE_SPLITS, len(splittable))
    has_split = purity.max(axis=0) >= 0
    feature_slot, split_index = np.divmod(
        len(purity) - 1 - purity[::-1].argmax(axis=0)[has_split], _CANDIDATE_SPLITS
    )
    parents = splittable[has_split]
    level.shift[parents], level.cut[parents] = (
        shifts[feature_slot, parents],
        first_threshold[parents] + split_index * _STRIDE,
    )
    level.left[parents] = 2 * np.arange(len(parents))
    return level


def _aggregate_votes(
    levels: Iterable[_TreeLevel], roots: np.ndarray, bins: np.ndarray
) -> np.ndarray:
    """Return the sum and count of the votes for each test row. ``roots`` has one row per tree."""
    votes = np.empty(roots.size, np.int64)
    nodes = roots.ravel()
    bins = np.tile(bins, len(roots))
    indices = np.arange(roots.size)
    for level in levels:
        votes[indices] = level.vote[nodes]
        nodes, bins, indices = level.descend(nodes, bins, indices)
    votes = votes.reshape(roots.shape)
    return np.stack([votes.clip(0).sum(axis=0), (votes >= 0).sum(axis=0)])


def _with_p_up(test_table: pa.Table, votes: np.ndarray) -> pa.Table:
    total, count = votes
    return test_table.append_column(
        "p_up", pa.array(total / np.maximum(count, 1) / _VOTE_SCALE, mask=count == 0)
    )


def _score_small_groups(
    rows: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    estimator: ForestEstimator,
) -> DataFrame:
    """Train and score all groups that share the same ``keys`` in a single task."""
    tree_ids = np.arange(1, estimator.trees + 1, dtype=np.int32)
    depth = estimator.depth
    seed = estimator.seed

    def fit_and_score(table: pa.Table) -> pa.Table:
        group_ids, group_indices = np.unique(
            table["_fit"].to_numpy(), return_inverse=True
        )
        row_ids, hashes, labels = (
            table[name].to_numpy() for name in ("_row", "_lot", "_label")
        )
        values = stack_columns(table, features)
        bins = np.zeros(len(table), np.int64)
        is_train = labels >= 0
        for in_group in (group_indices == index for index in range(len(group_ids))):
            bins[in_group] = _bin_features_locally(
                values[in_group], hashes[in_group], is_train[in_group]
            )
        votes = 0
        n_batches = min(len(tree_ids), math.ceil(len(tree_ids) * len(table) / _MEMBERS))
        for tree_batch in np.array_split(tree_ids, n_batches):
            node_hashes = _seeded(seed, group_ids, tree_batch[:, None]).ravel()
            levels = []
            root_offsets = np.arange(len(tree_batch))[:, None] * len(group_ids)
            sample = _bootstrap_sample(
                seed,
                tree_batch,
                root_offsets + group_indices[is_train],
                row_ids[is_train],
                bins[is_train],
                labels[is_train],
            )
            while len(node_hashes):
                candidates = _sample_split_candidates(node_hashes, len(features))
                levels.append(
                    _split_nodes(
                        candidates,
                        _build_histograms(candidates, *sample),
                        last=len(levels) == depth,
                    )
                )
                node_hashes = levels[-1].children(node_hashes)
                sample = levels[-1].descend(*sample)
            votes += _aggregate_votes(
                levels, root_offsets + group_indices[~is_train], bins[~is_train]
            )
        return _with_p_up(table.filter(~is_train), votes)

    return rows.groupBy(*keys).applyInArrow(
        fit_and_score, f"{rows.schema.toDDL()}, p_up double"
    )


def _bin_features_locally(
    values: np.ndarray, lots: np.ndarray, is_train: np.ndarray
) -> np.ndarray:
    """Bin one group's features in NumPy, matching :func:`_with_bins`. ``lots`` holds the row hashes."""
    hash_order = np.flatnonzero(is_train)[lots[is_train].argsort()]
    edges = np.sort(
        values[
            hash_order[np.unique(lots[hash_order] % (BINS - 1), return_index=True)[1]]
        ],
        axis=0,
    )
    bins = (
        np.searchsorted(feature_edges, column) * ~np.isnan(column)
        for feature_edges, column in zip(edges.T, values.T)
    )
    return sum(
        feature_bins << BIN_BITS * index for index, feature_bins in enumerate(bins)
    )


def _with_bins(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the packed ``_bins`` column, taking bin edges from up to 31 training rows per group, sampled by hash."""
    sampled = rows.where("_label >= 0").groupBy("_fit", pmod("_lot", lit(BINS - 1)))
    sampled = sampled.agg(min_by(array(*features), "_lot").alias("edge")).groupBy(
        "_fit"
    )
    edges = array(
        *[collect_list(col("edge")[index]) for index in range(len(features))]
    ).alias("_edges")
    bins_sql = " + ".join(
        f"shiftleft(bigint(size(filter(_edges[{index}], edge -> edge < `{name}`))), {BIN_BITS * index})"
        for index, name in enumerate(features)
    )
    rows = Lookup(sampled.agg(edges), ["_fit"], broadcast_rows=10_000).join(
        rows, "left"
    )
    return rows.withColumn("_bins", expr(f"nvl2(_edges, {bins_sql}, 0L)")).drop(
        "_edges"
    )


def _score_large_groups(
    rows: DataFrame, features: Sequence[str], estimator: ForestEstimator
) -> list[DataFrame]:
    """Train and score groups that span multiple partitions, one batch of groups at a time."""
    group_sizes = dict(rows.groupBy("_fit").count().collect())
    n_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        sum(group_sizes.values()) // (2 * _ROWS_PER_TASK),
    )
    binned_df = materialize(
        _with_bins(rows.repartition(n_partitions, "_fit", "_row"), features)
    )
    scored_dfs = []
    train_df = binned_df.where("_label >= 0").select("_fit", "_row", "_bins", "_label")
    train_df = materialize(train_df.repartitionByRange(n_partitions, "_fit", "_row"))
    for group_ids in batched(sorted(group_sizes), _FITS_PER_BATCH):
        in_batch = col("_fit").between(group_ids[0], group_ids[-1])
        trees = _fit_large_groups(
            train_df.where(in_batch), group_ids, len(features), estimator
        )
        scored_dfs.append(
            _predict_large_groups(
                binned_df.where(in_batch).where("_label < 0"), group_ids, trees
            )
        )
    drop_materialized(binned_df, train_df)
    return scored_dfs


def _fit_large_groups(
    training: DataFrame,
    group_ids: Sequence[int],
    width: int,
    estimator: ForestEstimator,
) -> list[list[np.ndarray]]:
    """Train the trees and return them in group order, each as a list with one matrix of fields per level."""
    tree_ids = np.arange(1, estimator.trees + 1, dtype=np.int32)
    depth = estimator.depth
    seed = estimator.seed
    frontiers = dict(
        enumerate(_seeded(seed, np.array(group_ids)[:, None], tree_ids).reshape(-1, 1))
    )
    trees = [[] for _ in frontiers]

    def compute_histograms(table: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        row_group_ids = table["_fit"].to_numpy()
        for group_id in np.unique(row_group_ids):
            columns = [
                table[name].to_numpy()[row_group_ids == group_id]
                for name in ("_row", "_bins", "_label")
            ]
            batches = [
                [column[i : i + _MEMBERS] for column in columns]
                for i in range(0, len(columns[0]), _MEMBERS)
            ]
            for tree_index, tree_id in enumerate(
                tree_ids[:, None], group_ids.index(group_id) * len(tree_ids)
            ):
                if tree_index in trees_bc.value:
                    yield tree_index, sum(
                        compute_batch_histograms(
                            tree_id, *trees_bc.value[tree_index], batch
                        )
                        for batch in batches
                    )

    def compute_batch_histograms(
        tree_id: np.ndarray,
        levels: list[np.ndarray],
        frontier: np.ndarray,
        batch: list[np.ndarray],
    ) -> np.ndarray:
        sample = _bootstrap_sample(
            seed, tree_id, np.zeros(len(batch[0]), np.int64), *batch
        )
        for level in levels:
            sample = _TreeLevel(*level).descend(*sample)
        return _build_histograms(_sample_split_candidates(frontier, width), *sample)

    def select_splits(tree_index: int, counts: np.ndarray) -> np.ndarray:
        levels, frontier = trees_bc.value[tree_index]
        counts = counts.reshape(-1, _CANDIDATE_SPLITS + 1, 2, len(frontier)).astype(
            np.float64
        )
        return np.stack(
            _split_nodes(
                _sample_split_candidates(frontier, width),
                counts,
                last=len(levels) == depth,
            )
        )

    while frontiers:
        trees_bc = training.sparkSession.sparkContext.broadcast(
            {i: (trees[i], frontiers[i]) for i in frontiers}
        )
        new_levels = decide_by_counts(training, compute_histograms, select_splits)
        trees_bc.destroy()
        for tree_index, level in new_levels.items():
            trees[tree_index].append(level.reshape(len(_TreeLevel._fields), -1))
        frontiers = {
            i: frontier
            for i in new_levels
            if len(frontier := _TreeLevel(*trees[i][-1]).children(frontiers[i]))
        }
    return trees


def _predict_large_groups(
    test_df: DataFrame, group_ids: Sequence[int], trees: list[list[np.ndarray]]
) -> DataFrame:
    forests_bc = test_df.sparkSession.sparkContext.broadcast(
        dict(zip(group_ids, batched(trees, len(trees) // len(group_ids))))
    )

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in batches_to_tables(batches, _MEMBERS):
            for group_id in table["_fit"].unique().to_pylist():
                group_table = table.filter(table["_fit"].to_numpy() == group_id)
                roots, bins = (
                    np.zeros((1, len(group_table)), np.int64),
                    group_table["_bins"].to_numpy(),
                )
                votes = (
                    _aggregate_votes(map(_TreeLevel._make, levels), roots, bins)
                    for levels in forests_bc.value[group_id]
                    if levels
                )
                yield from _with_p_up(
                    group_table.drop_columns("_bins"),
                    sum(votes, np.tile(roots, (2, 1))),
                ).to_batches()

    scored_df = materialize(
        test_df.mapInArrow(
            predict_partition, f"{test_df.drop('_bins').schema.toDDL()}, p_up double"
        )
    )
    forests_bc.destroy()
    return scored_df
