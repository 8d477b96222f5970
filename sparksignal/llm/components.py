"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from sparksignal.llm.salting import salted_join
from sparksignal.llm.scratch import compact_partitions
from sparksignal.runtime import materialize, drop_materialized


def connected_components(edges_df: DataFrame, max_nodes: int) -> DataFrame:
    """Return a component ``label`` for each ``node`` in an edge list of non-null integers ``low < high``.

    Each iteration merges every node into the node with the lowest hash in its neighbourhood. This shrinks any graph by
    a constant factor on average, so even a long chain converges in a logarithmic number of iterations. Each iteration
    is materialized, in files sized for ``max_nodes``.
    """
    label_mappings = []
    edges_df = materialize(
        compact_partitions(edges_df.select("low", "high").distinct(), max_nodes)
    )
    while edge_count := edges_df.count():
        endpoints_df = edges_df.select(
            "low", "high", explode(array("low", "high")).alias("node")
        )
        label_mappings.append(
            materialize(
                compact_partitions(
                    _select_leaders(endpoints_df, seed=len(label_mappings)),
                    2 * edge_count,
                )
            )
        )
        relabelled_df = salted_join(
            endpoints_df, label_mappings[-1], ["node"], ["low", "high"]
        )
        relabelled_df = relabelled_df.groupBy(struct("low", "high")).agg(
            F.min("label").alias("low"), F.max("label").alias("high")
        )
        contracted_df = materialize(
            compact_partitions(
                relabelled_df.select("low", "high").where("low < high"), edge_count
            )
        )
        drop_materialized(edges_df)
        edges_df = contracted_df

    labels_df = (
        label_mappings.pop() if label_mappings else edges_df.toDF("node", "label")
    )
    for mapping_df in reversed(label_mappings):
        resolved_df = salted_join(
            mapping_df,
            labels_df.toDF("label", "later_label"),
            ["label"],
            ["node"],
            "left",
        )
        labels_df = resolved_df.select(
            "node", coalesce("later_label", "label").alias("label")
        )
    return labels_df


def _select_leaders(endpoints_df: DataFrame, seed: int) -> DataFrame:
    low_hash, high_hash = (
        xxhash64(lit(seed), endpoint) for endpoint in ("low", "high")
    )
    min_hash_endpoint = when(low_hash < high_hash, col("low")).otherwise(col("high"))
    return endpoints_df.groupBy("node").agg(
        min_by(min_hash_endpoint, least(low_hash, high_hash)).alias("label")
    )
