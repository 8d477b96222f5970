"""Mix data sources to target weights using Pareto order sampling (Rosén, 1997).

If a source's target is 1.4 times its size, every document gets one guaranteed copy. The remaining 0.4 is a fixed-size
sample: documents are ranked by random odds divided by their inclusion odds, then selected in rank order until their
cumulative size reaches the remainder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    atan,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    pi,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from sparksignal.llm.columns import uniform, unwrap_rows, wrap_rows
from sparksignal.llm.scratch import compact_partitions
from sparksignal.operators.keyed import Lookup
from sparksignal.runtime import checkpoint, materialize, drop_materialized

# Bucket counts of the successively finer histograms that find each source's cutoff rank without sorting the source.
_RESOLUTIONS = (2**10, 2**20, 2**62)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weight`` is evaluated on a DataFrame with one row per ``source``; null and negative weights are treated as 0.
    The total size times ``budget`` is split across sources by weight. Each source is capped at ``max_copies`` times
    its own size, and any excess is redistributed to the others by weight.

    ``size`` is evaluated on the documents. The probability of an extra copy beyond the guaranteed ones is proportional
    to ``preference``, an expression over ``size`` and ``row`` (the document's columns as a struct). The random draw
    depends only on the seed, the size and the ``key`` columns.
    """

    weight: Column
    size: Column
    budget: float = 1.0
    max_copies: int = 4
    preference: Column | None = None
    key: Sequence[str] = ("doc_id",)
    seed: int = 42

    def __post_init__(self):
        if self.budget < 0 or self.max_copies < 1:
            raise ValueError(
                "The budget can't be negative, and at least one copy must be allowed."
            )


def weights_by_source(weights: Mapping[str | None, float]) -> Column:
    """Build a weight expression from a mapping of source name to weight. Unlisted sources are excluded from the mix."""
    return coalesce(
        *(
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
    )


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources sorted by code point, with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def allocate_copies(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size`` and ``target``, and its number of ``copies``.

    Each source ends up within half a document of its target. Results are deterministic regardless of partitioning.

    Null sources and keys are treated as regular values. A null or negative size counts as 0, and a null or negative
    preference ranks last. Tied rows, such as duplicates, are included or excluded together as if they were one large
    document. Documents are never truncated. A source of size 0 gets no copies, and empty input returns no rows.
    """
    return unwrap_rows(
        _compute_allocations(documents, config),
        "size",
        "source_size",
        "target",
        "copies",
    )


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row as many times as :func:`allocate_copies` specifies, returning only the input columns."""
    return unwrap_rows(
        _compute_allocations(documents, config).select(
            "row", explode(array_repeat(lit(0), "copies"))
        )
    )


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` size to a DataFrame with one row per ``source`` and its ``source_size``.

    Uses water-filling: sources saturate in order of capacity divided by weight. Whichever sources are assumed to be
    saturated, the remaining budget divided by the remaining weight is a lower bound on the true allocation per unit
    of weight, so the true value is the maximum of these ratios.
    """
    weight = col("weight")
    capacity = col("source_size").cast("double") * config.max_copies
    global_window = Window.partitionBy()
    asc_window = Window.orderBy(try_divide(capacity, weight).asc_nulls_last(), "source")
    saturated_size = coalesce(
        F.sum(capacity).over(asc_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0.0),
    )
    desc_window = Window.orderBy(
        try_divide(capacity, weight).desc_nulls_first(), desc("source")
    )
    size_per_weight = try_divide(
        F.sum("source_size").over(global_window) * config.budget - saturated_size,
        F.sum(weight).over(desc_window),
    )
    target = least(
        capacity, coalesce(F.max("quotient").over(global_window), lit(0.0)) * weight
    )
    weighted = sources.withColumn(
        "weight", greatest(config.weight, lit(0.0))
    ).withColumn("quotient", size_per_weight)
    return weighted.select(*sources.columns, target.alias("target"))


def _compute_allocations(documents: DataFrame, config: MixConfig) -> DataFrame:
    size = greatest(config.size.cast("long"), lit(0))
    rows = wrap_rows(
        documents, source=col("source"), size=size, key=xxhash64(*config.key)
    )
    preference = (
        lit(1.0) if config.preference is None else greatest(config.preference, lit(0.0))
    )
    rows = rows.withColumns(
        {"preference": preference, "draw": uniform(lit(config.seed), "key", "size")}
    )

    sampling_units = materialize(rows.select("source", "size", "preference", "draw"))
    source_lookup = Lookup(
        _add_cutoffs(sampling_units, _compute_quotas(sampling_units, config)),
        ["source"],
    )
    drop_materialized(sampling_units)
    is_sampled = coalesce(_rank_bucket(_RESOLUTIONS[-1]) < col("cut_off"), lit(False))
    return source_lookup.join(rows).withColumn(
        "copies", (col("certain") + is_sampled.cast("int")).cast("int")
    )


def _compute_quotas(sampling_units: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the sampling quota of each source.

    ``certain`` is the number of guaranteed copies, ``wanted`` is the remaining size to sample, and ``rate`` converts
    a preference to an inclusion probability.
    """
    totals = sampling_units.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        # Sum as decimal so the result doesn't depend on task completion order.
        F.sum((col("size") * col("preference")).cast("decimal(38,9)"))
        .cast("double")
        .alias("preferred_size"),
    )
    guaranteed_copies = coalesce(floor(try_divide("target", "source_size")), lit(0))
    quotas = compute_source_targets(totals, config).withColumn(
        "certain", guaranteed_copies
    )
    quotas = quotas.withColumn(
        "wanted", col("target") - col("certain") * col("source_size")
    )
    return checkpoint(
        quotas.withColumn(
            "rate", coalesce(try_divide("wanted", "preferred_size"), lit(0.0))
        )
    )


def _rank_bucket(resolution: int) -> Column:
    """Map the Pareto rank to an integer bucket from 0 to ``resolution``, preserving order."""
    # Clamp probabilities away from 0 and 1 so that documents at either extreme still rank randomly among themselves.
    probability = least(
        greatest(col("rate") * col("preference"), lit(1e-9)), lit(1 - 1e-9)
    )
    rank = (col("draw") / (1 - col("draw"))) / (probability / (1 - probability))
    return floor((atan(log(rank) / 4) / pi() + 0.5) * float(resolution))


def _add_cutoffs(sampling_units: DataFrame, quotas: DataFrame) -> DataFrame:
    """Add each source's ``cut_off``: the finest-resolution bucket below which total size is closest to ``wanted``."""
    search_state = Lookup(
        quotas.where("wanted > 0").select("source", "rate", "wanted"), ["source"]
    )
    in_boundary_bucket = lit(True)
    for resolution in _RESOLUTIONS:
        candidates = search_state.join(sampling_units).where(in_boundary_bucket)
        histogram = candidates.groupBy(
            "source", "rate", "wanted", _rank_bucket(resolution).alias("cell")
        )
        histogram = histogram.agg(F.sum("size").alias("cell_size"))
        preceding_size = F.sum("cell_size").over(
            Window.partitionBy("source").orderBy("cell")
        ) - col("cell_size")
        boundary_buckets = histogram.withColumn(
            "wanted", col("wanted") - preceding_size
        ).where("wanted > 0 AND wanted <= cell_size")
        search_state = Lookup(
            compact_partitions(boundary_buckets, search_state.size), ["source"]
        )
        in_boundary_bucket = _rank_bucket(resolution) == col("cell")
    cutoff = col("cell") + (2 * col("wanted") >= col("cell_size")).cast("long")
    return search_state.join(quotas.drop("rate", "wanted"), "left").withColumn(
        "cut_off", cutoff
    )
