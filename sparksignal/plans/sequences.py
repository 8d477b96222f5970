"""Queries on short sequences: text encoding, feature extraction and pattern matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, inline, inline_outer

from sparksignal.functions.distances import Euclidean, DynamicTimeWarping
from sparksignal.operators import matching, samples, sequences
from sparksignal.operators.bars import price_series
from sparksignal.operators.neighbours import approximate_neighbours
from sparksignal.operators.patterns import scan_for_patterns
from sparksignal.runtime import repartition_to_cores
from sparksignal.sources.parameters import read_vocabulary
from sparksignal.sources.tables import load_table

# Maximum dynamic time warping (DTW) distance for a price path or a price-history window to match a pattern.
PATH_MATCH_DISTANCE = 20
SCAN_MATCH_DISTANCE = 15

_PATTERN_COLUMNS = (
    "match_id as pattern_id",
    "match_label as pattern_label",
    "distance",
)


def _load_paths(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return repartition_to_cores(
        sequences.filter_valid_sequences(
            load_table(spark, data_dir, "price_paths")
        ).select("path_id", *extra_cols, "points")
    )


def _load_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.prepare_shapes(
        load_table(spark, data_dir, "pattern_library"), "pattern_id"
    )


def stacked_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the samples from both classes into one labelled sequence dataset."""
    samples_df = samples.sample_sequences(load_table(spark, data_dir, "sample_rows"))
    dfs_by_label = {
        label: samples_df.where(col("label") == label).drop("label") for label in (0, 1)
    }
    return sequences.union_classes(dfs_by_label).select(*samples_df.columns)


def sample_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each sample as one line of text."""
    return samples.sample_texts(
        repartition_to_cores(load_table(spark, data_dir, "sample_rows"))
    )


def sample_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each sample as 128 token IDs with an attention mask."""
    vocabulary = read_vocabulary(load_table(spark, data_dir, "token_vocab"))
    return samples.sample_tokens(
        repartition_to_cores(load_table(spark, data_dir, "sample_rows")), vocabulary
    )


def time_domain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length, mean, variance, skewness and kurtosis of each price path."""
    return sequences.time_domain_features(_load_paths(spark, data_dir)).drop("points")


def spectral_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first eight Fourier coefficients and their power for each price path."""
    return sequences.spectral_features(_load_paths(spark, data_dir)).select(
        "path_id", inline("spectrum")
    )


def shape_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract peak, trough and mean-crossing features from each price path."""
    return sequences.shape_features(_load_paths(spark, data_dir)).drop("points")


def warped_pattern_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each price path to all library patterns within the DTW distance threshold."""
    matches_df = matching.distance_join(
        _load_paths(spark, data_dir),
        _load_patterns(spark, data_dir),
        DynamicTimeWarping(),
        PATH_MATCH_DISTANCE,
    )
    return matches_df.selectExpr("path_id", *_PATTERN_COLUMNS)


def euclidean_pattern_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each price path, rank the library patterns of the same length by Euclidean distance."""
    matches_df = matching.distance_join(
        _load_paths(spark, data_dir), _load_patterns(spark, data_dir), Euclidean()
    )
    return matches_df.selectExpr("path_id", *_PATTERN_COLUMNS, "rank")


def nearest_pattern_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each price path by its nearest pattern under DTW and by majority vote of the nearest three."""
    search_spec = matching.SearchSpec({"matches": DynamicTimeWarping()}, nearest=3)
    matches_df = matching.find_nearest_matches(
        _load_paths(spark, data_dir, "label"),
        _load_patterns(spark, data_dir),
        search_spec,
    )
    nearest_match = get("matches", 0)
    return matches_df.select(
        "path_id",
        "label",
        nearest_match["match_id"].alias("pattern_id"),
        nearest_match["distance"].alias("distance"),
        nearest_match["match_label"].alias("prediction"),
        matching.majority_label(col("matches")).alias("vote"),
    )


def band_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare nearest-pattern accuracy for DTW bands of 5%, 10% and 20%, and for Euclidean distance."""
    measures = {
        **{f"dtw_{band_pct}": DynamicTimeWarping(band_pct) for band_pct in (5, 10, 20)},
        "euclidean": Euclidean(),
    }
    return matching.compare_measures(
        _load_paths(spark, data_dir, "label"), _load_patterns(spark, data_dir), measures
    )


def pattern_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 60-bar windows in each symbol's history that match a library pattern."""
    prices = price_series(load_table(spark, data_dir, "bars"), "close")
    matches_df = scan_for_patterns(
        prices, _load_patterns(spark, data_dir), SCAN_MATCH_DISTANCE
    )
    return matches_df.selectExpr("symbol", "start_ts", "end_ts", *_PATTERN_COLUMNS)


def near_labelled_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unlabelled price path by its approximate nearest labelled neighbour under DTW."""
    paths_df = _load_paths(spark, data_dir, "label")
    labelled_df = matching.prepare_shapes(
        paths_df.where("label is not null"), "path_id"
    )
    matches_df = approximate_neighbours(
        paths_df.where("label is null").drop("label"), labelled_df
    )
    neighbours_df = matches_df.select("path_id", inline_outer("matches"))
    return neighbours_df.selectExpr(
        "path_id", "match_id as neighbour_id", "distance", "match_label as prediction"
    )
