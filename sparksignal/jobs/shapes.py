"""Jobs that cluster price paths to discover chart shapes, or classify them into known shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from sparksignal.functions.distances import DynamicTimeWarping
from sparksignal.functions.numeric import all_not_null, argmax_class, finite
from sparksignal.models.convnet import MIN_STEPS
from sparksignal.models.forest import ForestEstimator, predict_probabilities
from sparksignal.models.shape_network import score_paths, train_network
from sparksignal.operators import metrics
from sparksignal.operators.prototypes import assign_to_prototypes, choose_prototypes
from sparksignal.operators.sequences import (
    SHAPES,
    feature_matrix,
    filter_valid_sequences,
)
from sparksignal.operators.splits import TEST, TRAIN, has_role, random_split
from sparksignal.runtime import materialize, repartition_to_cores
from sparksignal.sources.parameters import tensor_table
from sparksignal.sources.results import Results
from sparksignal.sources.tables import read_input


def _load_labelled_paths(spark: SparkSession, paths: str) -> DataFrame:
    """Load valid price paths with a known shape label and at least ``MIN_STEPS`` points."""
    paths_df = filter_valid_sequences(read_input(spark, paths, "price_paths")).select(
        "path_id", "label", "points"
    )
    return repartition_to_cores(
        paths_df.where(
            (size("points") >= MIN_STEPS) & col("label").between(0, len(SHAPES) - 1)
        )
    )


def _write_report(results: Results, scored_df: DataFrame) -> DataFrame:
    predictions_df = results.store(
        "predictions",
        scored_df.select("path_id", "label", "role", "probabilities", "prediction"),
    )
    test_df = predictions_df.where(has_role(TEST))
    confusion_matrix_df = metrics.named_confusion_matrix(test_df, SHAPES)
    results.store_all(
        accuracy=metrics.accuracy(test_df), confusion_matrix=confusion_matrix_df
    )
    return predictions_df


def classify_by_features(
    spark: SparkSession, paths: str, output: str, depth: int = ForestEstimator.depth
) -> DataFrame:
    """Classify chart shapes with a random forest on time-domain, frequency and shape features.

    Writes all ``predictions``, plus the ``accuracy`` and ``confusion_matrix`` on a random 20% test split.
    """
    features_df, feature_cols = feature_matrix(_load_labelled_paths(spark, paths))
    features_df = materialize(
        features_df.select(
            "path_id", "label", *[finite(name).alias(name) for name in feature_cols]
        )
    )
    features_df = random_split(features_df, "path_id")
    train_df = features_df.where(has_role(TRAIN) & all_not_null(*feature_cols))
    model = ForestEstimator(depth=depth).fit(
        train_df, ["path_id"], feature_cols, classes=len(SHAPES)
    )
    uniform_probabilities = lit([1 / len(SHAPES)] * len(SHAPES))
    scored_df = predict_probabilities(model, features_df).withColumn(
        "probabilities", coalesce("probabilities", uniform_probabilities)
    )
    return _write_report(
        Results(spark, output),
        scored_df.withColumn("prediction", argmax_class("probabilities")),
    )


def classify_by_network(
    spark: SparkSession, paths: str, output: str, epochs: int = 6
) -> DataFrame:
    """Classify chart shapes with the convolutional network, using complete variable-length paths.

    Writes the ``weights`` and all ``predictions``, plus the ``accuracy`` and ``confusion_matrix`` on a 20% test split.
    """
    results = Results(spark, output)
    paths_df = materialize(
        _load_labelled_paths(spark, paths).select(
            "path_id", "label", col("points").alias("inputs")
        )
    )
    paths_df = random_split(paths_df, "path_id")
    weights = train_network(
        paths_df.where(has_role(TRAIN)), "path_id", len(SHAPES), epochs
    )
    results.store("weights", tensor_table(spark, weights))
    return _write_report(results, score_paths(paths_df, weights))


def discover_patterns(
    spark: SparkSession,
    paths: str,
    output: str,
    prototypes: int = 24,
    band: float = 0.125,
) -> DataFrame:
    """Cluster all valid paths around prototypes by dynamic time warping distance.

    ``band`` is the warping window as a fraction of the shorter path's length. Writes the cluster ``assignments`` and
    the ``prototypes`` with their cluster sizes. Prototypes get a ``label`` in descending order of cluster size and can
    serve as a pattern library.
    """
    results = Results(spark, output)
    dtw = DynamicTimeWarping(100 * band)
    paths_df = repartition_to_cores(
        filter_valid_sequences(read_input(spark, paths, "price_paths")).select(
            "path_id", "points"
        )
    )
    prototypes_df = choose_prototypes(paths_df, prototypes, dtw)
    assignments_df = results.store(
        "assignments", assign_to_prototypes(paths_df, prototypes_df, dtw)
    )
    cluster_sizes_df = assignments_df.groupBy(
        col("prototype_id").alias("path_id")
    ).count()
    label_expr = "row_number() over (order by count desc, path_id) - 1 as label"
    library_df = prototypes_df.join(cluster_sizes_df, "path_id", "left")
    library_df = library_df.selectExpr(
        "path_id as pattern_id", "points", label_expr, "zeroifnull(count) as size"
    )
    results.store("prototypes", library_df)
    return assignments_df
