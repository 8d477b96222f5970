"""Grouped classification metrics computed from ``label``, ``prediction`` and, for ROC AUC, ``p_up``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    create_map,
    explode,
    expr,
    floor,
    inline,
    lit,
    stddev_pop,
    zeroifnull,
)

from sparksignal.functions.numeric import all_not_null, class_name, ratio_or_zero
from sparksignal.operators.keyed import Lookup
from sparksignal.operators.series import Series
from sparksignal.runtime import checkpoint, materialize


def class_counts(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the row count ``n`` for each label."""
    return df.groupBy(*group_cols, "label").agg(count("*").alias("n"))


def matrix_size(
    df: DataFrame, feature_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the feature matrix dimensions as ``n_rows`` and ``n_features``."""
    return df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"), lit(len(feature_cols)).alias("n_features")
    )


def split_summary(
    df: DataFrame, group_cols: Sequence[str], feature_cols: Sequence[str]
) -> DataFrame:
    """Return the size and binary class balance of each ``role``, plus totals under the role ``all``."""
    return (
        df.withColumn("role", explode(array("role", lit("all"))))
        .groupBy(*group_cols, "role")
        .agg(
            count("*").alias("n_rows"),
            expr("count_if(label = 0) as n_down"),
            expr("count_if(label = 1) as n_up"),
            avg("label").alias("up_share"),
            lit(len(feature_cols)).alias("n_features"),
        )
    )


def accuracy(
    df: DataFrame, group_cols: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_rows``, ``n_correct``, ``accuracy`` and any ``extra_aggs`` in a single pass."""
    return df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        expr("count_if(label = prediction) as n_correct"),
        expr("try_divide(count_if(label = prediction), count(*)) as accuracy"),
        *extra_aggs,
    )


def confusion_matrix(
    df: DataFrame, num_classes: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the row count ``n`` for every (label, prediction) pair, including zero counts."""
    counts_df = df.groupBy(
        *group_cols,
        col("label").alias("_label"),
        col("prediction").alias("_prediction"),
    ).count()
    class_ids = explode(expr(f"sequence(0, {num_classes - 1})"))
    cells = counts_df.withColumn("label", class_ids).withColumn("prediction", class_ids)
    cell_count = expr(
        "sum(if(label = _label and prediction = _prediction, count, 0)) as n"
    )
    return cells.groupBy(*group_cols, "label", "prediction").agg(cell_count)


def named_confusion_matrix(df: DataFrame, class_names: Sequence[str]) -> DataFrame:
    """Return the overall confusion matrix, with class names in ``actual`` and ``predicted``."""
    name_cols = {
        "actual": class_name("label", class_names),
        "predicted": class_name("prediction", class_names),
    }
    return confusion_matrix(df, len(class_names)).withColumns(name_cols)


def classification_report(
    df: DataFrame, class_names: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and macro and weighted averages.

    0/0 is treated as 0. The ``accuracy`` entry stores its value in the ``f1`` column.
    """
    counts_sql = ", ".join(
        f"""struct({label} as label, count_if(label = {label}) as support, count_if(prediction = {label}) as called,
                   count_if(label = {label} and prediction = {label}) as hits)"""
        for label in range(len(class_names))
    )
    metrics = {
        "precision": ratio_or_zero("hits", "called"),
        "recall": ratio_or_zero("hits", "support"),
        "f1": ratio_or_zero(2 * col("hits"), col("called") + col("support")),
    }
    # Every entry is a weighted mean over classes; accuracy equals the support-weighted recall.
    entry_weights = create_map(
        *(class_name("label", class_names), lit(1)),
        *(lit("macro avg"), lit(1)),
        *(lit("weighted avg"), col("support")),
        *(lit("accuracy"), col("support")),
    )
    means = [
        ratio_or_zero(F.sum(value * col("weight")), F.sum("weight")).alias(name)
        for name, value in metrics.items()
    ]
    return (
        df.groupBy(*group_cols)
        .agg(expr(f"array({counts_sql}) as tallies"))
        .select(*group_cols, inline("tallies"))
        .select("*", explode(entry_weights).alias("entry", "weight"))
        .groupBy(*group_cols, "entry")
        .agg(*means, F.sum("support").alias("support"))
        .withColumns(
            {
                "precision": expr("if(entry = 'accuracy', null, precision)"),
                "recall": expr("if(entry = 'accuracy', null, recall)"),
                "f1": expr("if(entry = 'accuracy', recall, f1)"),
            }
        )
    )


def _class_count_aggregates() -> list[Column]:
    return [expr("count_if(label = 1) as ups"), expr("count_if(label = 0) as downs")]


def _auc_from_counts(score_counts: Series, *extra_aggs: Column) -> DataFrame:
    """Compute ROC AUC from the ``ups`` and ``downs`` counts per score. Tied pairs count as 0.5."""
    return (
        score_counts.accumulate({"downs_so_far": (F.sum, col("downs"))})
        .rows()
        .groupBy(*score_counts.keys)
        .agg(
            expr("sum(ups) as n_up"),
            expr("sum(downs) as n_down"),
            expr(
                "try_divide(sum(ups * (downs_so_far - downs / 2)), double(sum(ups)) * sum(downs)) as auc"
            ),
            *extra_aggs,
        )
    )


def roc_auc(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n_up``, ``n_down``, ``accuracy`` and the exact ROC ``auc``, which is NULL unless both classes occur.

    Rows are pre-aggregated by score, and groups with many distinct scores are ranked in blocks.
    """
    score_counts = df.groupBy(*group_cols, "p_up").agg(
        *_class_count_aggregates(), expr("count_if(label = prediction) as hits")
    )
    return _auc_from_counts(
        Series.of(materialize(score_counts), group_cols, ["p_up"]),
        expr("sum(hits) / sum(ups + downs) as accuracy"),
    )


def approx_roc_auc(
    df: DataFrame,
    group_cols: Sequence[str],
    tolerance: float = 0.005,
    num_bins: int = 16_384,
) -> DataFrame:
    """Compute ``n_up``, ``n_down`` and a ROC ``auc`` accurate to within ``tolerance`` from a histogram of scores.

    Only pairs with different scores in the same bin contribute error, 0.5 each, which gives an error bound. Groups
    whose scores are so concentrated that the bound exceeds the tolerance fall back to the exact computation.
    """
    histogram = df.groupBy(*group_cols, floor(col("p_up") * num_bins).alias("bin")).agg(
        *_class_count_aggregates(), expr("min(p_up) < max(p_up) as mixed")
    )
    error_bound = expr(
        "try_divide(sum(if(mixed, double(ups) * downs / 2, 0)), double(sum(ups)) * sum(downs)) as doubt"
    )
    estimates = checkpoint(
        _auc_from_counts(Series.bounded(histogram, group_cols, ["bin"]), error_bound)
    )
    exceeds_tolerance = zeroifnull("doubt") > tolerance
    output_cols = [*group_cols, "n_up", "n_down", "auc"]
    fallback_groups = Lookup(
        estimates.where(exceeds_tolerance).select(*group_cols), group_cols
    )
    if fallback_groups.size == 0:
        return estimates.select(*output_cols)
    exact_df = roc_auc(fallback_groups.join(df, "left_semi"), group_cols)
    return (
        estimates.where(~exceeds_tolerance)
        .select(*output_cols)
        .unionByName(exact_df.select(*output_cols))
    )


def accuracy_summary(
    folds: DataFrame, group_cols: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_folds`` and the unweighted mean and population standard deviation of per-fold ``accuracy``."""
    return folds.groupBy(*group_cols).agg(
        count("*").alias("n_folds"),
        avg("accuracy").alias("mean_accuracy"),
        stddev_pop("accuracy").alias("std_accuracy"),
        *extra_aggs,
    )


def cv_summary(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Summarise cross-validation accuracy per group, with the mean ROC AUC over the folds where it is defined."""
    folds = roc_auc(df.where(all_not_null("fold")), [*group_cols, "fold"])
    return accuracy_summary(
        folds,
        group_cols,
        count("auc").alias("n_auc_folds"),
        avg("auc").alias("mean_auc"),
    )


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's median without loading the group into one task. Skips NULLs and all-NULL groups."""
    value_counts = checkpoint(
        df.where(all_not_null(value_col)).groupBy(*group_cols, value_col).count()
    )
    count_agg = (F.sum, col("count"))
    cumulative_df = (
        Series.of(value_counts, group_cols, [value_col])
        .accumulate({"reached": count_agg}, {"total": count_agg})
        .rows()
    )
    middle_values = cumulative_df.where(
        "2 * reached >= total and 2 * (reached - count) <= total"
    )
    return middle_values.groupBy(*group_cols).agg(avg(value_col).alias(output_col))
