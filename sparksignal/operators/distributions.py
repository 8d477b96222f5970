"""Summary statistics for feature distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline


def approx_quantiles(
    df: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    relative_error: float = 0.0005,
) -> DataFrame:
    """Compute the exact count ``n`` and approximate quantiles (``p01``, ``p25``, ...) per ``feature`` and group.

    Combinations with only null values are omitted. All features are computed in a single pass, which shuffles
    mergeable sketches rather than raw values.
    """
    probabilities_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    sketches_sql = ", ".join(
        f"""struct('{name}' as feature, count(`{name}`) as n,
                   percentile_approx(`{name}`, array({probabilities_sql}), {int(1 / relative_error)}) as quantiles)"""
        for name in features
    )
    quantile_cols = [
        col("quantiles")[index].alias(f"p{percentile:02}")
        for index, percentile in enumerate(percentiles)
    ]
    return (
        df.groupBy(*group_cols)
        .agg(expr(f"array({sketches_sql}) as sketches"))
        .select(*group_cols, inline("sketches"))
        .where("n > 0")
        .select("feature", *group_cols, "n", *quantile_cols)
    )
