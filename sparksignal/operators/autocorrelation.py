"""Autocorrelation (ACF) and partial autocorrelation (PACF) of entire series."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    count,
    expr,
    lit,
    posexplode,
)

from sparksignal.functions.arrays import to_list_array, to_matrix
from sparksignal.functions.numeric import all_not_null
from sparksignal.operators.rolling import add_lags
from sparksignal.operators.series import Series


def autocorrelation(series: Series, value_col: str, max_lag: int = 12) -> DataFrame:
    """Compute ``acf`` and ``pacf`` of the non-null values at each ``lag`` that the series length allows.

    Constant series produce no rows. Spark sums the lagged products, so only ``max_lag`` values per series reach Python.
    """
    totals = {"_sum": (F.sum, col(value_col)), "_count": (F.sum, lit(1))}
    centred = (
        series.keep(value_col).where(all_not_null(value_col)).accumulate(overall=totals)
    )
    centred = centred.with_columns({"x": col(value_col) - col("_sum") / col("_count")})
    lag_offsets = {f"x{lag}": lag for lag in range(1, max_lag + 1)}
    acf_sql = ", ".join(
        f"try_divide(coalesce(sum(x * {lag_col}), 0), sum(x * x))"
        for lag_col in lag_offsets
    )
    return (
        add_lags(centred, "x", lag_offsets)
        .rows()
        .groupBy(*series.keys)
        .agg(
            expr(f"array({acf_sql}) as acf"),
            count("*").alias("n"),
            (F.min(value_col) < F.max(value_col)).alias("varies"),
        )
        .where("varies")
        .withColumn(
            "pacf", arrow_udf(_partial_autocorrelations, "array<double>")("acf")
        )
        .select(*series.keys, "n", posexplode(arrays_zip("acf", "pacf")))
        .where("pos + 1 < n")
        .select(*series.keys, (col("pos") + 1).alias("lag"), "col.acf", "col.pacf")
    )


def _partial_autocorrelations(correlations):
    """Compute the PACF from the ACF with the Durbin-Levinson recursion, vectorized over a batch of series."""
    acf = to_matrix(correlations)
    pacf, ar_coeffs = np.empty_like(acf), acf[:, :0]
    with np.errstate(divide="ignore", invalid="ignore"):
        for order in range(acf.shape[1]):
            prior_acf = acf[:, :order]
            pacf[:, order] = (
                acf[:, order] - (ar_coeffs * prior_acf[:, ::-1]).sum(axis=1)
            ) / (1 - (ar_coeffs * prior_acf).sum(axis=1))
            ar_coeffs = np.column_stack(
                [ar_coeffs - pacf[:, [order]] * ar_coeffs[:, ::-1], pacf[:, order]]
            )
    return to_list_array(pacf)
