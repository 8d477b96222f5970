"""Numeric validation and arithmetic helpers. Missing values are always NULL, never NaN."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    sqrt,
    try_divide,
    when,
)

# Features with a standard deviation below this are treated as constant: centred but not scaled.
ZERO_STD_TOLERANCE = 1e-9


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with NULL. Spark orders NaN above infinity, so one comparison covers both."""
    return when(F.abs(value) < math.inf, to_column(value))


def positive_or_null(value: Column | str) -> Column:
    """Return the value if it is finite and positive, otherwise NULL."""
    value = to_column(value)
    return when((value > 0) & (value < math.inf), value)


def probability_or_null(value: Column | str) -> Column:
    """Return the value if it is in [0, 1], otherwise NULL."""
    value = to_column(value)
    return when(value.between(0, 1), value)


def all_not_null(*column_names: str) -> Column:
    """Check whether all the given columns are non-null."""
    return expr(" and ".join(f"`{name}` is not null" for name in column_names))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or NULL."""
    return when(condition, 1).otherwise(0)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is NULL."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def threshold_predict(p_up: Column | str, threshold: float = 0.5) -> Column:
    """Predict class 1 if the probability is at or above the threshold, and class 0 if it is below."""
    return (to_column(p_up) >= threshold).cast("int")


def argmax_class(scores: Column | str) -> Column:
    """Return the 0-based index of the highest score, choosing the first on ties."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def class_name(label: Column | str, class_names: Sequence[str]) -> Column:
    """Map a class label to its name. ``class_names`` must be in label order."""
    return get(lit(list(class_names)), to_column(label))


def scale_of(deviation: Column) -> Column:
    """Return the divisor for standardising a feature: its standard deviation, or 1 if the feature is constant."""
    return when(deviation < ZERO_STD_TOLERANCE, 1.0).otherwise(deviation)


def evaluate_once(value: Column) -> Column:
    """Force an expression to be evaluated only once per row.

    Catalyst inlines aliased expressions into the filters and array lambdas that reference them, so an expensive
    expression is recomputed for every reference or element. Generator output is never inlined.
    """
    return explode(array(value))


@dataclass(frozen=True)
class Moments:
    """The size, mean and second to fourth central moments of a sample."""

    n: Column
    mean: Column
    m2: Column
    m3: Column
    m4: Column

    def variance(self) -> Column:
        """Return the sample variance, or NULL for a single value."""
        return try_divide(self.m2 * self.n, self.n - 1)

    def deviation(self) -> Column:
        """Return the sample standard deviation."""
        return sqrt(self.variance())

    def skewness(self) -> Column:
        """Return the bias-corrected skewness: NULL if ``n < 3``, or 0 for a constant sample."""
        n = self.n.cast("double")
        corrected = try_divide(
            sqrt(n * (n - 1)) * self.m3, (n - 2) * self.m2 * sqrt(self.m2)
        )
        return when(n < 3, None).when(self.m2 == 0, 0.0).otherwise(corrected)

    def kurtosis(self, if_constant: float) -> Column:
        """Return the bias-corrected excess kurtosis: NULL if ``n < 4``, or ``if_constant`` for a constant sample."""
        n = self.n.cast("double")
        excess = try_divide(self.m4, self.m2 * self.m2) - 3
        corrected = try_divide(((n + 1) * excess + 6) * (n - 1), (n - 2) * (n - 3))
        return when(n < 4, None).when(self.m2 == 0, if_constant).otherwise(corrected)
