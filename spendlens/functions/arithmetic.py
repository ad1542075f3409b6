"""Safe division, clipping and threshold labelling.

Monetary values are summed as exact decimals before being cast to double, so that a correction nets a daily total to
exactly 0. All division goes through one of three helpers, which differ in how they handle an invalid divisor.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    greatest,
    least,
    lit,
    try_divide,
    when,
    zip_with,
)

# Absolute tolerance for floating-point comparisons.
TOLERANCE = 1e-9

Number = Column | str | float


def as_double(value: Number) -> Column:
    """Convert a column, column name or literal to a double column."""
    if isinstance(value, str):
        return F.expr(f"CAST({value} AS DOUBLE)")
    if isinstance(value, Column):
        return value.cast("double")
    return lit(float(value))


def narrow_decimal(total: Column) -> Column:
    """Reduce a monetary sum's decimal precision so that Spark can subtract two sums without losing scale."""
    return total.cast("decimal(36,4)")


def safe_divide(numerator: Number, divisor: Number) -> Column:
    """Divide, treating a zero divisor as 1. Used for daily performance and margin metrics."""
    divisor = as_double(divisor)
    return as_double(numerator) / when(divisor == 0, 1.0).otherwise(divisor)


def divide_or_zero(numerator: Number, divisor: Number) -> Column:
    """Divide, returning 0 unless the divisor is positive. Used for ROI metrics."""
    divisor = as_double(divisor)
    return when(divisor > 0, as_double(numerator) / divisor).otherwise(0.0)


def divide_or_null(numerator: Number, divisor: Number) -> Column:
    """Divide, returning null if the divisor is zero."""
    return try_divide(as_double(numerator), as_double(divisor))


def clip(value: Number, low: Number | None, high: Number | None) -> Column:
    """Clip ``value`` to the upper bound ``high``, then to the lower bound ``low``. ``None`` disables a bound."""
    value = as_double(value)
    if high is not None:
        value = least(value, as_double(high))
    if low is not None:
        value = greatest(value, as_double(low))
    return value


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def dot_product(left: Column, right: Column) -> Column:
    """Return the dot product of two double arrays. An unrolled expression would be too large for codegen."""
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def case_when(cases: Iterable[tuple[Column, Any]], otherwise: Any) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs, evaluated in order."""
    expr = None
    for condition, value in cases:
        expr = when(condition, value) if expr is None else expr.when(condition, value)
    return lit(otherwise) if expr is None else expr.otherwise(otherwise)


def label_by_threshold(
    value: Column, thresholds: Mapping[str, float], otherwise: str
) -> Column:
    """Return the first label whose threshold ``value`` meets. Order ``thresholds`` from highest to lowest."""
    return case_when(
        ((value >= threshold, label) for label, threshold in thresholds.items()),
        otherwise,
    )


def trend_label(current: Column, previous: Column, margin: float = 0.05) -> Column:
    """Label a change 'improving' or 'declining', or 'stable' if within the relative ``margin`` of ``previous``."""
    cases = [
        (current > previous * (1 + margin), "improving"),
        (current < previous * (1 - margin), "declining"),
    ]
    return case_when(cases, "stable")
