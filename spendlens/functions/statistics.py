"""Aggregates that safely handle constant, single-row and empty groups, plus deterministic sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    percentile_approx,
    shiftright,
    when,
    xxhash64,
)

from spendlens.functions.arithmetic import TOLERANCE

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def exact_mean(col_name: str) -> Column:
    """Return the mean of a monetary column from its exact sum; a decimal ``avg`` would round to eight places."""
    return expr(f"try_divide(CAST(sum({col_name}) AS DOUBLE), count({col_name}))")


def has_variance(col_name: str) -> Column:
    """Check whether the column's sample standard deviation is non-null and above floating-point noise."""
    return expr(f"coalesce(stddev_samp({col_name}) >= {TOLERANCE}, false)")


def correlation(x_col: str, y_col: str) -> Column:
    """Return the Pearson correlation, or null unless both columns vary; ``corr`` raises on a constant column."""
    return when(
        has_variance(x_col) & has_variance(y_col),
        expr(
            f"try_divide(covar_samp({x_col}, {y_col}), stddev_samp({x_col}) * stddev_samp({y_col}))"
        ),
    )


def r_squared(actual: str, predicted: str) -> Column:
    """Return the coefficient of determination, or null if ``actual`` has no variance."""
    return when(
        has_variance(actual),
        expr(f"1 - try_divide(avg(pow({actual} - {predicted}, 2)), var_pop({actual}))"),
    )


def approx_quantiles(col_name: str, probabilities: Mapping[str, float]) -> list[Column]:
    """Return one approximate quantile column per named probability, all from a single mergeable sketch."""
    quantiles = percentile_approx(
        col_name, list(probabilities.values()), SKETCH_ACCURACY
    )
    return [quantiles[index].alias(label) for index, label in enumerate(probabilities)]


def deterministic_rand(keys: Sequence[str], seed: int) -> Column:
    """Hash the keys to a pseudorandom number in [0, 1) that is stable across runs and independent of partitioning."""
    # Use the top 53 bits of the hash, which a double can represent exactly.
    return shiftright(xxhash64(*keys, lit(seed)), 11) / 2.0**53 + 0.5


def held_out(key: str, fraction: float, seed: int) -> Column:
    """Flag a deterministic pseudorandom ``fraction`` of the keys as the holdout set."""
    return deterministic_rand([key], seed) < fraction
