"""Exact, linearly interpolated quantiles for datasets of any size.

Spark's ``percentile`` holds every distinct value of a group in one task. Clamping the values to a bracket around
the target rank preserves that rank's value but removes nearly all distinct values. Quantile sketches narrow one
bracket per quantile until it contains few values, and ``percentile`` then runs on the clamped values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    percentile,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from spendlens.operators.scaling.joins import broadcast_if_small, join_lookup
from spendlens.session import checkpoint_df

# Maximum number of distinct values collected in one task per quantile.
MAX_COLLECTED_VALUES = 100_000

# Number of equal rank steps per sketch. The rank error is at most a tenth of a step.
_QUANTILE_STEPS = 1_000
_SKETCH_ACCURACY = 10 * _QUANTILE_STEPS
# A narrowed bracket spans at most four steps plus the error at both bounds.
_REDUCTION_FACTOR = _QUANTILE_STEPS / 5


def compute_exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    group_cols: Sequence[str] = (),
    max_collected_values: int = MAX_COLLECTED_VALUES,
) -> DataFrame:
    """Return one row per group, with an exact quantile column for each named probability. Nulls are ignored.

    Each 200-fold reduction needed to reach ``max_collected_values`` scans ``df`` again, so pass a checkpointed or
    stored table.
    """
    values_df = df.selectExpr(*group_cols, f"CAST({column} AS DOUBLE) AS _value")
    unbounded_bracket = expr(
        "named_struct('low', double('-Infinity'), 'high', double('Infinity'))"
    )
    bracketed_df = values_df.withColumns(
        dict.fromkeys(probabilities, unbounded_bracket)
    )
    candidate_count = values_df.count()
    while candidate_count > max_collected_values:
        brackets_df = checkpoint_df(
            _narrow_brackets(bracketed_df, probabilities, group_cols)
        )
        bracketed_df = join_lookup(
            values_df,
            broadcast_if_small(brackets_df) if group_cols else brackets_df,
            group_cols,
        )
        candidate_count /= _REDUCTION_FACTOR
    return bracketed_df.groupBy(*group_cols).agg(
        *(
            expr(
                f"percentile(least(greatest(_value, {name}.low), {name}.high), {probability}D)"
                f" FILTER (WHERE _value IS NOT NULL) AS {name}"
            )
            for name, probability in probabilities.items()
        )
    )


def compute_weighted_medians(
    df: DataFrame,
    columns: Sequence[str],
    weight_col: str,
    max_collected_values: int = MAX_COLLECTED_VALUES,
) -> DataFrame:
    """Return one row with the exact median of each double column, using ``weight_col`` as the frequency weight.

    Sketches do not support weights, so a table too large for one task is range-partitioned and the median is found
    from cumulative weights. ``df`` is scanned more than once; pass a checkpointed or stored table.
    """
    if df.count() <= max_collected_values:
        return df.agg(
            *(percentile(name, 0.5, col(weight_col)).alias(name) for name in columns)
        )
    partitioned_df = checkpoint_df(
        df.unpivot([weight_col], list(columns), "_column", "_value")
        .groupBy("_column", "_value")
        .agg(F.sum(weight_col).alias("_weight"))
        .repartitionByRange("_column", "_value")
        .withColumn("_range", spark_partition_id())
    )
    column_window = Window.partitionBy("_column")
    offsets_df = (
        partitioned_df.groupBy("_column", "_range")
        .agg(F.sum("_weight").alias("_weight"))
        .withColumn(
            "_before",
            F.sum("_weight").over(column_window.orderBy("_range")) - col("_weight"),
        )
        .withColumn("_total", F.sum("_weight").over(column_window))
        .drop("_weight")
    )
    range_window = Window.partitionBy("_column", "_range").orderBy("_value")
    median_sql = "(min(if(2 * _reached >= _total, _value, NULL)) + min(if(2 * _reached > _total, _value, NULL))) / 2"
    return (
        join_lookup(partitioned_df, offsets_df, ["_column", "_range"])
        .withColumn("_reached", col("_before") + F.sum("_weight").over(range_window))
        .groupBy("_column")
        .agg(expr(median_sql).alias("_median"))
        .groupBy()
        .pivot("_column", list(columns))
        .max("_median")
    )


def _narrow_brackets(
    bracketed_df: DataFrame,
    probabilities: Mapping[str, float],
    group_cols: Sequence[str],
) -> DataFrame:
    """Sketch the values strictly inside each bracket and narrow it to the steps that enclose the target rank."""
    percentages_sql = ", ".join(
        f"{step / _QUANTILE_STEPS}D" for step in range(_QUANTILE_STEPS + 1)
    )

    def build_sketch(name: str) -> Column:
        in_bracket_sql = (
            f"if(_value > {name}.low AND _value < {name}.high, _value, NULL)"
        )
        return expr(f"""struct(
                min({name}.low) AS low,
                min({name}.high) AS high,
                count_if(_value <= {name}.low) AS below,
                count({in_bracket_sql}) AS inside,
                percentile_approx({in_bracket_sql}, array({percentages_sql}), {_SKETCH_ACCURACY}) AS steps
            ) AS {name}""")

    sketches_df = bracketed_df.groupBy(*group_cols).agg(
        count("_value").alias("_size"), *map(build_sketch, probabilities)
    )
    max_rank = col("_size") - 1
    brackets = {
        name: _get_rank_bracket(col(name), max_rank * probability)
        for name, probability in probabilities.items()
    }
    return sketches_df.withColumns(brackets).drop("_size")


def _get_rank_bracket(sketch: Column, rank: Column) -> Column:
    """Return a bracket enclosing the two values adjacent to the zero-based ``rank``, with a one-step margin."""
    below_count = sketch["below"]
    inside_count = sketch["inside"]
    quantiles = sketch["steps"]
    low_step = (
        floor(try_divide((floor(rank) - below_count) * _QUANTILE_STEPS, inside_count))
        - 1
    )
    high_step = (
        ceil(try_divide((ceil(rank) + 1 - below_count) * _QUANTILE_STEPS, inside_count))
        + 1
    )
    low = when(
        low_step >= 0, get(quantiles, least(low_step, lit(_QUANTILE_STEPS)).cast("int"))
    )
    high = when(
        high_step <= _QUANTILE_STEPS,
        get(quantiles, greatest(high_step, lit(0)).cast("int")),
    )
    return struct(
        low.otherwise(sketch["low"]).alias("low"),
        high.otherwise(sketch["high"]).alias("high"),
    )
