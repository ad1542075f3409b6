"""Data quality checks and profiling for raw tables. Each table is scanned once, and tasks emit only aggregates."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from spendlens.config import DEFAULTS, MonitoringConfig
from spendlens.functions.arithmetic import sum_columns, case_when, divide_or_null
from spendlens.functions.shapes import alias_columns
from spendlens.sources.schemas import MEASURES


def summarize_tables(
    tables: Mapping[str, DataFrame], summarize: Callable[[str, DataFrame], DataFrame]
) -> DataFrame:
    """Union the results of ``summarize(name, df)`` for all tables, adding the table name as ``source_table``."""
    summaries = [
        summarize(name, df).select(lit(name).alias("source_table"), "*")
        for name, df in tables.items()
    ]
    return reduce(lambda acc, summary: acc.unionByName(summary), summaries)


def assess_table_quality(
    df: DataFrame,
    config: MonitoringConfig = DEFAULTS.monitoring,
    id_column: str | None = None,
) -> DataFrame:
    """Return a one-row quality report covering missing values, duplicate rows, negative measures and date coverage.

    If ``id_column`` alone identifies duplicates, pass it to mask most other columns and reduce the shuffle size.
    """
    if id_column:
        df = _mask_columns(df, keep=(id_column, "report_date", *MEASURES))
    fields = df.schema.fields
    columns = [field.name for field in fields]
    row_count = expr("coalesce(sum(_copies), 0)")
    missing_counts = {
        field.name: expr(f"sum(if({_is_missing(field)}, _copies, 0))")
        for field in fields
    }
    single_date_expr = (
        "min(report_date) = max(report_date)" if "report_date" in columns else "false"
    )
    metrics_df = (
        df.groupBy(*columns)
        .agg(count("*").alias("_copies"))
        .agg(
            *alias_columns(
                record_count=row_count,
                missing_data_rate=divide_or_null(
                    sum_columns(missing_counts.values()), row_count * len(fields)
                ),
                high_missing_columns=_get_matching_names(
                    {
                        name: try_divide(n, row_count) > config.max_missing_rate
                        for name, n in missing_counts.items()
                    }
                ),
                duplicate_count=row_count - count("*"),
                negative_columns=_get_matching_names(
                    {name: F.min(name) < 0 for name in MEASURES if name in columns}
                ),
                single_date=expr(f"coalesce({single_date_expr}, false)"),
            )
        )
    )
    has_issues = expr(
        "size(high_missing_columns) + size(negative_columns) + duplicate_count > 0 OR single_date"
    )
    status = case_when(
        [(col("record_count") == 0, "empty"), (has_issues, "issues_found")], "good"
    )
    return metrics_df.withColumn("status", status)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its missing count and, if numeric, its min, max, stddev and constant flag."""

    def build_profile_expr(field: StructField) -> str:
        is_missing = _is_missing(field)
        value = (
            f"if({is_missing}, NULL, `{field.name}`)"
            if isinstance(field.dataType, NumericType)
            else "double(NULL)"
        )
        is_constant = f"count({value}) > 1 AND min({value}) = max({value})"
        return f"""struct(
            count(*) AS row_count,
            count_if({is_missing}) AS missing_count,
            double(min({value})) AS min_value,
            double(max({value})) AS max_value,
            stddev_samp({value}) AS std_value,
            {is_constant if isinstance(field.dataType, NumericType) else "boolean(NULL)"} AS is_constant
        ) AS `{field.name}`"""

    profiles = df.selectExpr(*map(build_profile_expr, df.schema.fields))
    return profiles.unpivot([], None, "column_name", "profile").select(
        "column_name", "profile.*"
    )


def compute_control_totals(df: DataFrame, amount_column: str) -> DataFrame:
    """Return one row of control totals for reconciliation: row count, null count, string length and amount."""
    fields = df.schema.fields
    null_count_exprs = [f"count_if(`{field.name}` IS NULL)" for field in fields]
    string_columns = [
        field.name for field in fields if isinstance(field.dataType, StringType)
    ]
    length_exprs = [f"coalesce(sum(length(`{name}`)), 0)" for name in string_columns]
    return df.selectExpr(
        "count(*) AS row_count",
        f"{' + '.join(null_count_exprs)} AS null_cells",
        f"{' + '.join(length_exprs) or '0L'} AS text_length",
        f"double(coalesce(sum({amount_column}), 0)) AS amount",
    )


def _is_missing(field: StructField) -> str:
    """Return a SQL predicate matching null or NaN values. Empty strings do not count as missing."""
    if isinstance(field.dataType, DoubleType | FloatType):
        return f"(`{field.name}` IS NULL OR isnan(`{field.name}`))"
    return f"(`{field.name}` IS NULL)"


def _mask_columns(df: DataFrame, keep: Collection[str]) -> DataFrame:
    """Replace each column not in ``keep`` with true where it has a value and null where it is missing."""
    masked_fields = [field for field in df.schema if field.name not in keep]
    return df.withColumns(
        {
            field.name: expr(f"if({_is_missing(field)}, NULL, true)")
            for field in masked_fields
        }
    )


def _get_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array of the names whose condition is true."""
    names = array(*(when(conditions[name], name) for name in sorted(conditions)))
    return array_compact(names.cast("array<string>"))
