"""Readers for a folder of source tables, each at ``<folder>/<kind>.parquet`` or else ``<folder>/<kind>.csv``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendlens.session import create_literal_df
from spendlens.sources.csv_files import read_csv
from spendlens.sources.paths import exists
from spendlens.sources.schemas import (
    WAREHOUSE_SOURCES,
    conform_to_schema,
    get_schema,
    normalize_column_names,
)


def get_table_path(data_dir: str, kind: str, file_format: str = "parquet") -> str:
    """Return the path of a source table, which may be a single file or a directory."""
    return f"{data_dir}/{kind}.{file_format}"


def read_if_present(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame | None:
    """Read the Parquet table at ``path``, or return ``None`` if the path does not exist."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path) if exists(spark, path) else None


def read_table(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read a raw source table and conform it to its schema. Raises if the table or a required column is missing."""
    df = _read_source_if_present(spark, data_dir, kind)
    if df is None:
        raise FileNotFoundError(
            f"{data_dir} holds neither {kind}.parquet nor {kind}.csv"
        )
    return conform_to_schema(df, kind)


def read_optional_table(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read an optional source table, or return an empty DataFrame if it is missing."""
    df = _read_source_if_present(spark, data_dir, kind)
    return (
        create_literal_df(spark, [], get_schema(kind).ddl)
        if df is None
        else conform_to_schema(df, kind)
    )


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the declared columns present in ``product_costs``; return no rows if it or ``report_date`` is missing.

    Missing columns must not be filled with nulls: costing treats a null as 0 but uses a default for a missing column.
    """
    df = _read_source_if_present(spark, data_dir, "product_costs")
    schema = get_schema("product_costs")
    if df is None or "report_date" not in df.columns:
        return create_literal_df(spark, [], schema.ddl)
    present_columns = [name for name in schema.columns if name in df.columns]
    return df.selectExpr(
        *(
            f"CAST({name} AS {schema.columns[name]}) AS {name}"
            for name in present_columns
        )
    )


def read_warehouse_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the five warehouse source tables, keyed by kind."""
    return {kind: read_table(spark, data_dir, kind) for kind in WAREHOUSE_SOURCES}


def _read_source_if_present(
    spark: SparkSession, data_dir: str, kind: str
) -> DataFrame | None:
    get_schema(kind)
    df = read_if_present(spark, get_table_path(data_dir, kind))
    csv_path = get_table_path(data_dir, kind, "csv")
    if df is None and exists(spark, csv_path):
        df = read_csv(spark, csv_path)
    return None if df is None else normalize_column_names(df)
