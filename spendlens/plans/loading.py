"""Jobs that validate, load and export the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.config import DEFAULTS, Config
from spendlens.operators.campaigns import (
    CAMPAIGN_DAY_KEY,
    RATIOS,
    is_late,
    audit_late_reports,
)
from spendlens.operators.quality import (
    profile_columns,
    compute_control_totals,
    summarize_tables,
    assess_table_quality,
)
from spendlens.plans.inputs import JobInputs, format_result
from spendlens.session import map_concurrently, resolve_output_dir
from spendlens.sources.batches import BACKFILL_BATCHES, arrival_batches
from spendlens.sources.csv_files import read_csv
from spendlens.sources.keyword_history import KeywordHistory
from spendlens.sources.results import ResultStore
from spendlens.sources.schemas import MEASURES, get_schema
from spendlens.sources.tables import read_table, read_warehouse_sources, get_table_path
from spendlens.sources.warehouse import Warehouse


def data_quality_report(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Check each raw source for missing values, duplicates, negative measures and date coverage before loading."""
    sources = read_warehouse_sources(spark, data_dir)
    return summarize_tables(
        sources,
        lambda table_name, df: assess_table_quality(
            df, config.monitoring, get_schema(table_name).id_column
        ),
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw sources to find missing values and constant numeric columns."""
    return summarize_tables(
        read_warehouse_sources(spark, data_dir), lambda _, df: profile_columns(df)
    )


def warehouse_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the five sources into the warehouse and reconcile row counts. Idempotent and safe to restart.

    Campaign settings are stored too, so any analysis can use the warehouse as its ``data_dir``.
    """
    sources = read_warehouse_sources(spark, data_dir)
    warehouse = Warehouse(spark, resolve_output_dir(spark, output_dir, "warehouse"))
    JobInputs(spark, data_dir).loaded_into(warehouse)
    return summarize_tables(sources, warehouse.reconcile)


def campaign_daily_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load only the campaign reports and return the stored campaign-days with their efficiency ratios."""
    warehouse = Warehouse(spark, resolve_output_dir(spark, output_dir, "warehouse"))
    warehouse.load(
        {"campaign_reports": read_table(spark, data_dir, "campaign_reports")}
    )
    return format_result(
        warehouse.campaign_days.read(), *CAMPAIGN_DAY_KEY, *MEASURES, *RATIOS
    )


def campaign_late_row_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load on-time reports, merge in late-arriving ones, and return the resulting changes per campaign-day."""
    reports_df = read_table(spark, data_dir, "campaign_reports")
    warehouse = Warehouse(spark, resolve_output_dir(spark, output_dir, "warehouse"))
    warehouse.load({"campaign_reports": reports_df.filter(~is_late())})
    warehouse.load({"campaign_reports": reports_df.filter(is_late())})
    audit_df = audit_late_reports(warehouse.table("campaign_reports").read())
    merged_df = warehouse.campaign_days.read().select(
        *CAMPAIGN_DAY_KEY, "spend", "sales", "roas_rolling_7d"
    )
    return format_result(audit_df.join(merged_df, list(CAMPAIGN_DAY_KEY)))


def keyword_append_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Append the keyword reports in batches, skipping duplicates, and return the stored rows."""
    history = KeywordHistory(spark, resolve_output_dir(spark, output_dir, "warehouse"))
    for batch_df in arrival_batches(
        read_table(spark, data_dir, "keyword_reports"), "load_date", batches
    ):
        history.append(batch_df)
    return history.table.read()


def source_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each raw source to ``<table_name>.csv``, read the files back and return their control totals."""
    sources = read_warehouse_sources(spark, data_dir)
    store = ResultStore.for_job(spark, output_dir, "csv")
    map_concurrently(
        spark,
        lambda table_name: store.save_csv(f"{table_name}.csv", sources[table_name]),
        sources,
    )
    exported_tables = {
        table_name: read_csv(
            spark,
            get_table_path(store.path, table_name, "csv"),
            get_schema(table_name).ddl,
        )
        for table_name in sources
    }
    return summarize_tables(
        exported_tables,
        lambda table_name, df: compute_control_totals(
            df, get_schema(table_name).amount_column
        ),
    )
