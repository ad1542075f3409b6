"""Jobs that process raw API responses ingested from the ad platforms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.config import DEFAULTS, Config
from spendlens.operators.campaigns import CAMPAIGN_DAY_KEY, RATIOS
from spendlens.operators.quality import summarize_tables, assess_table_quality
from spendlens.plans.inputs import format_result
from spendlens.session import checkpoint_df, resolve_output_dir
from spendlens.sources.batches import BACKFILL_BATCHES, arrival_batches
from spendlens.sources.feed_sync import sync_feeds
from spendlens.sources.feeds import (
    account_for_records,
    campaign_feed,
    keyword_feed,
    parse_records,
    product_feed,
)
from spendlens.sources.restated import RestatedTable
from spendlens.sources.schemas import MEASURES
from spendlens.sources.tables import read_table
from spendlens.sources.warehouse import Warehouse

_RESTATED_DAY_SCHEMA = (
    "platform string, campaign_id string, report_date date, impressions bigint, clicks bigint, spend double,"
    " sales double, orders bigint"
)


def feed_campaign_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize valid records of enabled campaigns from all platforms to a common schema, with ratio metrics."""
    output_cols = (
        "record_id",
        "platform",
        "campaign_id",
        "report_date",
        "campaign_type",
        *MEASURES,
        *RATIOS,
    )
    return format_result(
        campaign_feed(_read_parsed_records(spark, data_dir)), *output_cols
    )


def feed_keyword_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize valid records of enabled keywords from all platforms to a common schema."""
    id_cols = (
        "record_id",
        "platform",
        "keyword_id",
        "campaign_id",
        "keyword",
        "match_type",
        "report_date",
    )
    return format_result(
        keyword_feed(_read_parsed_records(spark, data_dir)), *id_cols, *MEASURES, "bid"
    )


def feed_product_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid product sales records with total sales and margin per unit."""
    reported_cols = (
        "organic_sales",
        "paid_sales",
        "units_sold",
        "cost_per_unit",
        "selling_price",
    )
    output_cols = (
        "record_id",
        "platform",
        "asin",
        "report_date",
        *reported_cols,
        "total_sales",
        "margin_per_unit",
    )
    return format_result(
        product_feed(_read_parsed_records(spark, data_dir)), *output_cols
    )


def feed_quality_report(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Check each feed's accepted records before a sync: missing values, duplicates, negative measures, date coverage."""
    parsed_df = checkpoint_df(_read_parsed_records(spark, data_dir).drop("payload"))
    feeds = {
        "campaigns": campaign_feed(parsed_df),
        "keywords": keyword_feed(parsed_df),
        "products": product_feed(parsed_df),
    }
    # Refetched records differ only in these two columns, so drop them to detect duplicates.
    return summarize_tables(
        feeds,
        lambda _, df: assess_table_quality(
            df.drop("record_id", "fetched_at"), config.monitoring
        ),
    )


def platform_feed_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sync all feeds to the warehouse, quarantine invalid records, and return a record reconciliation report.

    A feed that fails to load is logged and skipped; the warehouse's ``loads`` table records each feed's status.
    """
    parsed_df = checkpoint_df(_read_parsed_records(spark, data_dir))
    sync_feeds(
        parsed_df, Warehouse(spark, resolve_output_dir(spark, output_dir, "warehouse"))
    )
    return account_for_records(parsed_df)


def feed_restatement_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Upsert the campaign feed in batches into a table that holds the latest version of each campaign-day."""
    campaign_table = RestatedTable(
        spark,
        resolve_output_dir(spark, output_dir, "restatements"),
        _RESTATED_DAY_SCHEMA,
        CAMPAIGN_DAY_KEY,
    )
    for batch in arrival_batches(
        checkpoint_df(campaign_feed(_read_parsed_records(spark, data_dir))),
        "fetched_at",
        batches,
    ):
        campaign_table.apply(batch)
    output_cols = (
        "platform",
        "campaign_id",
        "report_date",
        "record_id",
        *MEASURES,
        "versions",
    )
    return format_result(campaign_table.current.read(), *output_cols)


def _read_parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_records(read_table(spark, data_dir, "feed_records"))
