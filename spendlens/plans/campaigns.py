"""Jobs that report on and monitor campaign performance."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from spendlens.config import DEFAULTS, Config
from spendlens.operators import monitoring
from spendlens.operators.campaigns import (
    CAMPAIGN_DAY_KEY,
    get_campaign_performance,
    get_latest_report_date,
    compute_monthly_roas_distribution,
    with_rolling_metrics,
)
from spendlens.operators.finance.costs import (
    UNIT_METRICS,
    map_campaigns_to_products,
    with_daily_mean_costs,
    with_product_sales,
)
from spendlens.period import ALL_TIME, Period
from spendlens.plans.inputs import JobInputs, format_result
from spendlens.sources.schemas import MEASURES

DEFAULT_RANGE_DAYS = 60


def campaign_performance_range(
    spark: SparkSession,
    data_dir: str,
    period: Period = ALL_TIME,
    platform: str | None = "amazon",
) -> DataFrame:
    """Return daily campaign metrics for a period on one platform, or on all if ``platform`` is ``None``.

    The end date defaults to the latest report date, and the start date to 60 days before the end.
    """
    reports_df = JobInputs(spark, data_dir).reports
    end = period.end or get_latest_report_date(reports_df)
    start = period.start or (end and end - timedelta(days=DEFAULT_RANGE_DAYS))
    campaign_days_df = get_campaign_performance(
        reports_df, Period(start, end), platform
    )
    return format_result(campaign_days_df, *CAMPAIGN_DAY_KEY, *MEASURES, "roas", "acos")


def campaign_rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling spend, sales, ROAS and ACoS over each campaign's last 7, 14, 30 and 90 rows."""
    campaign_days_df = JobInputs(spark, data_dir).days.select(
        *CAMPAIGN_DAY_KEY, "spend", "sales"
    )
    return format_result(with_rolling_metrics(campaign_days_df).drop("spend", "sales"))


def approx_roas_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily ROAS quantiles per platform and month."""
    return compute_monthly_roas_distribution(JobInputs(spark, data_dir).days)


def unified_campaign_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each campaign-day to the mean ledger costs for its date."""
    inputs = JobInputs(spark, data_dir)
    cost_cols = (
        "cost_of_goods_sold",
        "platform_fees",
        "fulfillment_fees",
        "carrying_cost_rate",
    )
    campaign_costs_df = with_daily_mean_costs(
        inputs.days, inputs.optional_table("product_costs"), cost_cols
    )
    return format_result(
        campaign_costs_df, *CAMPAIGN_DAY_KEY, "spend", "sales", "orders", *cost_cols
    )


def campaign_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each campaign-day to the sales, price and unit cost of the advertised product."""
    inputs = JobInputs(spark, data_dir)
    product_reports_df = inputs.table("product_reports")
    product_mapping_df = map_campaigns_to_products(
        inputs.reports, inputs.settings, product_reports_df
    )
    output_cols = (
        *CAMPAIGN_DAY_KEY,
        "asin",
        "mapping",
        "spend",
        "sales",
        "total_sales",
        "units_sold",
        *UNIT_METRICS,
    )
    return format_result(
        with_product_sales(inputs.days, product_mapping_df, product_reports_df),
        *output_cols,
    )


def campaign_decline_alerts(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Return alerts for campaigns with a sharp week-over-week decline in ROAS or sales."""
    return monitoring.decline_alerts(JobInputs(spark, data_dir).days, config.monitoring)


def campaign_outlier_days(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Return the campaign-days whose spend, sales or ROAS is an outlier for that campaign."""
    return monitoring.outlier_days(JobInputs(spark, data_dir).days, config.monitoring)


def campaign_data_freshness(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Report data freshness per campaign and platform relative to ``as_of`` (default: the latest report date)."""
    return monitoring.data_freshness(JobInputs(spark, data_dir).reports, as_of)
