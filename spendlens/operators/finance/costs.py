"""Join campaign-days to ledger costs and advertised product sales.

The lookup table is always aggregated to one row per join key first to prevent join fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, lit, try_mod

from spendlens.config import DEFAULTS, FinanceConfig
from spendlens.functions.arithmetic import case_when, as_double
from spendlens.functions.shapes import alias_columns
from spendlens.operators.campaigns import (
    CAMPAIGN_DAY_KEY,
    has_campaign_day_key,
    sum_measures,
)
from spendlens.operators.scaling.joins import (
    broadcast_if_small,
    join_lookup,
    join_lookup_by_date,
    salted_join,
)
from spendlens.operators.scaling.ranking import with_ordinal
from spendlens.session import checkpoint_df

# Campaign-day columns required by the financial analysis.
COSTED_COLUMNS = (*CAMPAIGN_DAY_KEY, "spend", "sales", "orders", "roas")
UNIT_METRICS = ("cost_per_unit", "selling_price", "margin_per_unit")


def get_default_costs(config: FinanceConfig) -> dict[str, Column]:
    """Return the default expression for each cost column, used for campaign-days without ledger data."""
    return {
        "cost_of_goods_sold": as_double("sales") * config.goods_cost_rate,
        "platform_fees": as_double("sales") * config.platform_fee_rate,
        "fulfillment_fees": as_double("orders") * config.fulfillment_cost_per_order,
        "storage_fees": as_double(config.storage_cost_per_day),
        "payment_terms_days": as_double(config.payment_terms_days),
        "carrying_cost_rate": as_double(config.carrying_cost_rate),
    }


def with_daily_mean_costs(
    daily_df: DataFrame, ledger: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add the daily mean of each given ledger column, or null for dates without postings."""
    by_date = _aggregate_totals(ledger, ["report_date"], columns).selectExpr(
        "report_date", *_build_mean_exprs(columns)
    )
    # Safe to broadcast: one row per date, regardless of ledger size.
    return daily_df.join(broadcast(by_date), "report_date", "left")


def with_ledger_costs(
    daily_df: DataFrame,
    ledger: DataFrame,
    settings: DataFrame,
    config: FinanceConfig = DEFAULTS.finance,
) -> DataFrame:
    """Add the ledger cost columns from the most specific source available, recorded in ``cost_source``.

    The fallback order is the daily mean for the campaign's product ('product'), the daily mean of all postings
    ('date'), then the configured value ('default'). Columns missing from the ledger always use their default.
    """
    defaults = get_default_costs(config)
    columns = [name for name in defaults if name in ledger.columns]
    if not columns or "report_date" not in ledger.columns:
        return daily_df.withColumns({"cost_source": lit("default"), **defaults})
    if "asin" not in ledger.columns:
        ledger = ledger.withColumn("asin", lit(None).cast("string"))

    join_keys = ["_asin", "report_date"]
    product_totals = _aggregate_totals(
        ledger.withColumnRenamed("asin", "_asin"), join_keys, columns
    )
    date_totals = product_totals.groupBy("report_date").agg(
        *sum_measures("postings", *columns)
    )
    by_product = product_totals.selectExpr(
        *join_keys, "true AS _has_product", *_build_mean_exprs(columns, "_product_")
    )
    # Safe to broadcast: one row per date, regardless of ledger size.
    by_date = broadcast(
        date_totals.selectExpr(
            "report_date", "true AS _has_date", *_build_mean_exprs(columns, "_date_")
        )
    )
    mapped_df = daily_df.join(
        settings.selectExpr("campaign_id", "asin AS _asin"), "campaign_id", "left"
    )
    joined_df = join_lookup(mapped_df, by_product, join_keys).join(
        by_date, "report_date", "left"
    )

    def get_ledger_cost(name: str) -> Column:
        return expr(f"coalesce(if(_asin IS NULL, NULL, _product_{name}), _date_{name})")

    sources = [
        (expr("_has_product AND _asin IS NOT NULL"), "product"),
        (col("_has_date"), "date"),
    ]
    costs = defaults | {
        name: coalesce(get_ledger_cost(name), defaults[name]) for name in columns
    }
    return joined_df.select(
        *daily_df.columns,
        *alias_columns(cost_source=case_when(sources, "default"), **costs),
    )


def map_campaigns_to_products(
    reports: DataFrame, settings: DataFrame, product_reports: DataFrame
) -> DataFrame:
    """Map each campaign with a valid report to a product, recording the method in ``mapping``.

    Campaigns without a configured product ('settings') are assigned reported products cyclically, with both sides
    sorted ('round_robin'). This placeholder keeps them in product reports but does not reflect a real association.
    """
    campaign_ids = (
        reports.filter(has_campaign_day_key()).select("campaign_id").distinct()
    )
    campaigns = campaign_ids.join(
        settings.select("campaign_id", "asin"), "campaign_id", "left"
    )
    unmapped_df = campaigns.filter("asin IS NULL").selectExpr(
        "'campaign' AS list", "campaign_id AS name"
    )
    products = (
        product_reports.filter("asin IS NOT NULL")
        .selectExpr("'product' AS list", "asin AS name")
        .distinct()
    )
    indexed_df = with_ordinal(
        unmapped_df.unionByName(products), within="list", order="name"
    )

    indexed_products = indexed_df.filter("list = 'product'").selectExpr(
        "name AS asin", "ordinal AS turn"
    )
    product_index = try_mod("ordinal", indexed_products.agg(count("*")).scalar())
    round_robin_df = (
        indexed_df.filter("list = 'campaign'")
        .withColumn("turn", product_index)
        .join(indexed_products, "turn", "left")
        .selectExpr("name AS campaign_id", "asin", "'round_robin' AS mapping")
    )
    return (
        campaigns.filter("asin IS NOT NULL")
        .withColumn("mapping", lit("settings"))
        .unionByName(round_robin_df)
    )


def with_product_sales(
    daily_df: DataFrame, product_mapping: DataFrame, product_reports: DataFrame
) -> DataFrame:
    """Add each campaign's mapped product with its daily sales, units sold and mean unit metrics."""
    product_days = _aggregate_totals(
        product_reports.filter("asin IS NOT NULL"),
        ["asin", "report_date"],
        ["total_sales", "units_sold", *UNIT_METRICS],
    ).selectExpr(
        "asin",
        "report_date",
        "total_sales",
        "units_sold",
        *_build_mean_exprs(UNIT_METRICS),
    )
    product_mapping = checkpoint_df(product_mapping)
    product_sales = salted_join(
        product_days, product_mapping.select("campaign_id", "asin"), "asin"
    ).drop("asin")
    mapped_df = daily_df.join(
        broadcast_if_small(product_mapping), "campaign_id", "left"
    )
    return join_lookup_by_date(mapped_df, product_sales, "campaign_id", "report_date")


def _aggregate_totals(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Sum ``columns`` per key over distinct rows with a non-null date, counting those rows as ``postings``."""
    # Filter explicitly: Spark infers this predicate for only some joins, which would prevent shuffle reuse.
    dated_df = df.filter("report_date IS NOT NULL")
    return (
        dated_df.distinct()
        .groupBy(*keys)
        .agg(count("*").alias("postings"), *sum_measures(*columns))
    )


def _build_mean_exprs(columns: Sequence[str], prefix: str = "") -> list[str]:
    return [f"double({name}) / postings AS {prefix}{name}" for name in columns]
