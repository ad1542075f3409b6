"""Daily margins, working capital, cash timing and platform fees. Each step is a projection without a shuffle.

All functions except ``with_platform_fees`` require the columns added by ``with_ledger_costs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, expr, floor, lit, when

from spendlens.config import DAYS_PER_YEAR, DEFAULTS, FinanceConfig
from spendlens.functions.arithmetic import case_when, safe_divide, as_double
from spendlens.functions.roi import discount_factor

DAYS_PER_MONTH = 30


def with_margins(daily_costs: DataFrame) -> DataFrame:
    """Add contribution margin metrics, net of platform fees, cost of goods, fulfillment, storage and ad spend."""
    sales = as_double("sales")
    spend = as_double("spend")
    net_revenue = sales - col("platform_fees")
    variable_costs = (
        expr("cost_of_goods_sold + fulfillment_fees + storage_fees") + spend
    )
    margin = net_revenue - variable_costs
    return daily_costs.withColumns(
        {
            "net_revenue": net_revenue,
            "total_variable_costs": variable_costs,
            "contribution_margin": margin,
            "contribution_margin_rate": safe_divide(margin, sales),
            "margin_roas": safe_divide(margin, spend),
            "basic_roas": safe_divide(sales, spend),
        }
    )


def with_working_capital(
    daily_costs: DataFrame, config: FinanceConfig = DEFAULTS.finance
) -> DataFrame:
    """Add net working capital (daily amounts times months outstanding) and its carrying cost until payment."""
    sales = as_double("sales")
    spend = as_double("spend")
    payment_terms = col("payment_terms_days")
    receivable = sales * payment_terms / DAYS_PER_MONTH
    inventory = (
        spend * config.inventory_share_of_spend * config.inventory_days / DAYS_PER_MONTH
    )
    payable = spend * (config.payable_days / DAYS_PER_MONTH)
    net_working_capital = receivable + inventory - payable
    carrying_cost = (
        net_working_capital * col("carrying_cost_rate") / DAYS_PER_YEAR * payment_terms
    )
    return daily_costs.withColumns(
        {
            "accounts_receivable": receivable,
            "inventory_investment": inventory,
            "accounts_payable": payable,
            "net_working_capital": net_working_capital,
            "wc_carrying_cost": carrying_cost,
            "wc_adjusted_roas": safe_divide(sales - carrying_cost, spend),
        }
    )


def with_cash_timing(
    daily_costs: DataFrame, config: FinanceConfig = DEFAULTS.finance
) -> DataFrame:
    """Add the cash inflow date and the present value of sales as of the report date."""
    sales = as_double("sales")
    days_to_payment = floor("payment_terms_days")
    discount = discount_factor(days_to_payment, config)
    present_value = sales * discount
    return daily_costs.withColumns(
        {
            "days_to_payment": days_to_payment,
            "cash_inflow_date": date_add("report_date", days_to_payment.cast("int")),
            "discount_factor": discount,
            "npv_sales": present_value,
            "npv_roas": safe_divide(present_value, "spend"),
            "cash_flow_impact": sales - present_value,
        }
    )


def with_platform_fees(
    daily_df: DataFrame, config: FinanceConfig = DEFAULTS.finance
) -> DataFrame:
    """Add fees from each platform's fee schedule and the profit net of those fees.

    Unknown platforms and days without sales use the default schedule.
    """
    sales = as_double("sales")
    platform = when(col("sales") != 0, col("platform"))
    schedules = (
        (platform == name, lit(list(fees)))
        for name, fees in config.platform_fees.items()
    )
    schedule = case_when(schedules, lit(list(config.other_platform_fees)))
    referral = sales * schedule[0]
    fulfillment = col("orders") * schedule[1]
    storage = schedule[2]
    fees = referral + fulfillment + storage
    net_revenue = sales - fees
    return daily_df.withColumns(
        {
            "referral_fee": referral,
            "fulfillment_fee": fulfillment,
            "storage_fee": storage,
            "total_platform_costs": fees,
            "platform_adjusted_revenue": net_revenue,
            "platform_profit": net_revenue - as_double("spend"),
            "platform_adjusted_roas": safe_divide(net_revenue, "spend"),
            "platform_margin_rate": safe_divide(net_revenue, sales),
        }
    )
