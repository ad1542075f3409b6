"""Return on ad spend (ROAS), with adjustments for costs, lifetime value, working capital and tax.

Each formula takes double columns and works at any grain: day, campaign or account.
ROAS is 0 unless spend is positive. Break-even ROAS and payback period are infinite when unreachable.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from spendlens.config import DAYS_PER_YEAR, DEFAULTS, FinanceConfig
from spendlens.functions.arithmetic import (
    TOLERANCE,
    clip,
    label_by_threshold,
    divide_or_zero,
)

MONTHS_PER_YEAR = 12

# Minimum ROAS for each performance band; anything lower is 'poor'.
ROAS_BANDS = {"excellent": 4.0, "good": 2.5, "fair": 1.5}


def discount_factor(days: Column, config: FinanceConfig = DEFAULTS.finance) -> Column:
    """Return the present value of a unit cash flow ``days`` days in the future."""
    return F.pow(1 + config.daily_discount_rate, -days)


def roas_band(roas: Column) -> Column:
    """Map ROAS to its performance band."""
    return label_by_threshold(roas + TOLERANCE, ROAS_BANDS, "poor")


def margin_metrics(
    revenue: Column, spend: Column, variable_costs: Column
) -> dict[str, Column]:
    """Compute ROAS before costs, net of ``variable_costs`` (COGS and fees), and net of ad spend as well."""
    margin_before_ads = revenue - variable_costs
    margin = margin_before_ads - spend
    return {
        "basic_roas": divide_or_zero(revenue, spend),
        "true_roas": divide_or_zero(margin_before_ads, spend),
        "contribution_margin": margin,
        "contribution_margin_rate": divide_or_zero(margin, revenue),
        "contribution_roas": divide_or_zero(margin, spend),
        "breakeven_roas": when(
            (revenue > 0) & (margin > TOLERANCE), revenue / margin
        ).otherwise(math.inf),
    }


def lifetime_value_metrics(
    order_value: Column, spend: Column, config: FinanceConfig = DEFAULTS.finance
) -> dict[str, Column]:
    """Compute CLV as the discounted gross margin on recurring orders of ``order_value``, and compare it to spend."""
    lifetime_value = order_value * (config.gross_margin_rate * config.lifetime_orders)
    monthly_margin = order_value * (
        config.gross_margin_rate * config.orders_per_year / MONTHS_PER_YEAR
    )
    return {
        "lifetime_value": lifetime_value,
        "clv_roas": divide_or_zero(lifetime_value, spend),
        "clv_multiple": divide_or_zero(lifetime_value, order_value),
        "payback_period_months": when(
            monthly_margin > 0, spend / monthly_margin
        ).otherwise(math.inf),
    }


def working_capital_metrics(
    revenue: Column, spend: Column, config: FinanceConfig = DEFAULTS.finance
) -> dict[str, Column]:
    """Compute ROAS net of annual working capital cost, using the configured receivable, inventory and payable days."""
    receivable = revenue * (config.payment_terms_days / DAYS_PER_YEAR)
    inventory = spend * (
        config.inventory_share_of_spend * config.inventory_days / DAYS_PER_YEAR
    )
    payable = spend * (config.payable_days / DAYS_PER_YEAR)
    net_working_capital = receivable + inventory - payable
    carrying_cost = net_working_capital * config.carrying_cost_rate
    return {
        "accounts_receivable": receivable,
        "inventory_investment": inventory,
        "accounts_payable": payable,
        "net_working_capital": net_working_capital,
        "wc_carrying_cost": carrying_cost,
        "wc_adjusted_roas": divide_or_zero(revenue - carrying_cost, spend),
        "wc_impact_percentage": divide_or_zero(carrying_cost * 100, revenue),
    }


def tax_metrics(
    revenue: Column,
    spend: Column,
    config: FinanceConfig = DEFAULTS.finance,
    other_deductions: Column | float = 0.0,
) -> dict[str, Column]:
    """Compute after-tax ROAS and the tax shield from deducting ad spend. Tax on a loss is floored at 0."""
    profit = revenue - spend - other_deductions
    tax = clip(profit * config.tax_rate, 0, None)
    tax_shield = spend * config.tax_rate
    return {
        "taxable_income": profit,
        "tax_liability": tax,
        "after_tax_profit": profit - tax,
        "tax_adjusted_roas": divide_or_zero(revenue - tax, spend),
        "tax_shield_value": tax_shield,
        "effective_ad_cost": spend - tax_shield,
    }
