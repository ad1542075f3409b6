"""ROI and ROAS metrics per campaign-day, campaign, lift test and portfolio."""

from __future__ import annotations

from datetime import date
from math import sqrt
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    datediff,
    expr,
    lit,
    struct,
    try_divide,
    var_pop,
    var_samp,
    when,
    zeroifnull,
)

from spendlens.config import DEFAULTS, Config, FinanceConfig
from spendlens.functions import roi
from spendlens.functions.arithmetic import (
    TOLERANCE,
    sum_columns,
    divide_or_null,
    divide_or_zero,
    as_double,
)
from spendlens.functions.shapes import alias_columns
from spendlens.operators.campaigns import sum_measures
from spendlens.operators.scaling.joins import with_scalars

# ROAS variance and sample size per arm assumed for a lift test's planned confidence interval.
PLANNED_VARIANCE = 0.1
PLANNED_OBSERVATIONS = 100

MIN_PORTFOLIO_STD = 1e-6


def with_returns(df: DataFrame, config: FinanceConfig = DEFAULTS.finance) -> DataFrame:
    """Add all ROI metrics and their composite score to rows with spend, sales, orders, cost of goods and fees."""
    sales = as_double("sales")
    spend = as_double("spend")
    costs = (
        expr("platform_fees + cost_of_goods_sold")
        + sales * config.fulfillment_cost_rate
    )
    order_value = sales / expr("greatest(orders, 1)")
    metrics_df = df.withColumns(
        {
            "avg_order_value": order_value,
            **roi.margin_metrics(sales, spend, costs),
            **roi.lifetime_value_metrics(order_value, spend, config),
            **roi.working_capital_metrics(sales, spend, config),
            **roi.tax_metrics(sales, spend, config),
        }
    )
    composite = sum_columns(
        col(name) * weight for name, weight in config.composite_weights.items()
    )
    return metrics_df.withColumns(
        {
            "composite_roi_score": composite,
            "risk_adjusted_roi": composite / (1 + config.default_volatility),
        }
    )


def with_standard_rate_returns(
    totals: DataFrame, config: FinanceConfig = DEFAULTS.finance
) -> DataFrame:
    """Apply ``with_returns`` without ledger data, estimating cost of goods and fees as fixed shares of sales."""
    estimated_costs = {
        "cost_of_goods_sold": as_double("sales") * config.goods_cost_rate,
        "platform_fees": as_double("sales") * config.platform_fee_rate,
    }
    return with_returns(totals.withColumns(estimated_costs), config)


def compute_present_value_returns(
    cash_flows: DataFrame,
    totals: DataFrame,
    valuation_date: date | None,
    config: FinanceConfig = DEFAULTS.finance,
) -> DataFrame:
    """Compute each campaign's cash flow NPV as of ``valuation_date`` and its ROAS using the spend in ``totals``.

    Earlier cash flows are compounded forward to that date. The result is empty if ``valuation_date`` is None.
    """
    amount = zeroifnull("amount")
    day_offset = datediff("flow_date", lit(valuation_date))
    valid_flows = cash_flows.filter(
        col("campaign_id").isNotNull() & day_offset.isNotNull()
    ).distinct()
    npv_df = valid_flows.groupBy("campaign_id").agg(
        *alias_columns(
            flows=F.count("*"),
            nominal_revenue=as_double(F.sum(amount)),
            npv_revenue=F.sum(
                as_double(amount) * roi.discount_factor(day_offset, config)
            ),
        )
    )
    return npv_df.join(
        totals.select("campaign_id", "spend"), "campaign_id", "left"
    ).withColumns(
        {
            "spend": zeroifnull("spend"),
            "npv_roas": divide_or_zero("npv_revenue", "spend"),
            "timing_impact": zeroifnull(
                divide_or_null(expr("npv_revenue - nominal_revenue"), "nominal_revenue")
            ),
        }
    )


def compute_incremental_returns(
    experiment_days: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Compute the incremental ROAS of treatment over control for each experiment.

    The confidence interval has a fixed width based on the planning assumptions. ``observed_std_error`` is the
    standard error estimated from each arm's daily ROAS and can be used to check those assumptions.
    """

    def aggregate_arm(name: str) -> Column:
        in_arm = col("arm") == name
        daily_roas = when(
            in_arm & (col("spend") > 0), divide_or_null(zeroifnull("revenue"), "spend")
        )
        totals = {
            measure: zeroifnull(F.sum(when(in_arm, col(measure))))
            for measure in ("spend", "revenue")
        }
        squared_std_error = try_divide(var_samp(daily_roas), F.count(daily_roas))
        return struct(*alias_columns(**totals, squared_error=squared_std_error)).alias(
            name
        )

    arm_stats = (
        experiment_days.filter("arm IN ('treatment', 'control')")
        .distinct()
        .groupBy("experiment_id")
        .agg(aggregate_arm("treatment"), aggregate_arm("control"))
    )
    incremental_revenue = expr("treatment.revenue - control.revenue")
    incremental_spend = expr("treatment.spend - control.spend")
    lift = divide_or_zero(incremental_revenue, incremental_spend)
    margin_of_error = NormalDist().inv_cdf((1 + confidence) / 2) * sqrt(
        2 * PLANNED_VARIANCE / PLANNED_OBSERVATIONS
    )
    return arm_stats.select(
        "experiment_id",
        *alias_columns(
            incremental_revenue=as_double(incremental_revenue),
            incremental_spend=as_double(incremental_spend),
            incremental_roas=lift,
            treatment_roas=divide_or_zero("treatment.revenue", "treatment.spend"),
            control_roas=divide_or_zero("control.revenue", "control.spend"),
            interval_lower=lift - margin_of_error,
            interval_upper=lift + margin_of_error,
            significant=F.abs(lift) > margin_of_error,
            observed_std_error=expr(
                "sqrt(treatment.squared_error + control.squared_error)"
            ),
        ),
    )


def compute_portfolio_returns(
    daily_df: DataFrame, settings: DataFrame, config: Config = DEFAULTS
) -> DataFrame:
    """Compute each portfolio's ROAS, risk-adjusted for the correlation between its campaigns' daily ROAS.

    For spend weights w and correlation matrix C, w'Cw is the variance of the weighted sum of standardized ROAS.
    That sum is aggregated per date, which avoids a pairwise join of campaigns.
    """
    scores = _compute_standard_scores(daily_df, config.allocation.idle_day_roas)
    first_day_flag = col("first_day").cast("int")
    num_dates = F.max("dates")
    sum_of_squares = _sum_squared_deviations(
        var_pop("swing"), avg("swing"), F.count("*"), num_dates
    )
    weighted_score_variance = try_divide(sum_of_squares, num_dates - 1)
    portfolios = (
        scores.join(settings.select("campaign_id", "portfolio_id"), "campaign_id")
        .groupBy("portfolio_id", "report_date", "dates")
        .agg(
            *sum_measures("spend", "sales"),
            *alias_columns(
                campaigns=F.sum(first_day_flag),
                swing=zeroifnull(F.sum(expr("campaign_spend * score"))),
                # A campaign with constant ROAS is treated as uncorrelated with the others.
                own_variance=F.sum(
                    expr("if(score IS NULL, campaign_spend * campaign_spend, 0)")
                    * first_day_flag
                ),
            ),
        )
        .groupBy("portfolio_id")
        .agg(
            *sum_measures("campaigns", "spend", "sales"),
            F.sqrt(zeroifnull(weighted_score_variance) + F.sum("own_variance")).alias(
                "spread"
            ),
        )
        .filter("spend > 0")
    )
    roas = divide_or_zero("sales", "spend")
    std = divide_or_zero("spread", "spend")
    sharpe = when(
        std >= MIN_PORTFOLIO_STD, (roas - config.finance.discount_rate) / std
    ).otherwise(0.0)
    return portfolios.select(
        "portfolio_id",
        "campaigns",
        *alias_columns(
            portfolio_roas=roas,
            portfolio_std=std,
            sharpe_ratio=sharpe,
            risk_adjusted_roas=roas * (1 + sharpe * config.finance.sharpe_premium),
            diversification_ratio=col("campaigns") / (1 + std),
        ),
    )


def _compute_standard_scores(daily_df: DataFrame, idle_day_roas: float) -> DataFrame:
    """Compute ``score`` per campaign and date: ROAS minus ``idle_day_roas``, in the campaign's standard deviations.

    Inactive days score 0, so their rows can be omitted. The score is null for campaigns with constant ROAS.
    """
    daily_totals = (
        daily_df.repartition("campaign_id")
        .groupBy("campaign_id", "report_date")
        .agg(
            *sum_measures("spend", "sales"),
            (avg("roas") - idle_day_roas).alias("excess"),
        )
    )
    campaign_window = Window.partitionBy("campaign_id")
    stats_df = daily_totals.withColumns(
        {
            "variance": var_pop("excess").over(campaign_window),
            "mean": avg("excess").over(campaign_window),
            "active_dates": F.count("*").over(campaign_window),
            "campaign_spend": as_double(F.sum("spend").over(campaign_window)),
            "first_day": col("report_date")
            == F.min("report_date").over(campaign_window),
        }
    )
    sum_of_squares = _sum_squared_deviations(
        col("variance"), col("mean"), col("active_dates"), col("dates")
    )
    std = F.sqrt(try_divide(sum_of_squares, col("dates") - 1))
    date_count_df = daily_df.agg(count_distinct("report_date").alias("dates"))
    return with_scalars(stats_df, date_count_df).withColumn(
        "score", when(std >= TOLERANCE, col("excess") / std)
    )


def _sum_squared_deviations(
    variance: Column, mean: Column, count: Column, length: Column
) -> Column:
    """Return the sum of squared deviations of ``count`` values with the given moments, zero-padded to ``length``."""
    return variance * count + mean * mean * count * (length - count) / length
