"""Margin, working capital, risk and return analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.config import DEFAULTS, Config
from spendlens.operators.campaigns import (
    CAMPAIGN_DAY_KEY,
    aggregate_campaign_totals,
    get_latest_report_date,
)
from spendlens.operators.finance import benchmarks, insights, margins, returns
from spendlens.operators.finance.features import financial_features, with_health
from spendlens.operators.finance.risk import with_portfolio_beta, with_risk
from spendlens.plans.inputs import JobInputs, format_result
from spendlens.session import checkpoint_df


def true_margins(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute the contribution margin of each campaign-day after product costs, fees and ad spend."""
    daily_df = margins.with_margins(JobInputs(spark, data_dir, config).costed_days)
    cost_cols = (
        "cost_source",
        "cost_of_goods_sold",
        "platform_fees",
        "fulfillment_fees",
        "storage_fees",
    )
    amount_cols = ("net_revenue", "total_variable_costs", "contribution_margin")
    return format_result(
        daily_df,
        *CAMPAIGN_DAY_KEY,
        *cost_cols,
        *amount_cols,
        "contribution_margin_rate",
        "margin_roas",
        "basic_roas",
    )


def working_capital_impact(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute the working capital and its carrying cost for each campaign-day."""
    daily_df = margins.with_working_capital(
        JobInputs(spark, data_dir, config).costed_days, config.finance
    )
    terms_cols = ("payment_terms_days", "carrying_cost_rate")
    capital_cols = (
        "accounts_receivable",
        "inventory_investment",
        "accounts_payable",
        "net_working_capital",
    )
    return format_result(
        daily_df,
        *CAMPAIGN_DAY_KEY,
        *terms_cols,
        *capital_cols,
        "wc_carrying_cost",
        "wc_adjusted_roas",
    )


def cash_flow_timing(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute the cash inflow date and present value of each campaign-day's sales."""
    daily_df = margins.with_cash_timing(
        JobInputs(spark, data_dir, config).costed_days, config.finance
    )
    timing_cols = ("days_to_payment", "cash_inflow_date", "discount_factor")
    return format_result(
        daily_df,
        *CAMPAIGN_DAY_KEY,
        *timing_cols,
        "npv_sales",
        "npv_roas",
        "cash_flow_impact",
    )


def platform_profitability(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute the profit of each campaign-day under its platform's fee schedule."""
    daily_df = margins.with_platform_fees(
        JobInputs(spark, data_dir).days, config.finance
    )
    fee_cols = (
        "referral_fee",
        "fulfillment_fee",
        "storage_fee",
        "total_platform_costs",
    )
    profit_cols = (
        "platform_adjusted_revenue",
        "platform_profit",
        "platform_adjusted_roas",
        "platform_margin_rate",
    )
    return format_result(daily_df, *CAMPAIGN_DAY_KEY, *fee_cols, *profit_cols)


def risk_adjusted_returns(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute the rolling volatility, Sharpe ratio, value at risk and drawdown of each campaign's ROAS."""
    daily_df = with_risk(JobInputs(spark, data_dir).days, config.finance)
    rolling_cols = (
        "roas_rolling_mean",
        "roas_rolling_std",
        "sharpe_ratio",
        "roas_var_95",
    )
    return format_result(
        daily_df,
        *CAMPAIGN_DAY_KEY,
        "roas",
        *rolling_cols,
        "drawdown",
        "max_drawdown",
        "risk_score",
    )


def financial_health_scores(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute efficiency ratios and a health score per campaign-day from margins, capital, fees and risk."""
    daily_df = _compute_daily_health(JobInputs(spark, data_dir, config))
    ratio_cols = (
        f"{name}_efficiency"
        for name in ("cost", "advertising", "margin", "platform_cost", "wc")
    )
    return format_result(
        daily_df,
        *CAMPAIGN_DAY_KEY,
        *ratio_cols,
        "health_points",
        "financial_health_score",
    )


def financial_feature_matrix(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Build a wide table of all financial features per campaign-day, for modelling and ad hoc queries."""
    inputs = JobInputs(spark, data_dir, config)
    products_df = inputs.optional_table("product_reports")
    credits_df = inputs.credits("campaign_id")
    daily_df = checkpoint_df(inputs.costed_days)
    return format_result(
        financial_features(
            daily_df, inputs.settings, products_df, credits_df, config.finance
        )
    )


def campaign_portfolio_beta(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute each campaign's daily share of total spend and its beta against the return of all campaigns."""
    daily_df = margins.with_margins(JobInputs(spark, data_dir, config).costed_days)
    beta_df = with_portfolio_beta(
        checkpoint_df(daily_df.select(*CAMPAIGN_DAY_KEY, "spend", "margin_roas"))
    )
    return format_result(
        beta_df,
        *CAMPAIGN_DAY_KEY,
        "margin_roas",
        "portfolio_weight",
        "portfolio_roas",
        "campaign_beta",
    )


def campaign_roi_statement(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute each campaign's break-even, lifetime value, payback, working capital and tax at standard cost rates."""
    statement_df = returns.with_standard_rate_returns(
        aggregate_campaign_totals(JobInputs(spark, data_dir).reports), config.finance
    )
    return_cols = (
        "spend",
        "revenue",
        "contribution_margin",
        "breakeven_roas",
        "lifetime_value",
        "payback_period_months",
    )
    capital_cols = ("net_working_capital", "wc_carrying_cost", "wc_impact_percentage")
    tax_cols = (
        "taxable_income",
        "tax_liability",
        "after_tax_profit",
        "tax_shield_value",
        "effective_ad_cost",
    )
    return format_result(
        statement_df.withColumnRenamed("sales", "revenue"),
        "campaign_id",
        *return_cols,
        *capital_cols,
        *tax_cols,
    )


def npv_roas(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute each campaign's return from the present value of its cash flows as of the latest report date."""
    inputs = JobInputs(spark, data_dir)
    npv_df = returns.compute_present_value_returns(
        inputs.table("cash_flows"),
        aggregate_campaign_totals(inputs.reports),
        get_latest_report_date(inputs.reports),
        config.finance,
    )
    return format_result(npv_df)


def incremental_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the incremental ROAS of each lift test, with its 95% confidence interval."""
    return returns.compute_incremental_returns(
        JobInputs(spark, data_dir).table("experiment_days")
    )


def portfolio_roas(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute each portfolio's return, adjusted for correlation between its campaigns."""
    inputs = JobInputs(spark, data_dir)
    return returns.compute_portfolio_returns(
        inputs.days, inputs.table("campaign_settings"), config
    )


def roi_benchmark(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Rate each campaign's return metrics against industry benchmarks."""
    rated_df = benchmarks.benchmark_campaigns(
        JobInputs(spark, data_dir, config).returns, config.finance
    )
    comparison_cols = (
        "campaign_value",
        "benchmark_value",
        "performance_ratio",
        "performance_difference",
    )
    return format_result(
        rated_df,
        "campaign_id",
        "metric",
        *comparison_cols,
        "percentile_estimate",
        "overall_ratio",
        "rating",
    )


def roi_recommendations(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Generate prioritised recommendations from each campaign's gaps to the return targets."""
    return benchmarks.target_gaps(
        JobInputs(spark, data_dir, config).returns, config.finance
    ).drop("advice")


def campaign_roi_ranking(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute mean return and margin per campaign, ranking the top ten and flagging those with low ROI."""
    ranked_df = benchmarks.rank_campaigns(
        JobInputs(spark, data_dir, config).returns, config=config.finance
    )
    avg_cols = ("avg_composite_roi_score", "avg_margin_rate")
    return format_result(
        ranked_df, "campaign_id", "campaign_days", *avg_cols, "top_rank", "low_roi"
    )


def roas_stress_test(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute each campaign's return and resulting performance band under adverse scenarios."""
    return benchmarks.stress_returns(
        aggregate_campaign_totals(JobInputs(spark, data_dir).reports), config.allocation
    )


def platform_margin_summary(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Summarize margins by platform, with counts of low-margin and high-margin campaign-days."""
    summary_df = insights.margin_summary(
        margins.with_margins(JobInputs(spark, data_dir, config).costed_days)
    )
    stat_cols = ("avg_margin_roas", "avg_margin_rate", "median_margin_rate")
    return format_result(
        summary_df,
        "platform",
        "campaign_days",
        *stat_cols,
        "low_margin_days",
        "high_margin_days",
    )


def roi_distribution(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute the exact distribution of return after costs and the share of campaign-days that break even."""
    distribution_df = insights.return_distribution(
        JobInputs(spark, data_dir, config).returns
    )
    stat_cols = (
        "avg_roas",
        "std_roas",
        "min_roas",
        "max_roas",
        "p25",
        "median_roas",
        "p75",
    )
    count_cols = (
        "days_above_3",
        "days_below_2",
        "breakeven_days",
        "breakeven_percentage",
    )
    return format_result(distribution_df, "campaign_days", *stat_cols, *count_cols)


def cost_breakdown(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Aggregate costs by category, with each category's share of the total."""
    return insights.cost_shares(JobInputs(spark, data_dir, config).costed_days)


def working_capital_opportunities(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Find campaigns with high working capital costs or long payment terms."""
    daily_df = margins.with_working_capital(
        JobInputs(spark, data_dir, config).costed_days, config.finance
    )
    return insights.capital_opportunities(daily_df)


def campaign_risk_tiers(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Count each campaign's low-, medium- and high-risk days, based on volatility."""
    return insights.risk_tiers(
        with_risk(JobInputs(spark, data_dir).days, config.finance)
    )


def portfolio_risk_summary(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Summarize volatility, drawdown, efficiency, financial health and their trends, per platform and overall."""
    return insights.risk_summary(
        _compute_daily_health(JobInputs(spark, data_dir, config))
    ).drop("campaign_days")


def spend_sensitivity(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Measure how sensitive return after costs is to spend, per campaign and overall."""
    return insights.spend_response(JobInputs(spark, data_dir, config).returns)


def performance_trend(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Report the recent trend in return after costs, per campaign and overall."""
    inputs = JobInputs(spark, data_dir, config)
    return insights.return_trends(
        inputs.returns, get_latest_report_date(inputs.reports)
    )


def _compute_daily_health(inputs: JobInputs) -> DataFrame:
    return with_health(
        inputs.with_costs(with_risk(inputs.days, inputs.config.finance)),
        inputs.config.finance,
    )
