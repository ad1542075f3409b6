"""Solver-free budget allocation, proportional to expected return or to a running average of return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when, zeroifnull

from spendlens.config import DEFAULTS, AllocationConfig
from spendlens.functions.arithmetic import clip, divide_or_null, as_double
from spendlens.functions.shapes import alias_columns
from spendlens.operators.scaling.joins import with_group_totals
from spendlens.session import checkpoint_df


def allocate_proportionally(
    members: DataFrame, config: AllocationConfig = DEFAULTS.allocation
) -> DataFrame:
    """Allocate each portfolio's budget by expected return, clip to the campaign bounds, and renormalize.

    Weights are renormalized once, after clipping, so a final weight may fall outside its bounds.
    """
    passthrough_columns = (
        "campaign_id",
        "portfolio_id",
        "expected_return",
        "current_spend",
    )
    members = checkpoint_df(
        members.select(*passthrough_columns, "min_allocation", "max_allocation")
    )
    share = expr("if(total_return > 0, expected_return / total_return, 1 / campaigns)")
    clipped_shares = with_group_totals(
        members,
        ["portfolio_id"],
        total_return=F.sum("expected_return"),
        campaigns=count("*"),
    ).withColumn(
        "share",
        clip(share, zeroifnull("min_allocation"), coalesce("max_allocation", lit(1))),
    )
    weight = expr("if(total_share > 0, share / total_share, share)")
    return with_group_totals(
        clipped_shares, ["portfolio_id"], total_share=F.sum("share")
    ).select(
        *passthrough_columns,
        *alias_columns(weight=weight, allocation=weight * config.budget),
    )


def aggregate_observed_returns(distinct_reports: DataFrame) -> DataFrame:
    """Count reports with positive spend and sum their returns per campaign. Both are additive across batches."""
    observed_return = when(
        col("spend") > 0, divide_or_null(zeroifnull("sales"), "spend")
    )
    return (
        distinct_reports.filter("campaign_id IS NOT NULL")
        .groupBy("campaign_id")
        .agg(
            *alias_columns(
                observations=count(observed_return),
                summed_return=zeroifnull(F.sum(observed_return)),
            )
        )
    )


def bandit_value() -> Column:
    """Compute the running mean return from ``aggregate_observed_returns``, with one pseudo-observation of 1."""
    return expr("(1 + summed_return) / (1 + observations)")


def allocate_by_bandit_value(
    observed_returns: DataFrame,
    settings: DataFrame,
    config: AllocationConfig = DEFAULTS.allocation,
) -> DataFrame:
    """Allocate the sum of each portfolio's maximum budgets by bandit value, clipped to each campaign's budget range."""
    campaign_values = checkpoint_df(
        settings.select("campaign_id", "portfolio_id", "min_budget", "max_budget")
        .join(observed_returns, "campaign_id", "left")
        .fillna(0, ["observations", "summed_return"])
        .withColumn("bandit_value", bandit_value())
    )
    min_budget = as_double(zeroifnull("min_budget"))
    max_budget = coalesce(as_double("max_budget"), as_double(config.default_max_budget))
    share = expr("double(pool) * bandit_value / total_value")
    allocation = when(
        col("total_value") > 0, clip(share, min_budget, max_budget)
    ).otherwise(min_budget)
    totals = {
        "pool": zeroifnull(F.sum("max_budget")),
        "total_value": F.sum("bandit_value"),
    }
    return with_group_totals(campaign_values, ["portfolio_id"], **totals).select(
        "campaign_id",
        "portfolio_id",
        "observations",
        "bandit_value",
        allocation.alias("allocation"),
    )
