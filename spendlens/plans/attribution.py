"""Jobs that attribute revenue to touchpoints, campaigns, keywords and channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.config import DEFAULTS, Config
from spendlens.operators.attribution import insights, journeys, markov, shapley
from spendlens.operators.attribution.adaptive import compute_adaptive_credits
from spendlens.operators.attribution.credit import (
    MODEL_SHARES,
    compute_lookback_credits,
)
from spendlens.operators.attribution.lifetime_value import (
    customer_values,
    with_lifetime_value,
)
from spendlens.operators.attribution.paths import common_paths
from spendlens.operators.campaigns import CAMPAIGN_DAY_KEY, aggregate_campaign_totals
from spendlens.plans.inputs import JobInputs, format_result
from spendlens.session import checkpoint_df, materialize_to_parquet


def campaign_attributed_revenue(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute each campaign's attributed revenue under the four attribution models and their ensemble."""
    return insights.campaign_revenue(
        JobInputs(spark, data_dir, config).credits("campaign_id")
    )


def keyword_attributed_roas(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compare each keyword's multi-touch ROAS with its reported ROAS, for reviewing keyword targeting."""
    inputs = JobInputs(spark, data_dir, config)
    return format_result(
        insights.keyword_returns(
            inputs.credits("keyword_id"), inputs.table("keyword_reports")
        )
    )


def channel_attributed_revenue(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute total and per-touchpoint attributed revenue, by touchpoint type and by platform."""
    return insights.channel_revenue(
        JobInputs(spark, data_dir, config).credits("platform")
    )


def underperforming_touchpoints(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Return the touchpoints whose attribution credit is in the bottom quartile."""
    credits_df = JobInputs(spark, data_dir, config).credits("campaign_id")
    return insights.weak_touches(
        materialize_to_parquet(credits_df.select(*insights.WEAK_TOUCH_COLUMNS)),
        config.attribution,
    )


def attribution_lookback_decay(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute time-decay credit relative to each journey's conversion, within the attribution window."""
    return compute_lookback_credits(
        JobInputs(spark, data_dir).touchpoints, config.attribution
    )


def attribution_model_agreement(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Measure pairwise agreement between the attribution models."""
    return insights.model_agreement(JobInputs(spark, data_dir, config).credits())


def adaptive_ensemble_attribution(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute touchpoint credit with models weighted by holdout performance, alongside the fixed-weight credit."""
    touchpoint_cols = (
        "touchpoint_id",
        "customer_id",
        "campaign_id",
        "ensemble_share",
        "journey_credit",
    )
    scoring_cols = (
        "platform",
        "touchpoint_type",
        "journey_length",
        "journey_value",
        *MODEL_SHARES.values(),
    )
    credits_df = JobInputs(spark, data_dir, config).credits("campaign_id", "platform")
    return compute_adaptive_credits(
        checkpoint_df(credits_df.select(*touchpoint_cols, *scoring_cols)), config
    ).drop(*scoring_cols)


def approx_attributed_revenue_band(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Estimate the median and 95% interval of credit per touchpoint."""
    return insights.credit_band(JobInputs(spark, data_dir, config).credits())


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers each campaign reached, per month and overall."""
    return insights.campaign_reach(JobInputs(spark, data_dir).touchpoints)


def journey_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of touchpoint counts per customer journey."""
    return journeys.compute_length_distribution(
        journeys.compute_journey_lengths(JobInputs(spark, data_dir).touchpoints)
    )


def top_conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common sequences of touchpoint types and the number of distinct sequences."""
    return common_paths(JobInputs(spark, data_dir).touchpoints)


def time_to_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag in days between a touchpoint and its conversion."""
    touchpoints_df = journeys.deduplicate_touches(
        JobInputs(spark, data_dir).touchpoints,
        "touch_timestamp",
        "conversion_timestamp",
    )
    return journeys.summarise_conversion_lag(touchpoints_df)


def markov_channel_transitions(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute transition counts and probabilities between channels."""
    return markov.compute_channel_transitions(
        JobInputs(spark, data_dir).touchpoints, config.attribution
    )


def markov_removal_effect(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Attribute conversion value to channels by removal effect: the conversions lost without each channel."""
    return markov.compute_removal_effects(
        JobInputs(spark, data_dir).touchpoints, config.attribution
    )


def markov_campaign_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a customer converts after interacting with each campaign."""
    return markov.compute_campaign_conversion(JobInputs(spark, data_dir).touchpoints)


def shapley_channel_values(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute each channel's Shapley contribution to the conversion rate."""
    return shapley.compute_channel_shapley_values(
        JobInputs(spark, data_dir).touchpoints, config.attribution
    )


def shapley_campaign_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's Shapley share of conversion value with its spend."""
    inputs = JobInputs(spark, data_dir)
    return format_result(
        shapley.compute_campaign_shapley_values(
            inputs.touchpoints, aggregate_campaign_totals(inputs.reports)
        )
    )


def customer_lifetime_value(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute the discounted lifetime value of each customer."""
    return format_result(
        customer_values(JobInputs(spark, data_dir).touchpoints, config.finance)
    )


def campaign_day_lifetime_value(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Attribute each customer's lifetime value to the campaign-days of their touchpoints."""
    inputs = JobInputs(spark, data_dir, config)
    clv_df = with_lifetime_value(
        inputs.days, inputs.credits("campaign_id"), config.finance
    )
    return format_result(
        clv_df, *CAMPAIGN_DAY_KEY, "touches", "avg_clv", "clv_adjusted_attribution"
    )
