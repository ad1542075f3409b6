"""Exact Shapley value attribution for channels and campaigns, with journeys split into paths at each conversion."""

from __future__ import annotations

from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    max_by,
    sequence,
    when,
    zeroifnull,
)

from spendlens.config import DEFAULTS, AttributionConfig
from spendlens.functions.arithmetic import case_when, divide_or_zero, as_double
from spendlens.functions.shapes import alias_columns, explode_records
from spendlens.functions.touches import channel, channel_names
from spendlens.operators.attribution.journeys import (
    JOURNEYS,
    is_conversion,
    select_journey_touches,
    campaign_or_default,
)
from spendlens.operators.scaling.joins import with_group_totals
from spendlens.operators.scaling.timelines import RunningSum
from spendlens.session import checkpoint_df

PATH = ("customer_id", "path_number")
# Cap the channel count because the number of coalitions grows as 2^channels.
MAX_CHANNELS = 12


def assign_touchpoint_paths(touchpoints: DataFrame, *columns: str) -> DataFrame:
    """Assign each touchpoint a ``path_number`` within its journey, and set ``converted_value`` on conversions."""
    journey_touchpoints = select_journey_touches(
        touchpoints, "conversion_value", *columns
    )
    conversion_flag = is_conversion().cast("int")
    return JOURNEYS.annotate(
        journey_touchpoints, {"paths_ended": RunningSum(conversion_flag)}
    ).withColumns(
        {
            "path_number": col("paths_ended") - conversion_flag,
            "converted_value": when(is_conversion(), col("conversion_value")),
        }
    )


def compute_channel_shapley_values(
    touchpoints: DataFrame, config: AttributionConfig = DEFAULTS.attribution
) -> DataFrame:
    """Compute each channel's contribution to the conversion rate and attribute conversion value proportionally.

    A coalition's value is the conversion rate of the paths that use only its channels. Paths are pre-aggregated by
    channel set, encoded as a bitmask. An unused channel contributes nothing and does not affect the other values.
    """
    channel_bits = {
        name: 1 << index for index, name in enumerate(channel_names(config))
    }
    num_channels = len(channel_bits)
    if num_channels > MAX_CHANNELS:
        raise ValueError(
            f"Exact Shapley values take at most {MAX_CHANNELS} channels, not {num_channels}"
        )
    all_channels_mask = sum(channel_bits.values())

    channel_bit = case_when(
        ((col("channel") == name, bit) for name, bit in channel_bits.items()), 0
    )
    channel_sets = (
        assign_touchpoint_paths(touchpoints, "platform", "touchpoint_type")
        .withColumn("channel", channel(config))
        .groupBy(*PATH)
        .agg(
            *alias_columns(channels=bit_or(channel_bit), value=F.max("converted_value"))
        )
        .groupBy("channels")
        .agg(
            *alias_columns(
                paths=count("*"), conversions=count("value"), value=F.sum("value")
            )
        )
    )
    coalitions = (
        channel_sets.withColumn(
            "coalition", explode(sequence(col("channels"), lit(all_channels_mask)))
        )
        .filter("channels & coalition = channels")
        .groupBy("coalition")
        .agg(
            *alias_columns(
                worth=F.sum("conversions") / F.sum("paths"),
                own_paths=expr("sum(if(channels = coalition, paths, 0))"),
                value=F.sum("value"),
            )
        )
    )

    # Shapley weights: the probability that exactly a given set of k channels precedes another in a random permutation.
    weights = lit(
        [1 / (num_channels * comb(num_channels - 1, k)) for k in range(num_channels)]
    )
    size = bit_count("coalition")
    is_member = expr("coalition & bit > 0")
    shapley_value = F.sum(
        col("worth")
        * when(is_member, get(weights, size - 1)).otherwise(-get(weights, size))
    )
    value_per_rate = divide_or_zero(
        max_by("value", "coalition"), max_by("worth", "coalition")
    )
    return (
        coalitions.select(
            "*",
            explode_records(
                {"channel": name, "bit": bit} for name, bit in channel_bits.items()
            ),
        )
        .groupBy("channel")
        .agg(
            *alias_columns(
                paths=F.sum(when(is_member, col("own_paths"))),
                shapley_value=shapley_value,
                attributed_value=shapley_value * value_per_rate,
            )
        )
        .filter("paths > 0")
    )


def compute_campaign_shapley_values(
    touchpoints: DataFrame, totals: DataFrame
) -> DataFrame:
    """Compute each campaign's Shapley share of conversion value and its ROAS using the spend in ``totals``.

    A coalition's value is the total value of the converting paths that use only its campaigns. This decomposes into
    one unanimity game per path, so each path's value is split equally without enumerating coalitions.
    """
    path_campaigns = checkpoint_df(
        assign_touchpoint_paths(touchpoints, "campaign_id")
        .groupBy(*PATH, campaign_or_default())
        .agg(F.max("converted_value").alias("converted_value"))
    )
    shapley_values = (
        with_group_totals(
            path_campaigns,
            PATH,
            path_value=F.max("converted_value"),
            campaigns=count("*"),
        )
        .groupBy("campaign_id")
        .agg(
            *alias_columns(
                converting_paths=count("path_value"),
                shapley_value=zeroifnull(
                    F.sum(as_double("path_value") / col("campaigns"))
                ),
            )
        )
    )
    return (
        shapley_values.join(
            totals.select("campaign_id", "spend"), "campaign_id", "left"
        )
        .withColumn("spend", zeroifnull("spend"))
        .withColumn("shapley_roas", divide_or_zero("shapley_value", "spend"))
    )
