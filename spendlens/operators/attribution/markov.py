"""Markov attribution: model journeys as paths through states (channels or campaigns) ending in conversion or drop-off.

Each journey is split into paths after every converting touch. The relative transition frequencies across all paths
define a first-order Markov chain.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from spendlens.config import DEFAULTS, AttributionConfig
from spendlens.functions.arithmetic import clip, as_double
from spendlens.functions.shapes import alias_columns, explode_records
from spendlens.functions.touches import channel
from spendlens.operators.attribution.absorption import compute_absorption_probabilities
from spendlens.operators.attribution.journeys import (
    JOURNEYS,
    is_conversion,
    select_journey_touches,
    campaign_or_default,
)
from spendlens.operators.scaling.timelines import Next
from spendlens.session import checkpoint_df, register_module_by_value

register_module_by_value(__name__)

_REMOVAL_SCHEMA = (
    "channel string, base_probability double, probability_without double, removal_effect double,"
    " attributed_value double"
)


def count_transitions(touchpoints: DataFrame, state: Column) -> DataFrame:
    """Count transitions by ``state`` and ``next_state``, where ``state`` is an expression over the touch columns.

    A null ``next_state`` marks the end of a path; those rows also hold the conversion count and converted value.
    """
    touches = select_journey_touches(
        touchpoints.withColumn("state", state), "conversion_value", "state"
    )
    return (
        JOURNEYS.annotate(touches, {"following": Next(col("state"))})
        .groupBy("state", when(~is_conversion(), col("following")).alias("next_state"))
        .agg(
            *alias_columns(
                moves=F.count("*"),
                conversions=count_if(is_conversion()),
                converted_value=as_double(
                    F.sum(when(is_conversion(), col("conversion_value")).otherwise(0))
                ),
            )
        )
    )


def compute_channel_transitions(
    touchpoints: DataFrame, config: AttributionConfig = DEFAULTS.attribution
) -> DataFrame:
    """Compute channel transition counts and probabilities, including the 'start', 'conversion' and 'lost' states."""
    state = col("state")
    next_state = col("next_state")
    transition_count = col("moves")
    # The number of paths starting at a channel is its visits minus its incoming transitions.
    edges = [
        ("start", state, transition_count),
        ("start", next_state, -transition_count),
        (state, next_state, transition_count),
        (state, "conversion", col("conversions")),
        (
            state,
            "lost",
            when(next_state.isNull(), transition_count - col("conversions")),
        ),
    ]
    return (
        count_transitions(touchpoints, channel(config))
        .select(
            explode_records(
                {"from_state": source, "to_state": target, "moves": count}
                for source, target, count in edges
            )
        )
        .repartition("from_state")
        .groupBy("from_state", "to_state")
        .agg(F.sum("moves").alias("moves"))
        .where("to_state IS NOT NULL AND moves > 0")
        .withColumn(
            "probability",
            transition_count / F.sum("moves").over(Window.partitionBy("from_state")),
        )
    )


def compute_removal_effects(
    touchpoints: DataFrame, config: AttributionConfig = DEFAULTS.attribution
) -> DataFrame:
    """Attribute converted value in proportion to the drop in conversion probability when each channel is removed.

    The aggregated transitions have at most one row per pair of configured channels, so one task solves the chain exactly.
    """
    return (
        count_transitions(touchpoints, channel(config))
        .groupBy()
        .applyInPandas(_solve_removal_effects, _REMOVAL_SCHEMA)
    )


def compute_campaign_conversion(touchpoints: DataFrame) -> DataFrame:
    """Compute each campaign's direct and eventual conversion probability following a touch."""
    transitions = checkpoint_df(count_transitions(touchpoints, campaign_or_default()))
    visits = transitions.groupBy("state").agg(
        *alias_columns(
            touches=F.sum("moves"),
            direct_probability=F.sum("conversions") / F.sum("moves"),
        )
    )
    return visits.join(compute_absorption_probabilities(transitions), "state").select(
        col("state").alias("campaign_id"),
        "touches",
        "direct_probability",
        clip("probability", "direct_probability", 1).alias("conversion_probability"),
    )


def _solve_removal_effects(moves: pd.DataFrame) -> pd.DataFrame:
    totals = moves.groupby("state")[["moves", "conversions"]].sum()
    channels = totals.index
    visits = totals["moves"].to_numpy(float)
    non_terminal = moves.dropna(subset="next_state")
    transition_counts = np.zeros((len(channels), len(channels)))
    transition_counts[
        channels.get_indexer(non_terminal["state"]),
        channels.get_indexer(non_terminal["next_state"]),
    ] = non_terminal["moves"]
    start_counts = visits - transition_counts.sum(axis=0)

    def solve_conversion_probability(mask: np.ndarray) -> float:
        coefficients = np.diag(visits[mask]) - transition_counts[np.ix_(mask, mask)]
        return (
            start_counts[mask]
            @ np.linalg.solve(coefficients, totals["conversions"].to_numpy(float)[mask])
            / start_counts.sum()
        )

    baseline = solve_conversion_probability(np.full(len(channels), True))
    probabilities_after_removal = np.array(
        [solve_conversion_probability(channels != removed) for removed in channels]
    )
    effects = (
        1 - probabilities_after_removal / baseline
        if baseline > 0
        else np.zeros(len(channels))
    )
    attributed_values = (
        moves["converted_value"].sum() * effects / effects.sum()
        if baseline > 0
        else effects
    )
    return pd.DataFrame(
        {
            "channel": channels,
            "base_probability": baseline,
            "probability_without": probabilities_after_removal,
            "removal_effect": effects,
            "attributed_value": attributed_values,
        }
    )
