"""Touchpoint weights for each attribution model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, exp, floor, lit, when

from spendlens.config import AttributionConfig
from spendlens.functions.arithmetic import case_when

SECONDS_PER_DAY = 86_400
OTHER_CHANNEL = "other"


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return seconds between two TIMESTAMP_NTZ values, to the microsecond and regardless of the session time zone."""
    return (end - start).cast("decimal(18,6)").cast("double")


def whole_days_apart(touched_at: Column, converted_at: Column) -> Column:
    """Return ``abs(floor(days))`` from touchpoint to conversion in 24-hour days, or 0 if there is no conversion.

    A conversion recorded twelve hours before its touchpoint due to clock skew therefore counts as one day apart.
    """
    return coalesce(
        F.abs(floor(elapsed_seconds(touched_at, converted_at) / SECONDS_PER_DAY)),
        lit(0),
    )


def decay_weight(days: Column, config: AttributionConfig) -> Column:
    """Return the exponential time-decay weight for the given days to conversion."""
    return exp(days * -config.decay_rate)


def position_weight(
    position: Column, journey_length: Column, config: AttributionConfig
) -> Column:
    """Return the U-shaped weight: the first and last touchpoints get the most, and the middle ones split the rest."""
    cases = [
        (journey_length == 1, 1.0),
        (position == 1, config.first_touch_weight),
        (position == journey_length, config.last_touch_weight),
    ]
    return case_when(cases, config.middle_touch_weight / (journey_length - 2))


def total_position_weight(journey_length: Column, config: AttributionConfig) -> Column:
    """Return the sum of a journey's position weights. A two-touchpoint journey excludes the middle weight."""
    endpoint_weight = config.first_touch_weight + config.last_touch_weight
    return case_when(
        [(journey_length == 1, 1.0), (journey_length == 2, endpoint_weight)],
        endpoint_weight + config.middle_touch_weight,
    )


def type_weight(touch_type: Column, config: AttributionConfig) -> Column:
    """Return the engagement weight for a touchpoint type."""
    cases = (
        (touch_type == name, weight) for name, weight in config.type_weights.items()
    )
    return case_when(cases, config.other_type_weight)


def channel_names(config: AttributionConfig) -> list[str]:
    """List all values that ``channel`` can return."""
    names = [
        f"{platform}:{touch_type}"
        for platform in config.channel_platforms
        for touch_type in config.channel_types
    ]
    return [*names, OTHER_CHANNEL]


def channel(config: AttributionConfig) -> Column:
    """Return a touchpoint's channel: ``platform:touchpoint_type`` for configured pairs, otherwise 'other'."""
    is_known = col("platform").isin(*config.channel_platforms) & col(
        "touchpoint_type"
    ).isin(*config.channel_types)
    return when(is_known, concat_ws(":", "platform", "touchpoint_type")).otherwise(
        OTHER_CHANNEL
    )
