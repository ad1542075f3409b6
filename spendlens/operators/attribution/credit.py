"""Rule-based attribution: each touch's share of journey credit under four models and their ensemble."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when, zeroifnull

from spendlens.config import DEFAULTS, AttributionConfig
from spendlens.functions import touches as weights
from spendlens.functions.arithmetic import sum_columns, divide_or_zero, as_double
from spendlens.functions.shapes import alias_columns
from spendlens.operators.attribution.journeys import JOURNEYS, select_journey_touches
from spendlens.operators.scaling.timelines import First, RunningSum, Total

# Maps each model to the column holding its share of journey credit.
MODEL_SHARES = {
    "decay": "decay_share",
    "position": "position_weight",
    "equal": "equal_share",
    "type": "type_share",
}


def compute_touch_credits(
    touchpoints: DataFrame,
    *columns: str,
    config: AttributionConfig = DEFAULTS.attribution,
) -> DataFrame:
    """Return one row per touch with its journey position, shares, credit and any additional source ``columns``.

    ``journey_credit`` is the ensemble share of the whole journey's value, so it sums to total revenue.
    ``attributed_revenue`` applies the same share to the touch's own conversion value.
    """
    touches = select_journey_touches(
        touchpoints,
        "touchpoint_type",
        "conversion_timestamp",
        "conversion_value",
        *columns,
    )
    days_to_conversion = weights.whole_days_apart(
        col("touch_timestamp"), col("conversion_timestamp")
    )
    conversion_value = zeroifnull("conversion_value")
    decay_weight = weights.decay_weight(days_to_conversion, config)
    type_weight = weights.type_weight(col("touchpoint_type"), config)
    journey_aggregates = {
        "touchpoint_position": RunningSum(lit(1)),
        "journey_length": Total(lit(1)),
        "journey_value": Total(conversion_value),
        "journey_duration_days": Total(days_to_conversion, F.max),
        "total_weighted_touches": Total(decay_weight),
        "total_type_weight": Total(type_weight),
        "order_value": First(as_double(conversion_value)),
    }
    annotated_touches = JOURNEYS.annotate(touches, journey_aggregates).withColumns(
        {
            "conversion_value": conversion_value,
            "days_to_conversion": days_to_conversion,
            "time_decay_weight": decay_weight,
            "type_weight": type_weight,
        }
    )
    length = col("journey_length")
    touch_shares = annotated_touches.withColumns(
        {
            # Decay weights underflow to 0 for touches decades from conversion. If all do, fall back to equal shares.
            "decay_share": coalesce(
                try_divide("time_decay_weight", "total_weighted_touches"), 1 / length
            ),
            "position_weight": weights.position_weight(
                col("touchpoint_position"), length, config
            ),
            "equal_share": 1 / length,
            "type_share": coalesce(
                try_divide("type_weight", "total_type_weight"), 1 / length
            ),
        }
    )
    share = ensemble_share(config.model_weights, config)
    return touch_shares.withColumns(
        {
            "ensemble_share": share,
            "attributed_revenue": share * as_double("conversion_value"),
            "journey_credit": share * as_double("journey_value"),
        }
    ).drop("total_type_weight")


def ensemble_share(
    model_weights: Mapping[str, Column | float], config: AttributionConfig
) -> Column:
    """Return the weighted sum of the model shares, normalized to sum to 1 per journey.

    Each model's journey total follows from the journey length, so normalization needs no extra pass over the data.
    """
    position_total = weights.total_position_weight(col("journey_length"), config)
    weighted_share = sum_columns(
        col(MODEL_SHARES[model]) * weight for model, weight in model_weights.items()
    )
    journey_total = sum_columns(
        position_total * weight if model == "position" else lit(weight)
        for model, weight in model_weights.items()
    )
    return weighted_share / journey_total


def compute_lookback_credits(
    touchpoints: DataFrame, config: AttributionConfig = DEFAULTS.attribution
) -> DataFrame:
    """Assign time-decay credit only to touches within the lookback window of the journey's last conversion.

    Journeys without a conversion use their last touch as the reference time.
    """
    touches = select_journey_touches(
        touchpoints, "conversion_timestamp", "conversion_value"
    )
    journey_aggregates = {
        "last_conversion": Total(col("conversion_timestamp"), F.max),
        "last_touch": Total(col("touch_timestamp"), F.max),
        "journey_value": Total(zeroifnull("conversion_value")),
    }
    days_to_conversion = weights.whole_days_apart(
        col("touch_timestamp"), coalesce("last_conversion", "last_touch")
    )
    in_window = days_to_conversion <= config.lookback_days
    weight = when(
        in_window, weights.decay_weight(days_to_conversion, config)
    ).otherwise(0.0)
    share = divide_or_zero(weight, "journey_weight")
    return JOURNEYS.annotate(
        touches, journey_aggregates, {"journey_weight": Total(weight)}
    ).select(
        "touchpoint_id",
        "customer_id",
        *alias_columns(
            days_to_conversion=days_to_conversion,
            in_window=in_window,
            decay_share=share,
            credit=share * as_double("journey_value"),
        ),
    )
