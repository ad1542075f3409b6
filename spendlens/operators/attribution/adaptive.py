"""Adaptive ensemble that weights each attribution model by its predictive skill on holdout journeys.

Attribution has no ground truth, so models are evaluated indirectly. A model that credits the right touches learns
the true value per unit of credit in each channel, and those values predict the value of other customers' journeys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, try_divide, when

from spendlens.config import DEFAULTS, Config
from spendlens.functions.arithmetic import sum_columns, clip, as_double
from spendlens.functions.statistics import correlation, held_out
from spendlens.functions.touches import channel
from spendlens.operators.attribution.credit import MODEL_SHARES, ensemble_share
from spendlens.operators.scaling.joins import with_scalars


def compute_model_skill(credits: DataFrame, config: Config = DEFAULTS) -> DataFrame:
    """Return one row of ``<model>_skill`` scores: the squared correlation of predicted and actual journey value.

    Channel values are fitted on training customers and evaluated on the holdout. Without positive correlation, skill is 0.
    """
    touches = credits.withColumn("channel", channel(config.attribution))
    is_holdout = held_out(
        "customer_id", config.models.test_fraction, config.models.seed
    )
    journey_value = as_double("journey_value")

    def credit_weighted_mean(amount: Column, model: str) -> Column:
        share = col(MODEL_SHARES[model])
        return try_divide(F.sum(share * amount), F.sum(share)).alias(model)

    channel_values = (
        touches.filter(~is_holdout)
        .groupBy("channel")
        .agg(*(credit_weighted_mean(journey_value, model) for model in MODEL_SHARES))
    )
    # Broadcast the channel values, which have only one row per configured channel.
    predictions = (
        touches.filter(is_holdout)
        .join(broadcast(channel_values), "channel")
        .groupBy("customer_id")
        .agg(
            F.max(journey_value).alias("actual"),
            *(credit_weighted_mean(col(model), model) for model in MODEL_SHARES),
        )
    )
    return predictions.agg(
        *(
            F.pow(clip(correlation(model, "actual"), 0, None), 2).alias(
                f"{model}_skill"
            )
            for model in MODEL_SHARES
        )
    )


def compute_adaptive_credits(
    credits: DataFrame, config: Config = DEFAULTS
) -> DataFrame:
    """Add each model's skill and weight, and every touch's ``adaptive_share`` and ``adaptive_credit``.

    Weights are proportional to skill, falling back to the configured weights if no model has positive skill.
    ``credits`` must include the ``platform`` column and is scanned three times.
    """
    skills = {model: col(f"{model}_skill") for model in MODEL_SHARES}
    total_skill = sum_columns(skills.values())
    model_weights = compute_model_skill(credits, config).withColumns(
        {
            f"{model}_model_weight": when(
                total_skill > 0, skill / total_skill
            ).otherwise(config.attribution.model_weights[model])
            for model, skill in skills.items()
        }
    )
    share = ensemble_share(
        {model: col(f"{model}_model_weight") for model in MODEL_SHARES},
        config.attribution,
    )
    return with_scalars(credits, model_weights).withColumns(
        {"adaptive_share": share, "adaptive_credit": share * as_double("journey_value")}
    )
