"""Baseline forecast that extrapolates each campaign's mean by its average daily change, with no training step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_add, expr, max_by, min_by, struct

from spendlens.config import DEFAULTS, ModelConfig
from spendlens.functions.arithmetic import clip, as_double
from spendlens.functions.statistics import exact_mean
from spendlens.operators.models.performance import FORECAST_TARGETS, TARGET_RANGES


def compute_baseline_forecast(
    daily_df: DataFrame, config: ModelConfig = DEFAULTS.models
) -> DataFrame:
    """Forecast sales and ROAS for each ``horizon`` after each campaign's last report date."""
    sort_key = struct("report_date", "platform")

    def compute_drift(target: str) -> Column:
        return as_double(max_by(target, sort_key) - min_by(target, sort_key)) / count(
            "*"
        )

    def predict_target(target: str) -> Column:
        linear_forecast = expr(f"{target}_mean + (horizon - 1) * {target}_drift")
        return clip(linear_forecast, *TARGET_RANGES[target]).alias(
            f"predicted_{target}"
        )

    trends = daily_df.groupBy("campaign_id").agg(
        F.max("report_date").alias("last_date"),
        *(exact_mean(target).alias(f"{target}_mean") for target in FORECAST_TARGETS),
        *(
            compute_drift(target).alias(f"{target}_drift")
            for target in FORECAST_TARGETS
        ),
    )
    return trends.withColumn(
        "horizon", expr(f"explode(sequence(1, {config.forecast_days}))")
    ).select(
        "campaign_id",
        "horizon",
        date_add("last_date", "horizon").alias("forecast_date"),
        *map(predict_target, FORECAST_TARGETS),
    )
