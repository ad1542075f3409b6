"""Walk-forward sales model, retrained weekly on an expanding window and scored on the following week.

Ridge regression needs only the Gram matrix of its columns, which is additive across weeks. All weekly models can
therefore be trained in a single pass, whereas separate fits would repeatedly rescan earlier weeks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    expr,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from spendlens.config import DEFAULTS, Config, ModelConfig
from spendlens.functions.arithmetic import TOLERANCE, clip, divide_or_zero, as_double
from spendlens.functions.shapes import alias_columns
from spendlens.operators.campaigns import CAMPAIGN_DAY_KEY
from spendlens.operators.models.features import INPUTS
from spendlens.operators.models.signals import SATURDAY
from spendlens.operators.scaling.joins import with_group_totals
from spendlens.session import checkpoint_df, create_literal_df


def predict_walk_forward(daily_df: DataFrame, config: Config = DEFAULTS) -> DataFrame:
    """Predict sales for each campaign-day using that week's model, skipping weeks with insufficient history.

    ``model_date`` is the first day of the week and ``history_rows`` is the number of campaign-days used in training.
    """
    features = _build_features(config)
    interval_days = config.models.retrain_after_days
    model_date = expr(
        f"date_sub(report_date, pmod(datediff(report_date, first_date), {interval_days}))"
    )
    input_df = with_group_totals(
        daily_df, [], first_date=F.min("report_date")
    ).withColumns({name: as_double(name) for name in ("sales", *INPUTS)})
    examples = checkpoint_df(
        input_df.select(
            *CAMPAIGN_DAY_KEY,
            "sales",
            *alias_columns(model_date=model_date, **features),
        )
    )

    columns = ["1D", *features, "sales"]
    cross_products = ", ".join(
        f"sum({left} * {right})"
        for left, right in combinations_with_replacement(columns, 2)
    )
    weekly_stats = (
        examples.groupBy("model_date")
        .agg(expr(f"array({cross_products}) AS products"))
        .collect()
    )
    models = create_literal_df(
        daily_df.sparkSession,
        list(_fit_weekly_models(sorted(weekly_stats), len(columns), config.models)),
        "model_date date, history_rows bigint, coefficients array<double>",
    )
    prediction = expr(
        " + ".join(
            f"coefficients[{index}] * {name}" for index, name in enumerate(columns[:-1])
        )
    )
    # Safe to broadcast: `models` has one row per week.
    return examples.join(broadcast(models), "model_date").select(
        *CAMPAIGN_DAY_KEY,
        "model_date",
        "history_rows",
        "sales",
        clip(prediction, 0, None).alias("predicted_sales"),
    )


def _build_features(config: Config) -> dict[str, Column]:
    """Build features from same-day inputs and campaign history, excluding same-day sales to avoid target leakage."""
    window = Window.partitionBy("campaign_id").orderBy(unix_date("report_date"))
    lookback_window = window.rangeBetween(-max(config.models.mean_windows), -1)
    spend = col("spend")
    past_sales = F.sum("sales").over(lookback_window)
    rate_features = {
        f"sales_at_past_{name}_rate": col(name)
        * divide_or_zero(past_sales, F.sum(name).over(lookback_window))
        for name in ("spend", "clicks")
    }
    frames = {f"sales_lag_{lag}": (-lag, -lag) for lag in config.models.lags}
    frames |= {f"sales_mean_{size}": (-size, -1) for size in config.models.mean_windows}
    indicators = {
        "weekend": weekday("report_date") >= SATURDAY,
        "untried": past_sales.isNull(),
    }
    for index, name in enumerate(config.finance.platform_fees):
        indicators[f"platform_{index}"] = col("platform") == name
    return {
        **{name: col(name) for name in INPUTS},
        **rate_features,
        **{
            name: zeroifnull(avg("sales").over(window.rangeBetween(*frame)))
            for name, frame in frames.items()
        },
        **{
            f"{name}_spend": when(condition, spend).otherwise(0.0)
            for name, condition in indicators.items()
        },
    }


def _fit_weekly_models(
    weekly_stats: Sequence[Row], dim: int, config: ModelConfig
) -> Iterator[tuple[date, int, list[float]]]:
    """Yield each week's start date, training row count and coefficients (intercept first), fitted on prior weeks."""
    gram = np.zeros((dim, dim))
    upper_indices = np.triu_indices(dim)
    for model_date, cross_products in weekly_stats:
        if gram[0, 0] >= config.min_training_rows:
            yield model_date, int(gram[0, 0]), _fit_ridge(
                gram + np.triu(gram, 1).T, config.ridge_penalty
            )
        gram[upper_indices] += cross_products


def _fit_ridge(gram: np.ndarray, penalty: float) -> list[float]:
    """Fit a ridge regression on standardized features from the Gram matrix of (1, features..., target)."""
    num_rows = gram[0, 0]
    means = gram[0, 1:] / gram[0, 0]
    scatter = gram[1:, 1:] - num_rows * np.outer(means, means)
    variances = np.diag(scatter)[:-1] / num_rows
    # Scaling the penalty by the variance is equivalent to standardizing. Constant features get a coefficient of 0.
    penalties = np.where(
        variances > TOLERANCE * (1 + means[:-1] ** 2), penalty * variances, 1.0
    )
    coefficients = np.linalg.solve(
        scatter[:-1, :-1] + np.diag(penalties), scatter[:-1, -1]
    )
    return [float(means[-1] - means[:-1] @ coefficients), *coefficients.tolist()]
