"""Customer journeys: the distinct touches of a known customer, ordered by timestamp and then by id.

Customer ids can be heavily skewed by shared devices or bots, so no operator collects a whole journey in one task.
Journeys are either partially aggregated or split into slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    percentile,
    when,
    zeroifnull,
)

from spendlens.functions.shapes import NO_CAMPAIGN, alias_columns, explode_records
from spendlens.functions.touches import whole_days_apart
from spendlens.operators.scaling.joins import with_group_totals
from spendlens.operators.scaling.timelines import Timelines

JOURNEYS = Timelines(key="customer_id", time="touch_timestamp", row_id="touchpoint_id")


def campaign_or_default() -> Column:
    """Return ``campaign_id``, replacing nulls with ``NO_CAMPAIGN``."""
    return coalesce("campaign_id", lit(NO_CAMPAIGN)).alias("campaign_id")


def is_conversion() -> Column:
    """Return a predicate matching touches directly followed by a purchase. Refunds are excluded."""
    return expr("coalesce(conversion_value > 0, false)")


def select_journey_touches(touchpoints: DataFrame, *columns: str) -> DataFrame:
    """Select known customers' touches with ``columns`` as input for ``JOURNEYS.annotate``, keeping duplicates."""
    return _filter_known_customers(touchpoints, "touch_timestamp", *columns)


def deduplicate_touches(touchpoints: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct touches of known customers, with their ids and ``columns``.

    Rows with the same id are exact duplicates, so deduplication only needs to shuffle the selected columns.
    """
    return _filter_known_customers(touchpoints, *columns).distinct()


def compute_journey_lengths(touchpoints: DataFrame) -> DataFrame:
    """Count distinct touches per customer."""
    return (
        deduplicate_touches(touchpoints)
        .groupBy("customer_id")
        .agg(count("*").alias("journey_length"))
    )


def compute_length_distribution(journeys: DataFrame) -> DataFrame:
    """Return the count and share of journeys by length, plus the overall mean length. Expects one row per journey."""
    histogram = journeys.groupBy("journey_length").agg(count("*").alias("journeys"))
    histogram_with_totals = with_group_totals(
        histogram,
        [],
        all_journeys=F.sum("journeys"),
        all_touches=expr("sum(journeys * journey_length)"),
    )
    return histogram_with_totals.selectExpr(
        "journey_length",
        "journeys",
        "journeys / all_journeys AS journey_share",
        "all_touches / all_journeys AS avg_journey_length",
    )


def summarise_conversion_lag(touches: DataFrame) -> DataFrame:
    """Summarise days to conversion for deduplicated ``touches``, in the 'all' and 'converted' scopes.

    Whole-day lags have low cardinality, so the exact median is computed from a histogram.
    """
    converted_at = col("conversion_timestamp")
    days_to_conversion = whole_days_apart(col("touch_timestamp"), converted_at)
    histogram = touches.groupBy(
        *alias_columns(days=days_to_conversion, converted=converted_at.isNotNull())
    ).count()

    def build_summary(scope: str, in_scope: Column) -> dict[str, Column | str]:
        days = when(in_scope, col("days"))
        touch_count = when(in_scope, col("count"))
        return {
            "scope": scope,
            "touches": zeroifnull(F.sum(touch_count)),
            "avg_days": F.sum(days * touch_count) / F.sum(touch_count),
            "median_days": percentile(days, 0.5, touch_count),
            "min_days": F.min(days),
            "max_days": F.max(days),
        }

    return histogram.select(
        explode_records(
            [
                build_summary("all", lit(True)),
                build_summary("converted", col("converted")),
            ]
        )
    )


def _filter_known_customers(touchpoints: DataFrame, *columns: str) -> DataFrame:
    selected_columns = dict.fromkeys(["touchpoint_id", "customer_id", *columns])
    return touchpoints.filter("customer_id IS NOT NULL").selectExpr(*selected_columns)
