"""Campaign return and risk estimates from recent performance, used as input for budget allocation."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc,
    expr,
    greatest,
    least,
    lit,
    map_entries,
    map_from_entries,
    map_zip_with,
    max_by,
    sort_array,
    struct,
    transform,
    when,
)

from spendlens.config import DEFAULTS, AllocationConfig, Config
from spendlens.functions.arithmetic import dot_product, as_double
from spendlens.functions.shapes import alias_columns
from spendlens.operators.campaigns import has_campaign_day_key, sum_measures
from spendlens.operators.scaling.joins import repartition_by_keys, with_group_totals
from spendlens.period import Period
from spendlens.session import checkpoint_df

# Fallback variance or covariance when there is too little data to estimate it.
ASSUMED_COVARIANCE = 0.01
# Target number of campaigns per side of a covariance matrix tile.
TILE_CAMPAIGNS = 256


@dataclass(frozen=True)
class Lookback:
    """Dates with campaign data in the risk lookback window, in descending order."""

    dates: tuple[date, ...]
    config: AllocationConfig

    @classmethod
    def of(
        cls, df: DataFrame, config: AllocationConfig = DEFAULTS.allocation
    ) -> Lookback:
        """Build a lookback from the dates in raw reports or campaign-day rows."""
        dates_df = (
            df.filter(has_campaign_day_key())
            .select("report_date")
            .distinct()
            .orderBy(desc("report_date"))
        )
        dates = [day for (day,) in dates_df.take(config.risk_lookback_days + 1)]
        return cls(
            tuple(
                day
                for day in dates
                if (dates[0] - day).days <= config.risk_lookback_days
            ),
            config,
        )

    @property
    def as_of(self) -> date | None:
        return self.dates[0] if self.dates else None

    def last(self, days: int) -> Period:
        """Return the period starting ``days`` days before the latest date."""
        return Period(start=self.as_of and self.as_of - timedelta(days=days))

    def within(self, days: int) -> Column:
        """Return a predicate matching rows in ``last(days)``."""
        return datediff(lit(self.as_of), "report_date") <= days


def compute_campaign_estimates(
    campaign_days: DataFrame, lookback: Lookback
) -> DataFrame:
    """Estimate return and risk for each campaign that ran within the longest lookback window.

    ``expected_return`` is the mean ROAS times the return premium, or null with no data in the return window.
    ``current_spend`` is the total over the spend window, and ``platform`` comes from the campaign's latest day.
    ``deviations`` holds daily returns, centred and scaled so that the dot product of two vectors is their covariance.
    """
    config = lookback.config
    in_return_window = lookback.within(config.return_lookback_days)
    in_spend_window = lookback.within(config.spend_lookback_days)
    # Subtract the idle-day ROAS so that missing dates can be treated as 0.
    excess_return = expr("roas / platforms") - config.idle_day_roas
    in_risk_window = lookback.within(config.risk_lookback_days)
    campaigns = (
        lookback.last(
            max(
                config.risk_lookback_days,
                config.return_lookback_days,
                config.spend_lookback_days,
            )
        )
        .restrict(campaign_days)
        .repartition("campaign_id")
        .groupBy("campaign_id", "report_date")
        .agg(
            *sum_measures("roas", "spend"),
            *alias_columns(platforms=count("*"), platform=F.max("platform")),
        )
        .groupBy("campaign_id")
        .agg(
            *alias_columns(
                platform=max_by("platform", "report_date"),
                expected_return=F.sum(when(in_return_window, col("roas")))
                / F.sum(when(in_return_window, col("platforms")))
                * config.return_premium,
                current_spend=as_double(
                    F.sum(when(in_spend_window, col("spend")).otherwise(0))
                ),
                daily_excess=map_from_entries(
                    collect_list(
                        when(in_risk_window, struct("report_date", excess_return))
                    )
                ),
                total_excess=F.sum(when(in_risk_window, excess_return).otherwise(0)),
            )
        )
    )
    num_dates = len(lookback.dates)
    if num_dates < 2:
        deviations = lit([sqrt(ASSUMED_COVARIANCE)])
    else:
        zeros_by_date = expr(
            f"map({', '.join(f'DATE {str(day)!r}, 0D' for day in lookback.dates)})"
        )
        series = map_zip_with(
            "daily_excess",
            zeros_by_date,
            lambda _, observed, default: coalesce(observed, default),
        )
        daily_values = sort_array(map_entries(series))["value"]
        mean = col("total_excess") / num_dates
        deviations = transform(
            daily_values, lambda value: (value - mean) / sqrt(num_dates - 1)
        )
    return campaigns.withColumn("deviations", deviations).drop(
        "daily_excess", "total_excess"
    )


def active_campaigns(campaign_days: DataFrame, lookback: Lookback) -> DataFrame:
    """Filter ``compute_campaign_estimates`` to recently active campaigns, which are eligible for allocation."""
    return compute_campaign_estimates(campaign_days, lookback).filter(
        "expected_return IS NOT NULL"
    )


def get_portfolio_members(campaigns: DataFrame, settings: DataFrame) -> DataFrame:
    """Join campaigns to their portfolio and allocation bounds, dropping those without settings."""
    bounds = settings.select(
        "campaign_id", "portfolio_id", "min_allocation", "max_allocation"
    )
    return campaigns.join(bounds, "campaign_id")


def estimate_risk_adjusted_returns(
    campaign_days: DataFrame, lookback: Lookback, config: Config = DEFAULTS
) -> DataFrame:
    """Adjust each campaign's recent margin ROAS by its Sharpe ratio. Requires the margin and risk columns."""
    recent_days = lookback.last(config.allocation.return_lookback_days).restrict(
        campaign_days
    )
    margin_roas = avg("margin_roas")
    sharpe = avg("sharpe_ratio")
    return recent_days.groupBy("campaign_id").agg(
        count("*").alias("campaign_days"),
        *sum_measures("spend", "sales"),
        *alias_columns(
            avg_margin_roas=margin_roas,
            avg_sharpe_ratio=sharpe,
            expected_return=margin_roas * (1 + sharpe * config.finance.sharpe_premium),
        ),
    )


def build_covariance_matrix(
    members: DataFrame, tile_size: int = TILE_CAMPAIGNS
) -> DataFrame:
    """Return the upper triangle of each portfolio's covariance matrix, one row per entry.

    The output is quadratic in portfolio size and is for reporting only; no allocation depends on it. Large matrices
    are partitioned into tiles to bound the number of rows per join key, and only tiles on or above the diagonal
    are computed.
    """
    members = checkpoint_df(members.select("portfolio_id", "campaign_id", "deviations"))
    tiled = with_group_totals(
        members, ["portfolio_id"], tiles=ceil(count("*") / tile_size)
    )
    tiled = tiled.withColumn("own", expr("pmod(xxhash64(campaign_id), tiles)"))

    def build_join_side(alias: str, row_expr: str, column_expr: str) -> DataFrame:
        return tiled.selectExpr(
            "portfolio_id",
            f"{row_expr} AS tile_row",
            f"{column_expr} AS tile_column",
            f"campaign_id AS {alias}",
            f"deviations AS {alias}_deviations",
        )

    join_keys = ["portfolio_id", "tile_row", "tile_column"]
    pair_columns = alias_columns(
        campaign_a=least("one", "other"), campaign_b=greatest("one", "other")
    )
    return (
        repartition_by_keys(
            build_join_side("one", "own", "explode(sequence(own, tiles - 1))"),
            join_keys,
        )
        .join(build_join_side("other", "explode(sequence(0L, own))", "own"), join_keys)
        .filter("tile_row < tile_column OR one <= other")
        .select(
            "portfolio_id",
            *pair_columns,
            dot_product(col("one_deviations"), col("other_deviations")).alias(
                "covariance"
            ),
        )
    )
