"""Aggregate raw campaign reports into campaign-days, the grain of most analyses.

A campaign-day is one campaign on one platform on one date. Exact duplicates are dropped, while distinct reports
for the same day (another campaign type, a late correction) are summed. Both steps use partial aggregation before
the shuffle. The result has at most one row per campaign, platform and date, so a campaign's window partition is
bounded by the date range regardless of report volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    trunc,
    when,
    zeroifnull,
)

from spendlens.functions.arithmetic import safe_divide, narrow_decimal
from spendlens.functions.shapes import alias_columns
from spendlens.functions.statistics import approx_quantiles
from spendlens.period import ALL_TIME, Period
from spendlens.sources.schemas import MEASURES

CAMPAIGN_DAY_KEY = ("campaign_id", "platform", "report_date")
ROLLING_WINDOWS = (7, 14, 30, 90)
DEFAULT_CAMPAIGN_TYPE = "sponsored_products"

# Each efficiency ratio as (numerator, denominator).
RATIOS = {
    "cpc": ("spend", "clicks"),
    "ctr": ("clicks", "impressions"),
    "conversion_rate": ("orders", "clicks"),
    "acos": ("spend", "sales"),
    "roas": ("sales", "spend"),
}


def has_campaign_day_key() -> Column:
    """Return whether a report's campaign, platform and date are all non-null."""
    return expr(" AND ".join(f"{key} IS NOT NULL" for key in CAMPAIGN_DAY_KEY))


def is_late() -> Column:
    """Return whether a report's load date is more than one day after its report date."""
    return expr("coalesce(datediff(load_date, report_date) > 1, false)")


def sum_measures(*measures: str) -> list[Column]:
    """Build an exact sum for each measure, keeping its column name and treating nulls as 0."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures]


def campaign_history_window() -> WindowSpec:
    """Return a window partitioned by campaign and ordered by ascending date and platform."""
    return Window.partitionBy("campaign_id").orderBy("report_date", "platform")


def latest_first_order() -> list[Column]:
    """Return sort expressions that reverse the ordering of ``campaign_history_window``."""
    return [desc("report_date"), desc("platform")]


def deduplicate_valid_reports(reports: DataFrame) -> DataFrame:
    """Drop exact duplicates and reports with an incomplete campaign-day key."""
    return reports.filter(has_campaign_day_key()).distinct()


def with_ratios(totals: DataFrame, names: Sequence[str] = tuple(RATIOS)) -> DataFrame:
    """Add efficiency ratios, as fractions, to rows of summed measures."""
    return totals.withColumns({name: safe_divide(*RATIOS[name]) for name in names})


def campaign_days(reports: DataFrame) -> DataFrame:
    """Deduplicate and aggregate raw ``reports`` to one row per campaign-day; see ``aggregate_campaign_days``."""
    return aggregate_campaign_days(deduplicate_valid_reports(reports))


def aggregate_campaign_days(valid_reports: DataFrame) -> DataFrame:
    """Aggregate valid, deduplicated reports, such as those in the warehouse, into campaign-days.

    Each row has the summed measures, all efficiency ratios and the lexicographically smallest ``campaign_type``.
    """
    campaign_type = expr(
        f"coalesce(min(campaign_type), '{DEFAULT_CAMPAIGN_TYPE}') AS campaign_type"
    )
    return with_ratios(
        valid_reports.groupBy(*CAMPAIGN_DAY_KEY).agg(
            campaign_type, *sum_measures(*MEASURES)
        )
    )


def aggregate_campaign_totals(reports: DataFrame) -> DataFrame:
    """Sum the measures of valid, deduplicated reports per campaign."""
    return (
        deduplicate_valid_reports(reports)
        .groupBy("campaign_id")
        .agg(*sum_measures(*MEASURES))
    )


def get_latest_report_date(reports: DataFrame) -> date | None:
    """Return the latest valid report date, which the analyses use as their as-of date."""
    return reports.filter(has_campaign_day_key()).agg(F.max("report_date")).first()[0]


def get_campaign_performance(
    reports: DataFrame, period: Period = ALL_TIME, platform: str | None = None
) -> DataFrame:
    """Return the campaign-days in ``period`` with all efficiency ratios, optionally filtered by platform."""
    reports = period.restrict(reports)
    if platform is not None:
        reports = reports.filter(col("platform") == platform)
    return campaign_days(reports)


def with_rolling_metrics(
    daily_df: DataFrame, windows: Sequence[int] = ROLLING_WINDOWS
) -> DataFrame:
    """Add spend, sales, ROAS and ACOS over each campaign's last N rows, for every N in ``windows``."""
    metric_columns = [
        f"{name}_rolling_{size}d"
        for size in windows
        for name in ("spend", "sales", "roas", "acos")
    ]
    rolling_df = with_rolling_ratios(with_rolling_sums(daily_df, windows), windows)
    return rolling_df.select(*dict.fromkeys([*daily_df.columns, *metric_columns]))


def with_rolling_ratios(
    daily_df: DataFrame, windows: Sequence[int] = ROLLING_WINDOWS
) -> DataFrame:
    """Add rolling ROAS and ACOS to the result of ``with_rolling_sums``."""
    return daily_df.withColumns(
        {
            f"{name}_rolling_{size}d": safe_divide(
                *(f"{measure}_rolling_{size}d" for measure in RATIOS[name])
            )
            for size in windows
            for name in ("roas", "acos")
        }
    )


def with_rolling_sums(
    daily_df: DataFrame, windows: Sequence[int] = ROLLING_WINDOWS
) -> DataFrame:
    """Add spend and sales over each campaign's last N rows, for every N in ``windows``.

    Spark recomputes a sliding frame for every row. Subtracting two running totals costs the same for any N,
    and is exact because monetary columns are decimals.
    """
    history_window = campaign_history_window()
    cumulative_window = history_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative = {
        f"_{name}": narrow_decimal(F.sum(name).over(cumulative_window))
        for name in ("spend", "sales")
    }
    lagged, metrics = {}, {}
    for size in windows:
        lagged |= {
            f"{total}_{size}": lag(total, size, 0).over(history_window)
            for total in cumulative
        }
        spend, sales = (col(total) - col(f"{total}_{size}") for total in cumulative)
        metrics |= {f"spend_rolling_{size}d": spend, f"sales_rolling_{size}d": sales}
    return (
        daily_df.withColumns(cumulative)
        .withColumns(lagged)
        .withColumns(metrics)
        .drop(*cumulative, *lagged)
    )


def compute_monthly_roas_distribution(daily_df: DataFrame) -> DataFrame:
    """Compute the range and approximate quantiles of daily ROAS per platform and month."""
    return daily_df.groupBy(
        "platform", trunc("report_date", "month").alias("report_month")
    ).agg(
        *alias_columns(
            campaign_days=count("*"), min_roas=F.min("roas"), max_roas=F.max("roas")
        ),
        *approx_quantiles(
            "roas", {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
        ),
    )


def audit_late_reports(distinct_reports: DataFrame) -> DataFrame:
    """Return each campaign-day's merge action ('insert', 'update' or 'keep') and its totals before late reports."""
    late = is_late()
    merge_action = (
        when(bool_and(late), "insert").when(bool_or(late), "update").otherwise("keep")
    )
    return distinct_reports.groupBy(*CAMPAIGN_DAY_KEY).agg(
        merge_action.alias("merge_action"),
        count_if(late).alias("late_rows"),
        *(
            F.sum(when(~late, zeroifnull(name))).alias(f"{name}_before")
            for name in ("spend", "sales")
        ),
    )
