"""Test formulas against hand-calculated values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import lit

from spendlens import Config, Period
from spendlens.functions import roi
from spendlens.functions.shapes import alias_columns
from spendlens.operators.attribution.credit import compute_touch_credits
from spendlens.operators.campaigns import campaign_days, get_campaign_performance
from spendlens.operators.finance.costs import with_ledger_costs
from spendlens.operators.quality import assess_table_quality
from spendlens.plans import finance
from spendlens.sources.tables import read_table
from tests.support import (
    day,
    frame,
    index_by_key,
    make_timestamp,
    get_physical_plan,
    collect_records,
    make_report,
    make_touchpoint,
    write_tables,
)


def evaluate_columns(spark, columns):
    return collect_records(spark.range(1).select(*alias_columns(**columns)))[0]


def test_roas_before_and_after_costs(spark):
    metrics = evaluate_columns(
        spark, roi.margin_metrics(lit(1000.0), lit(250.0), lit(600.0))
    )
    assert metrics == pytest.approx(
        {
            "basic_roas": 4.0,
            "true_roas": 1.6,
            "contribution_margin": 150.0,
            "contribution_margin_rate": 0.15,
            "contribution_roas": 0.6,
            "breakeven_roas": 1 / 0.15,
        }
    )


def test_zero_spend_gives_zero_roas_and_loss_gives_infinite_breakeven(spark):
    metrics = evaluate_columns(
        spark, roi.margin_metrics(lit(100.0), lit(0.0), lit(150.0))
    )
    assert (metrics["basic_roas"], metrics["breakeven_roas"]) == (0.0, math.inf)


def test_tax_uses_configured_rate_and_deductions(spark):
    config = Config().changed(finance={"tax_rate": 0.5}).finance
    metrics = evaluate_columns(
        spark, roi.tax_metrics(lit(1000.0), lit(200.0), config, other_deductions=300.0)
    )
    assert (metrics["tax_liability"], metrics["tax_adjusted_roas"]) == (250.0, 3.75)


def test_rejects_unknown_config_key():
    with pytest.raises(ValueError, match="tax"):
        Config().changed(finance={"tax": 0.5})


def test_position_weights_by_journey_length(spark):
    touches = [
        make_touchpoint(f"{length}-{step}", f"u{length}", step)
        for length in (1, 2, 4)
        for step in range(length)
    ]
    credits = index_by_key(
        compute_touch_credits(frame(spark, "touchpoints", touches)), "touchpoint_id"
    )
    weights = [credits[touch_id]["position_weight"] for touch_id in sorted(credits)]
    assert weights == pytest.approx([1.0, 0.4, 0.4, 0.4, 0.1, 0.1, 0.4])
    assert sum(row["ensemble_share"] for row in credits.values()) == pytest.approx(3)


def test_days_to_conversion_applies_floor_before_abs(spark):
    conversion_lag_hours = {"before": -12, "same": 0, "almost": 23.999, "two": 48}
    touches = [
        make_touchpoint(touch_id, "u", 0, conversion_timestamp=make_timestamp(hours))
        for touch_id, hours in conversion_lag_hours.items()
    ]
    credits = index_by_key(
        compute_touch_credits(frame(spark, "touchpoints", touches)), "touchpoint_id"
    )
    assert [
        credits[touch_id]["days_to_conversion"] for touch_id in conversion_lag_hours
    ] == [1, 0, 0, 2]


def test_corrections_net_daily_spend_to_exactly_zero(spark):
    reports = [
        make_report("c", 0, 0.1, 4),
        make_report("c", 0, 0.2, 6),
        make_report("c", 0, 0.2, 6),
        make_report("c", 0, -0.3, None),
    ]
    (daily_total,) = collect_records(
        campaign_days(frame(spark, "campaign_reports", reports))
    )
    assert (daily_total["spend"], daily_total["roas"]) == (0, 10.0)


def test_null_cost_is_zero_and_missing_column_uses_default(spark):
    daily_df = campaign_days(
        frame(spark, "campaign_reports", [make_report("c", 0, 10, 100)])
    )
    settings_df = frame(spark, "campaign_settings", [{"campaign_id": "c", "asin": "P"}])
    ledger_df = frame(
        spark, "product_costs", [{"asin": "P", "report_date": day(0)}]
    ).drop("platform_fees")
    (row,) = collect_records(with_ledger_costs(daily_df, ledger_df, settings_df))
    assert (row["cost_source"], row["cost_of_goods_sold"], row["platform_fees"]) == (
        "product",
        0.0,
        12.0,
    )


@pytest.mark.parametrize(
    ("offsets", "status"), [([], "empty"), ([0], "issues_found"), ([0, 1], "good")]
)
def test_quality_status(spark, offsets, status):
    reports_df = frame(
        spark,
        "campaign_reports",
        [make_report("c", offset, 1, 1) for offset in offsets],
    )
    assert (
        assess_table_quality(reports_df.select("campaign_id", "report_date", "spend"))
        .first()
        .status
        == status
    )


def test_period_and_platform_filters_are_pushed_down(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1_000)
    reports_df = read_table(spark, small_dir, "campaign_reports")
    plan = get_physical_plan(
        get_campaign_performance(reports_df, Period(day(0), day(6)), "walmart")
    )
    assert (
        "GreaterThanOrEqual(report_date,2025-01-06), LessThan(report_date,2025-01-13)"
        in plan
    )
    assert "EqualTo(platform,walmart)" in plan


def test_period_includes_entire_end_date(spark):
    touches_df = frame(
        spark,
        "touchpoints",
        [make_touchpoint(str(hours), "u", hours) for hours in (-0.001, 0, 47.999, 48)],
    )
    assert set(
        index_by_key(
            Period(day(0), day(1)).restrict(touches_df, "touch_timestamp"),
            "touchpoint_id",
        )
    ) == {"0", "47.999"}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    """Write the source tables for the hand-calculated finance cases.

    Campaign a spends 100 a day with sales of 1,000, then 200. Campaign b spends 300 a day with sales of 300, then 600.
    """
    costs = {
        "cost_of_goods_sold": 300,
        "platform_fees": 150,
        "fulfillment_fees": 40,
        "storage_fees": 10,
    }
    terms = {"payment_terms_days": 60, "carrying_cost_rate": 0.365}
    flows = [(1, day(11), 500), (2, day(-4), -100), (3, None, 999)]
    arms = [
        ("treatment", 100, 500),
        ("treatment", 100, 300),
        ("control", 50, 100),
        ("control", 50, 150),
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        campaign_reports=[
            *(
                make_report("a", offset, 100, sales, orders=10)
                for offset, sales in enumerate([1000, 200])
            ),
            *(
                make_report("b", offset, 300, sales)
                for offset, sales in enumerate([300, 600])
            ),
        ],
        campaign_settings=[
            {"campaign_id": campaign_id, "portfolio_id": 1, "asin": "P"}
            for campaign_id in "ab"
        ],
        product_costs=[{"asin": "P", "report_date": day(0), **costs, **terms}],
        cash_flows=[
            dict(zip(("flow_id", "flow_date", "amount"), flow), campaign_id="a")
            for flow in flows
        ],
        experiment_days=[
            dict(zip(("arm", "spend", "revenue"), arm), experiment_id=1) for arm in arms
        ],
    )


# Expected values for the first row, in sort order, of each job's output on `worked_dir`.
EXPECTED_METRICS = {
    "true_margins": {
        "net_revenue": 850,
        "total_variable_costs": 450,
        "contribution_margin": 400,
        "margin_roas": 4,
    },
    "working_capital_impact": {
        "net_working_capital": 1945,
        "wc_carrying_cost": 116.7,
        "wc_adjusted_roas": 8.833,
    },
    "cash_flow_timing": {
        "days_to_payment": 60,
        "discount_factor": 0.980470,
        "npv_roas": 9.80470,
    },
    "platform_profitability": {
        "total_platform_costs": 185.85,
        "platform_profit": 714.15,
    },
    "npv_roas": {
        "flows": 2,
        "nominal_revenue": 400,
        "npv_revenue": 398.1946,
        "npv_roas": 1.990973,
    },
    "incremental_roas": {
        "incremental_roas": 5.5,
        "interval_lower": 5.412348,
        "observed_std_error": 1.118034,
    },
    "portfolio_roas": {
        "portfolio_roas": 2.625,
        "portfolio_std": 0.5,
        "risk_adjusted_roas": 3.940125,
    },
}


@pytest.mark.parametrize("job", EXPECTED_METRICS)
def test_finance_job_matches_hand_calculated_metrics(spark, worked_dir, job):
    first_row = min(getattr(finance, job)(spark, worked_dir).collect())
    assert {name: first_row[name] for name in EXPECTED_METRICS[job]} == pytest.approx(
        EXPECTED_METRICS[job]
    )
