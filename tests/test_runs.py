"""End-to-end tests for the analyses: metrics, statuses, output tables and exports."""

from __future__ import annotations

import csv
import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from spendlens import Period
from spendlens.plans import feeds, finance
from spendlens.plans.definitions import get_definition_sql
from spendlens.plans.inputs import JobInputs
from tests.support import (
    day,
    index_by_key,
    get_physical_plan,
    run_query,
    run_query_with_shared_ctes,
)

ANALYSES = ("attribution", "finance", "forecast", "allocation")
FEATURE_JOBS = (
    "true_margins",
    "working_capital_impact",
    "cash_flow_timing",
    "platform_profitability",
    "risk_adjusted_returns",
    "financial_health_scores",
    "campaign_portfolio_beta",
    "campaign_product_sales",
    "campaign_day_lifetime_value",
)

RETURN_METRICS_SQL = """
    SELECT sum(spend) AS total_ad_spend, sum(sales) AS total_revenue, avg(true_roas) AS avg_true_roas,
        avg(contribution_roas) AS avg_contribution_roas, avg(clv_roas) AS avg_clv_roas,
        avg(composite_roi_score) AS avg_composite_roi_score, 0.25 * sum(spend) AS tax_efficiency,
        sum(spend) / sum(orders) AS cost_per_acquisition, avg(lifetime_value) AS avg_lifetime_value,
        avg(12 * spend / (1.4 * order_value)) FILTER (order_value > 0) AS avg_payback_months,
        (SELECT sum(wc_carrying_cost) FROM health_days) AS working_capital_cost,
        (SELECT avg(margin_efficiency) FROM health_days) AS avg_margin_efficiency
    FROM return_days"""
ATTRIBUTION_METRICS_SQL = """
    SELECT (SELECT count(*) / count(DISTINCT customer_id) FROM journey_touches) AS avg_journey_length,
        sum(revenue) AS total_attributed_revenue, stddev_pop(revenue) / avg(revenue) AS cross_platform_synergy
    FROM (
        SELECT sum(attributed_revenue) AS revenue FROM credited_touches WHERE platform IS NOT NULL GROUP BY platform
    )"""
BEST_TOUCH_TYPE_SQL = """
    SELECT touchpoint_type, sum(attributed_revenue) AS attributed_revenue FROM credited_touches
    WHERE touchpoint_type IS NOT NULL GROUP BY 1 ORDER BY 2 DESC LIMIT 1"""
FINDINGS_SQL = """
    SELECT count(*) AS underperforming_touches,
        (SELECT count(*) FROM campaign_return_means WHERE metric = 'composite_roi_score' AND mean < 1.5)
            AS low_roi_campaigns
    FROM credited_touches
    WHERE journey_credit < (SELECT quantile_cont(journey_credit, 0.25) FROM credited_touches) - 1e-9"""


def compute_expected_metrics(data_dir):
    metrics = {}
    for sql in (RETURN_METRICS_SQL, ATTRIBUTION_METRICS_SQL, FINDINGS_SQL):
        metrics |= run_query_with_shared_ctes(data_dir, sql)[0]
    return metrics | {"total_spend": metrics["total_ad_spend"]}


def assert_shared_metrics_match(actual, expected, min_shared_keys):
    shared_keys = actual.keys() & expected.keys()
    assert len(shared_keys) >= min_shared_keys
    assert {name: actual[name] for name in shared_keys} == pytest.approx(
        {name: expected[name] for name in shared_keys}
    )


def count_declining_campaigns(forecast_df):
    def is_declining(campaign_pdf):
        return (
            np.polyfit(
                campaign_pdf.horizon,
                campaign_pdf[["predicted_sales", "predicted_roas"]],
                1,
            )[0].min()
            < -0.01
        )

    return sum(
        is_declining(campaign_pdf)
        for _, campaign_pdf in forecast_df.toPandas().groupby("campaign_id")
    )


def read_statuses(spark, folder):
    return [
        spark.read.parquet(f"{folder}/{name}/status").first().status
        for name in ANALYSES
    ]


def read_csv_rows(folder: Path):
    return [
        row
        for file in folder.glob("part-*")
        for row in csv.DictReader(file.read_text().splitlines())
    ]


def read_json_document(folder: Path):
    (document,) = (
        json.loads(line)
        for file in folder.glob("part-*")
        for line in file.read_text().splitlines()
    )
    return document


def test_period_filter_is_pushed_down_to_every_ledger_scan(spark, small_dir):
    plan = get_physical_plan(
        JobInputs(spark, small_dir, period=Period(day(0), day(6))).returns
    )
    scans = [line for line in plan.splitlines() if "product_costs.parquet" in line]
    assert scans and all(
        "GreaterThanOrEqual(report_date,2025-01-06)" in scan for scan in scans
    )


def test_feed_quality_metrics_use_accepted_records(spark, sample_dir):
    quality_by_table = index_by_key(
        feeds.feed_quality_report(spark, sample_dir), "source_table"
    )
    for entity in ("campaign", "keyword", "product"):
        accepted_pdf = pd.DataFrame(
            run_query(sample_dir, get_definition_sql(f"feed_{entity}_normalize"))
        ).drop(columns="record_id")
        actual = [
            quality_by_table[f"{entity}s"][name]
            for name in ("record_count", "duplicate_count", "missing_data_rate")
        ]
        assert actual == pytest.approx(
            [
                len(accepted_pdf),
                accepted_pdf.duplicated().sum(),
                accepted_pdf.isna().to_numpy().mean(),
            ]
        )
