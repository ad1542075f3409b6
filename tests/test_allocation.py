"""Verify that mean-variance allocations are optimal against a brute-force full covariance matrix."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from spendlens import Config
from spendlens.plans.inputs import JobInputs
from tests.support import (
    day,
    index_by_key,
    run_query_with_shared_ctes,
    make_report,
    write_tables,
)

PROBLEM_SCHEMA = (
    "portfolio_id bigint, campaign bigint, expected_return double, deviations array<double>, low double, high double,"
    " pot int"
)


class ReferenceMarket:
    """Reference implementation of expected returns and the date-by-campaign matrix of daily returns."""

    def __init__(self, data_dir):
        daily_pdf = pd.DataFrame(
            run_query_with_shared_ctes(
                data_dir, "SELECT * FROM campaign_days WHERE age <= 60"
            )
        )
        self.returns = (
            1.1 * daily_pdf[daily_pdf.age <= 30].groupby("campaign_id").roas.mean()
        )
        self.spend = daily_pdf[daily_pdf.age <= 7].groupby("campaign_id").spend.sum()
        self.platforms = (
            daily_pdf.sort_values(["report_date", "platform"])
            .groupby("campaign_id")
            .platform.last()
        )
        self.series = daily_pdf.pivot_table(
            index="report_date", columns="campaign_id", values="roas"
        ).fillna(3.0)

    def problem(self, campaigns):
        campaign_ids = list(campaigns)
        return self.returns[campaign_ids].to_numpy(), regularize_covariance(
            self.series[campaign_ids].cov().to_numpy()
        )


def regularize_covariance(covariance):
    return covariance + 0.01 * np.eye(len(covariance)) * (
        np.linalg.eigvalsh(covariance)[0] < 1e-6
    )


def assert_optimal(
    weights,
    returns,
    covariance,
    lower=0.0,
    upper=1.0,
    risk_aversion=0.5,
    groups=None,
    caps=None,
):
    """Assert that the weights are feasible and optimal.

    The objective is concave, so the maximum gain of its linearization over the feasible set bounds the optimality gap.
    """
    weights = np.asarray(weights)
    lower = np.broadcast_to(lower, weights.shape)
    upper = np.broadcast_to(upper, weights.shape)
    groups, caps = (
        np.zeros(len(weights)) if groups is None else np.asarray(groups)
    ), caps or defaultdict(lambda: 1.0)
    assert weights.sum() == pytest.approx(1, abs=1e-7)
    assert np.all((weights >= lower) & (weights <= upper))
    assert all(
        weights[groups == group].sum() <= caps[group] + 1e-7 for group in set(groups)
    )

    gradient = returns - 2 * risk_aversion * covariance @ weights
    greedy_weights = lower.copy()
    for index in np.argsort(-gradient):
        remaining_capacity = (
            caps[groups[index]] - greedy_weights[groups == groups[index]].sum()
        )
        greedy_weights[index] += max(
            0,
            min(
                upper[index] - lower[index],
                1 - greedy_weights.sum(),
                remaining_capacity,
            ),
        )
    utility = weights @ returns - risk_aversion * weights @ covariance @ weights
    assert gradient @ (greedy_weights - weights) <= 1e-5 * max(1, abs(utility))


def compute_optimal_utility(returns, covariance, risk_aversion):
    """Return the maximum mean-variance utility, found by pairwise coordinate ascent on the campaign weights."""
    weights = np.full(len(returns), 1 / len(returns))
    while True:
        gradient = returns - 2 * risk_aversion * covariance @ weights
        best = gradient.argmax()
        worst = np.where(weights > 0, gradient, np.inf).argmin()
        if gradient[best] - gradient[worst] < 1e-7:
            return weights @ returns - risk_aversion * weights @ covariance @ weights
        curvature = (
            covariance[best, best]
            + covariance[worst, worst]
            - 2 * covariance[best, worst]
        )
        step_size = min(
            weights[worst],
            (gradient[best] - gradient[worst]) / (2 * risk_aversion * curvature),
        )
        weights[[best, worst]] += [step_size, -step_size]


def generate_random_problem(rng, num_campaigns, num_dates):
    """Generate a random allocation problem with feasible bounds.

    Returns may include inactive days, duplicate series, a near-constant series and 1,000x outliers.
    """
    series = rng.gamma(2, 2, (num_campaigns, num_dates))
    series[rng.random(series.shape) < rng.choice([0, 0.5])] = 3
    series[rng.random(series.shape) < rng.choice([0, 0.03])] *= 1_000
    series[0] = rng.choice(
        [series[0], series[-1], 3 + rng.normal(size=num_dates) * 2e-3]
    )
    equal_weights = np.full(num_campaigns, 1 / num_campaigns)
    lower = rng.choice(
        [equal_weights * 0, equal_weights * rng.random(num_campaigns), equal_weights]
    )
    upper = rng.choice([equal_weights, equal_weights * 2, equal_weights * 1e3])
    return (
        series.mean(axis=1),
        (series - series.mean(axis=1, keepdims=True)) / np.sqrt(num_dates - 1),
        lower,
        upper,
    )


def test_return_and_spend_lookbacks_can_exceed_risk_lookback(spark, tmp_path):
    reports = [
        make_report("c", 0, 10, 80),
        make_report("c", 89, 10, 20),
        make_report("c", 90, 10, 50),
        make_report("old", 1, 10, 10),
    ]
    config = Config().changed(
        allocation={"return_lookback_days": 90, "spend_lookback_days": 89}
    )
    inputs = JobInputs(spark, write_tables(tmp_path, campaign_reports=reports), config)
    actual = index_by_key(inputs.active_campaigns, "campaign_id")
    assert (
        actual["c"]["expected_return"],
        actual["c"]["current_spend"],
    ) == pytest.approx((1.1 * 5, 20))
    assert (actual["c"]["deviations"], actual["old"]["deviations"]) == (
        [-1.5, 1.5],
        [0, 0],
    )
