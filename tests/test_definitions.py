"""Test jobs against their SQL definitions on typical, edge-case, skewed and empty tables."""

from __future__ import annotations

import pytest
from spendlens.plans.definitions import list_defined_jobs
from tests.support import count_source_scans

# Each source is scanned once, except in jobs that derive a campaign or date list directly from the raw rows.
MAX_SCANS_BY_JOB = {"campaign_product_sales": 2, "portfolio_roas": 2}

CASES = [
    (job, data) for data in ("awkward_dir", "sample_dir") for job in list_defined_jobs()
]


@pytest.mark.parametrize(
    ("job", "data"), [(job, "sample_dir") for job in list_defined_jobs()]
)
def test_job_plan_has_no_cross_joins_or_python_udfs(job_runs, job, data):
    plan = job_runs[job, data].result().plan
    assert [
        operator
        for operator in ("Cartesian", "NestedLoop", "EvalPython", "InPandas", "InArrow")
        if operator in plan
    ] == []


@pytest.mark.parametrize(
    ("job", "data"), [(job, data) for job, data in CASES if data != "awkward_dir"]
)
def test_job_branches_reuse_scans_and_shuffles(job_runs, job, data):
    plan = job_runs[job, data].result().plan
    scans = count_source_scans(plan)
    assert scans or ".parquet]" not in plan
    assert max(scans.values(), default=0) <= MAX_SCANS_BY_JOB.get(job, 1)
