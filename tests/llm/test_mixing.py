from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle, product

import pytest
from pyspark.sql.functions import array, col, expr, lit, split

from spendlens.llm import jobs, mixing
from spendlens.llm.mixing import plan_mix
from spendlens.llm.quota_flow import (
    COST_STEPS_PER_PASS,
    compute_capped_targets,
    solve_min_cost_flow,
)
from spendlens.session import create_literal_df
from tests.llm.corpus import documents, prose, read_sample_rows, to_sorted_tuples
from tests.support import index_by_key, get_physical_plan, collect_records


def compute_cost(used, size):
    """Return the total cost of `used` units, charging each unit the 1-based index of its cost step."""
    return sum(-(-unit * COST_STEPS_PER_PASS // size) for unit in range(1, used + 1))


def score_allocation(allocation, sizes, quotas):
    """Return (total flow, negated cost) for ranking, or (-1, 0) if a capacity or quota is exceeded."""
    pattern_flow, source_flow = Counter(), Counter()
    for (pattern, source), amount in allocation.items():
        pattern_flow[pattern] += amount
        source_flow[source] += amount
    if any(
        pattern_flow[pattern] > 2 * sizes[pattern] for pattern in pattern_flow
    ) or any(source_flow[name] > quotas[name] for name in source_flow):
        return (-1, 0)
    return pattern_flow.total(), -sum(
        compute_cost(pattern_flow[pattern], sizes[pattern]) for pattern in pattern_flow
    )


def make_overlapping_sources(spark, patterns):
    rows = [
        (doc_id, "|".join(sources), 5 + doc_id % 11)
        for doc_id, sources in zip(range(3000), cycle(patterns))
    ]
    return create_literal_df(
        spark, rows, "doc_id long, names string, size long"
    ), split("names", r"\|")


def test_redistributes_excess_until_no_target_exceeds_its_cap():
    caps = {"a": 10, "b": 40, "c": 1000, "d": 1000, None: 0}
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    assert compute_capped_targets(caps, weights, Fraction(100)) == {
        "a": 10,
        "b": 40,
        "c": 50,
        "d": 0,
        None: 0,
    }


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    patterns = rng.sample([("a",), ("c",), ("a", "b"), ("b", "c"), ("a", "c")], 3)
    sizes = {pattern: rng.randint(1, 3) for pattern in patterns}
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    arcs = [(pattern, source) for pattern in sizes for source in pattern]
    candidates = product(*(range(quotas[source] + 1) for _, source in arcs))
    flow = solve_min_cost_flow(sizes, quotas, 2)
    actual_score = score_allocation(
        {(pattern, source): flow[source][pattern] for pattern, source in arcs},
        sizes,
        quotas,
    )
    assert actual_score == max(
        score_allocation(dict(zip(arcs, amounts)), sizes, quotas)
        for amounts in candidates
    )


def test_assigns_shared_documents_to_source_without_exclusive_documents(spark):
    df, sources = make_overlapping_sources(
        spark, [["web"], ["web", "books"], ["books", "web", "web"]]
    )
    plan = plan_mix(
        df, sources, col("size"), {"web": 1, "books": 2}, volume=0.9, max_repeats=3
    )
    sampled_rows = collect_records(plan.draws(df, sources))
    sampled_sizes = Counter()
    for row in sampled_rows:
        sampled_sizes.update(
            {
                draw["source"]: draw["copies"] * row["document"]["size"]
                for draw in row["draws"]
            }
        )
        assert row["copies"] <= 1 and all(
            draw["source"] in row["document"]["names"] for draw in row["draws"]
        )
    assert all(
        abs(sampled_sizes[row["source"]] - row["target"]) <= 2 * 15
        for row in collect_records(plan.targets)
    )


def test_infeasible_overlapping_quotas_are_filled_up_to_max_repeats(spark):
    df, sources = make_overlapping_sources(spark, [["web", "books"]])
    plan = plan_mix(
        df, sources, col("size"), {"web": 1, "books": 1}, volume=3, max_repeats=2
    )
    assert {row.copies for row in plan.draws(df, sources).collect()} == {2}
    assert plan.targets.agg(expr("sum(routed) / max(source_size)")).first()[0] == 2


def test_mix_is_deterministic_per_seed_and_applied_without_shuffle(spark):
    df, sources = make_overlapping_sources(spark, [["web"]])

    def run_mix(input_df, seed):
        return plan_mix(
            input_df, sources, col("size"), {"web": 1}, 0.5, seed=seed
        ).mixed(df, sources)

    baseline_df = run_mix(df, 1)
    assert (
        to_sorted_tuples(baseline_df)
        == to_sorted_tuples(run_mix(df.repartition(7), 1))
        != to_sorted_tuples(run_mix(df, 2))
    )
    assert "hashpartitioning" not in get_physical_plan(baseline_df)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "a"),
        (3, "x y", None),
        (3, "x y", None),
        (None, "x", None),
    ]
    df = documents(spark, [*rows, (4, prose(1, 99_999), "é"), (5, "x y z", "Z")])
    plan = jobs.plan_default_mix(df)
    expected = [
        ("Z", 3, 6.0),
        ("a", 0, 0.0),
        ("é", 99_999, 1.5 * 100_007 - 16),
        (None, 5, 10.0),
    ]
    assert to_sorted_tuples(plan.targets.drop("routed")) == to_sorted_tuples(expected)
    mixed_df = plan.mixed(df, array("source"))
    assert mixed_df.columns == df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {
        3: 4,
        None: 2,
        4: 1,
        5: 2,
    }


def test_mix_is_empty_for_null_sources_or_empty_input(spark):
    df = documents(spark, [(1, "x")])
    null_sources = lit(None).cast("array<string>")
    assert plan_mix(df, null_sources, lit(3), {}).mixed(df, null_sources).isEmpty()
    assert (
        jobs.plan_default_mix(df.limit(0)).mixed(df.limit(0), array("source")).isEmpty()
    )


def test_rejects_too_many_source_combinations(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_PATTERNS", 1)
    with pytest.raises(ValueError, match="combinations of sources"):
        jobs.plan_default_mix(documents(spark, [(1, "x", "a"), (2, "x", "b")]))


def test_job_meets_every_target_to_within_half_a_document(spark, sample_dir):
    by_id = index_by_key(jobs.source_mix(spark, sample_dir), "doc_id")
    by_source = defaultdict(list)
    for document in read_sample_rows(sample_dir, "documents"):
        row = by_id[document["doc_id"]]
        assert row["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", document["text"]))
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        by_source[document["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    weights, capped_targets = dict(zip(sorted(sizes), cycle([5, 2, 1]))), {}
    for _ in sizes:
        rate = (1.5 * sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights[name] for name in sizes.keys() - capped_targets
        )
        capped_targets = {
            source: 2 * size
            for source, size in sizes.items()
            if rate * weights[source] > 2 * size
        }
    for source, rows in by_source.items():
        target = capped_targets.get(source, rate * weights[source])
        assert (rows[0]["source_size"], rows[0]["target"]) == (
            sizes[source],
            pytest.approx(target),
        )
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(row["size"] for row in rows) / 2 + 1
        )
