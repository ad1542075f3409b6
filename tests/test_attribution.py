"""Test Markov and Shapley attribution against brute-force references, and approximations against exact values."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise, permutations

import numpy as np
import pytest

from spendlens.operators.attribution import absorption
from spendlens.operators.attribution.absorption import compute_absorption_probabilities
from spendlens.plans import attribution
from spendlens.session import create_literal_df
from tests.support import (
    frame,
    index_by_key,
    run_query_with_shared_ctes,
    collect_records,
    make_touchpoint,
    write_tables,
)

# Integer sentinels, so they cannot collide with campaign names.
START, CONVERTED, LOST = 0, 1, 2


def get_reference_paths(data_dir, state_column):
    """Return the ordered states and conversion value of each path."""
    sql = f"""
        SELECT list({state_column} ORDER BY touchpoint_position) AS states, greatest(max(own_value), 0) AS worth
        FROM journey_touches GROUP BY customer_id, path_number"""
    return [
        (row["states"], row["worth"])
        for row in run_query_with_shared_ctes(data_dir, sql)
    ]


def compute_reference_conversion_probabilities(paths, removed_state=None):
    """Compute each state's conversion probability by raising the transition matrix to a large power."""
    states = list(
        {START, CONVERTED, LOST, *(state for steps, _ in paths for state in steps)}
    )
    transition_counts = np.diag([float(state in (CONVERTED, LOST)) for state in states])
    for steps, conversion_value in paths:
        for source, target in pairwise(
            [START, *steps, CONVERTED if conversion_value else LOST]
        ):
            transition_counts[
                states.index(source),
                states.index(LOST if target == removed_state else target),
            ] += 1
    limiting_matrix = np.linalg.matrix_power(
        transition_counts / transition_counts.sum(axis=1, keepdims=True), 2**24
    )
    return dict(zip(states, limiting_matrix[:, states.index(CONVERTED)], strict=True))


@pytest.mark.parametrize("data", ["awkward_dir", "lopsided_dir"])
def test_removal_effects_match_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    paths = get_reference_paths(data_dir, "channel")
    actual = index_by_key(attribution.markov_removal_effect(spark, data_dir), "channel")
    baseline = compute_reference_conversion_probabilities(paths)[START]
    effects = {
        channel: 1
        - compute_reference_conversion_probabilities(paths, channel)[START] / baseline
        for channel in actual
    }
    assert set(actual) == {state for steps, _ in paths for state in steps}
    for channel, row in actual.items():
        attributed_value = (
            sum(conversion_value for _, conversion_value in paths)
            * effects[channel]
            / sum(effects.values())
        )
        expected = (
            baseline,
            baseline * (1 - effects[channel]),
            effects[channel],
            attributed_value,
        )
        assert tuple(row.values())[1:] == pytest.approx(expected)


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_campaign_conversion_probabilities_converge_without_direct_solver(
    spark, request, monkeypatch, data
):
    monkeypatch.delattr(absorption, "_solve_directly")
    data_dir = request.getfixturevalue(data)
    paths = get_reference_paths(data_dir, "campaign")
    probabilities = compute_reference_conversion_probabilities(paths)
    visits = Counter(state for steps, _ in paths for state in steps)
    last_touch_conversions = Counter(
        steps[-1] for steps, conversion_value in paths if conversion_value
    )
    actual = index_by_key(
        attribution.markov_campaign_conversion(spark, data_dir), "campaign_id"
    )
    assert set(actual) == set(visits)
    for campaign_id, row in actual.items():
        assert tuple(row.values())[1:3] == pytest.approx(
            (
                visits[campaign_id],
                last_touch_conversions[campaign_id] / visits[campaign_id],
            )
        )
        assert row["conversion_probability"] == pytest.approx(
            probabilities[campaign_id], rel=2e-4
        )


def test_iteration_resolves_dead_ends_and_falls_back_to_direct_solver_for_slow_cycles(
    spark,
):
    rng = random.Random(2)
    paths = [
        (
            [f"s{rng.randrange(40)}" for _ in range(rng.randint(1, 3))],
            rng.random() < 0.3,
        )
        for _ in range(500)
    ]
    paths += [
        (["ping", "pong"] * 2_000, True),
        (["dead", "end"] * 2_000, False),
        (["s1", *["loop"] * 900], True),
    ]
    transitions, conversions = Counter(), Counter()
    for steps, converted in paths:
        transitions.update(pairwise([*steps, None]))
        conversions[steps[-1], None] += converted
    transitions_df = create_literal_df(
        spark,
        [
            (*transition, count, conversions[transition])
            for transition, count in transitions.items()
        ],
        "state string, next_state string, moves bigint, conversions bigint",
    )
    actual = {
        row["state"]: row["probability"]
        for row in collect_records(
            compute_absorption_probabilities(transitions_df, max_direct_states=3)
        )
    }
    expected = {
        state: probability
        for state, probability in compute_reference_conversion_probabilities(
            paths
        ).items()
        if isinstance(state, str)
    }
    assert actual == pytest.approx(expected, rel=2e-4)


def test_channel_attribution_is_zero_without_conversions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        touchpoints=[
            make_touchpoint("a", "u", 0),
            make_touchpoint("b", "u", 1, -5, platform=None),
        ],
    )
    assert [
        tuple(row.values())[1:]
        for row in collect_records(attribution.markov_removal_effect(spark, data_dir))
    ] == [(0, 0, 0, 0)] * 2
    shapley = index_by_key(
        attribution.shapley_channel_values(spark, data_dir), "channel"
    )
    assert {channel: tuple(row.values())[1:] for channel, row in shapley.items()} == {
        "amazon:click": (1, 0, 0),
        "other": (1, 0, 0),
    }


def assert_shapley_values(spark, data_dir):
    paths = [
        (frozenset(steps), conversion_value)
        for steps, conversion_value in get_reference_paths(data_dir, "channel")
    ]
    players = frozenset().union(*(channels for channels, _ in paths))

    @cache
    def conversion_rate(coalition):
        outcomes = [
            conversion_value > 0
            for channels, conversion_value in paths
            if channels <= coalition
        ]
        return sum(outcomes) / len(outcomes) if outcomes else 0

    shapley_values = defaultdict(float)
    for permutation in permutations(players):
        for position, player in enumerate(permutation):
            marginal_contribution = conversion_rate(
                frozenset(permutation[: position + 1])
            ) - conversion_rate(frozenset(permutation[:position]))
            shapley_values[player] += marginal_contribution / math.factorial(
                len(players)
            )

    actual = index_by_key(
        attribution.shapley_channel_values(spark, data_dir), "channel"
    )
    assert set(actual) == players
    for channel, row in actual.items():
        attributed_value = (
            sum(conversion_value for _, conversion_value in paths)
            * shapley_values[channel]
            / conversion_rate(players)
        )
        expected = (
            sum(channel in channels for channels, _ in paths),
            shapley_values[channel],
            attributed_value,
        )
        assert tuple(row.values())[1:] == pytest.approx(expected)


def test_shapley_values_of_all_channels(spark, awkward_dir):
    assert_shapley_values(spark, awkward_dir)


def test_shapley_values_when_most_channels_are_unused(spark, tmp_path):
    journeys = {
        "a": ["click"],
        "b": ["view", "click"],
        "c": ["view"],
        "d": ["swipe", "view"],
        "e": ["click"],
    }
    purchases = {("a", 0): 10, ("b", 1): 10, ("d", 1): 10}
    touches = [
        make_touchpoint(
            f"{customer}{step}",
            customer,
            step,
            purchases.get((customer, step), 0),
            touchpoint_type=touch_type,
        )
        for customer, touch_types in journeys.items()
        for step, touch_type in enumerate(touch_types)
    ]
    assert_shapley_values(spark, write_tables(tmp_path, touchpoints=touches))


def make_journeys_df(spark, types_by_customer):
    steps = [
        (customer, step, touch_type)
        for customer, touch_types in types_by_customer.items()
        for step, touch_type in enumerate(touch_types)
    ]
    touches = [
        make_touchpoint(f"{customer}{step}", customer, step, touchpoint_type=touch_type)
        for customer, step, touch_type in steps
    ]
    return frame(spark, "touchpoints", touches)


def assert_within_rank_error(estimate, values, probability):
    sorted_values, count = sorted(values), len(values)
    lower_bound = sorted_values[
        max(math.floor((probability - 0.001) * count - 1), 1) - 1
    ]
    upper_bound = sorted_values[
        min(math.ceil((probability + 0.001) * count + 1), count) - 1
    ]
    assert lower_bound - 1e-9 <= estimate <= upper_bound + 1e-9


def test_approx_revenue_band_matches_exact_statistics(spark, sample_dir):
    credits = [
        row["journey_credit"]
        for row in run_query_with_shared_ctes(
            sample_dir, "SELECT journey_credit FROM credited_touches"
        )
    ]
    (band,) = collect_records(
        attribution.approx_attributed_revenue_band(spark, sample_dir)
    )
    assert tuple(band.values())[:3] == pytest.approx(
        (len(credits), np.mean(credits), np.std(credits, ddof=1))
    )
    for name, probability in {
        "lower_credit": 0.025,
        "median_credit": 0.5,
        "upper_credit": 0.975,
    }.items():
        assert_within_rank_error(band[name], credits, probability)


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_approx_reach_is_close_to_exact_distinct_count(spark, request, data):
    sql = """
        SELECT campaign_id, coalesce(month, 'all') AS period, min(dated) AS first, max(dated) AS last,
            count(DISTINCT customer_id) AS customers
        FROM (SELECT *, touch_timestamp::DATE AS dated, strftime(dated, '%Y-%m') AS month FROM journey_touches)
        WHERE campaign_id IS NOT NULL GROUP BY campaign_id, ROLLUP (month)"""
    data_dir = request.getfixturevalue(data)
    expected = index_by_key(
        run_query_with_shared_ctes(data_dir, sql), "campaign_id", "period"
    )
    actual = index_by_key(
        attribution.approx_campaign_reach(spark, data_dir),
        "campaign_id",
        "reach_period",
    )
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        assert (row["first_date"], row["last_date"]) == (
            expected[key]["first"],
            expected[key]["last"],
        )
        assert row["customers"] == pytest.approx(expected[key]["customers"], rel=0.03)


def test_adaptive_weights_favor_best_fitting_model(spark, tmp_path):
    rng, touches = random.Random(6), []
    for customer in range(1_500):
        # The conversion value depends only on the first and last touch.
        platforms = rng.choices(["amazon", "walmart"], k=6)
        conversion_value = 1 + 50 * [platforms[0], platforms[-1]].count("amazon")
        touches += [
            make_touchpoint(
                f"{customer}-{step}",
                str(customer),
                step,
                conversion_value * (step == 5),
                platform=platform,
            )
            for step, platform in enumerate(platforms)
        ]
    credits = collect_records(
        attribution.adaptive_ensemble_attribution(
            spark, write_tables(tmp_path, touchpoints=touches)
        )
    )
    weights = {
        model: credits[0][f"{model}_model_weight"]
        for model in ("decay", "position", "equal", "type")
    }
    assert sum(weights.values()) == pytest.approx(1)
    assert weights["position"] > 2 * weights["equal"]
    assert len(credits) == len(touches)
    total_value = sum(row["conversion_value"] for row in touches)
    assert sum(row["adaptive_credit"] for row in credits) == pytest.approx(total_value)


def test_adaptive_weights_fall_back_to_fixed_weights_with_insufficient_data(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        touchpoints=[
            make_touchpoint("a", "u", 0),
            make_touchpoint("b", "u", 1, 9, touchpoint_type="view"),
        ],
    )
    for row in collect_records(
        attribution.adaptive_ensemble_attribution(spark, data_dir)
    ):
        assert row["adaptive_credit"] == pytest.approx(row["journey_credit"])
