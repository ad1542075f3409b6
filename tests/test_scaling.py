"""Test that skew-resistant operators match their standard equivalents and distribute work across tasks."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    first,
    lead,
    lit,
    row_number,
    spark_partition_id,
)

from spendlens.operators.scaling import joins
from spendlens.operators.scaling.joins import (
    join_lookup,
    salted_join,
    with_group_totals,
)
from spendlens.operators.scaling.quantiles import (
    compute_exact_quantiles,
    compute_weighted_medians,
)
from spendlens.operators.scaling.ranking import with_ordinal, get_top_n_rows
from spendlens.operators.scaling.timelines import (
    First,
    Next,
    RunningSum,
    Timelines,
    Total,
)
from spendlens.session import create_literal_df
from tests.support import (
    assert_same_rows,
    index_by_key,
    make_timestamp,
    get_physical_plan,
    collect_records,
)

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@contextmanager
def configured(spark, settings: dict[str, str]) -> Iterator[None]:
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(1)
    keys = (
        ["hot"] * 1_000
        + ["burst"] * 500
        + ["warm"] * 60
        + [f"k{rng.randrange(600)}" for _ in range(2_000)]
    )
    rows = [
        (
            key,
            make_timestamp(0 if key == "burst" else rng.randrange(400) / 7),
            event_id,
            rng.randint(-5, 9),
        )
        for event_id, key in enumerate(keys)
    ]
    return create_literal_df(
        spark, rows, "key string, time timestamp_ntz, id bigint, amount bigint"
    )


@pytest.mark.parametrize("heavy_key_rows", [1, 50, 10**6])
def test_timeline_functions_match_native_windows_on_deduplicated_rows(
    spark, events, heavy_key_rows
):
    amount = col("amount")
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy("time", "id")
    amount_above_min = amount - col("least")
    duplicated_df = events.union(events.filter("amount > 3")).union(
        events.filter("amount > 7")
    )
    first_step = {
        "total": Total(amount),
        "least": Total(amount, F.min),
        "opening": First(amount),
        "so_far": RunningSum(amount),
        "following": Next(amount),
    }
    timelines = Timelines("key", "time", "id", heavy_key_rows)
    with configured(spark, NO_COALESCING):
        annotated_df = timelines.annotate(
            duplicated_df, first_step, {"excess": Total(amount_above_min)}
        )
    expected_df = events.withColumns(
        {
            "total": F.sum(amount).over(key_window),
            "least": F.min(amount).over(key_window),
            "opening": first(amount).over(ordered_window),
            "so_far": F.sum(amount).over(ordered_window),
            "following": lead(amount).over(ordered_window),
        }
    )
    assert_same_rows(
        annotated_df,
        expected_df.withColumn("excess", F.sum(amount_above_min).over(key_window)),
    )


class WindowSize(Total):
    """Count the rows in the current row's window partition."""

    def finish(self, carried, window):
        return self.over(window)


def test_hot_keys_are_split_into_small_window_partitions(events):
    sizes_df = Timelines("key", "time", "id", heavy_key_rows=50).annotate(
        events, {"size": WindowSize(lit(1))}
    )
    assert sizes_df.agg(F.max("size")).first()[0] <= 60


DISTRIBUTIONS = {
    "spread": lambda rng: rng.lognormal(size=6_000),
    "mostly one value": lambda rng: np.where(
        rng.random(6_000) < 0.6, 0.0, rng.normal(size=6_000)
    ),
    "two values": lambda rng: np.repeat([1.0, 2.0], 3_000),
    "nearly constant": lambda rng: 5 + rng.random(6_000) * 1e-12,
    "single": lambda rng: np.array([3.0]),
}


@pytest.mark.parametrize("max_gathered_values", [10**6, 1_000, 2])
def test_quantiles_are_exact_for_any_number_of_refinement_passes(
    spark, max_gathered_values
):
    probabilities = {
        "least": 0.0,
        "low": 0.025,
        "third": 0.33,
        "median": 0.5,
        "most": 1.0,
    }
    samples = {
        name: sampler(np.random.default_rng(3))
        for name, sampler in DISTRIBUTIONS.items()
    }
    rows = [
        (name, value)
        for name, values in samples.items()
        for value in [*values.tolist(), None]
    ]
    df = create_literal_df(spark, rows, "shape string, value double")
    actual = index_by_key(
        compute_exact_quantiles(
            df, "value", probabilities, ["shape"], max_gathered_values
        ),
        "shape",
    )
    for name, values in samples.items():
        expected = np.quantile(values, list(probabilities.values()))
        assert [actual[name][label] for label in probabilities] == pytest.approx(
            expected, rel=1e-12
        )


@pytest.mark.parametrize("max_gathered_values", [10**6, 1])
def test_weighted_medians_treat_weights_as_frequencies(spark, max_gathered_values):
    rng = np.random.default_rng(5)
    spread = rng.normal(size=200)
    tied = np.repeat([1.0, 4.0], 100)
    weights = np.tile(rng.integers(1, 40, 100), 2)
    rows = list(zip(spread.tolist(), tied.tolist(), weights.tolist(), strict=True))
    df = create_literal_df(spark, rows, "spread double, tied double, weight bigint")
    with configured(spark, NO_COALESCING):
        (medians,) = collect_records(
            compute_weighted_medians(
                df, ["spread", "tied"], "weight", max_gathered_values
            )
        )
    assert medians == pytest.approx(
        {"spread": np.median(np.repeat(spread, weights)), "tied": 2.5}
    )


def test_ordinals_are_consecutive_across_partitions(spark):
    df = spark.range(3_000).selectExpr(
        "string(id % 3) AS list", "string(xxhash64(id)) AS name"
    )
    with configured(spark, NO_COALESCING):
        actual_df = with_ordinal(df, within="list", order="name")
    expected_df = df.withColumn(
        "ordinal", row_number().over(Window.partitionBy("list").orderBy("name")) - 1
    )
    assert_same_rows(actual_df, expected_df)


def test_top_n_applies_partial_limit_before_shuffle(events):
    top_df = get_top_n_rows(
        events.repartition(4), 2, [desc("amount"), "id"], within=["key"]
    )
    assert [
        row["top_rank"]
        for row in collect_records(top_df.filter("key = 'hot' AND amount = 9"))
    ] == [1, 2]
    assert "Partial" in get_physical_plan(top_df)


def test_group_totals_use_skew_join_when_too_large_to_broadcast(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 10 < 8, -1, id) AS key", "xxhash64(id) AS load"
    )
    with configured(spark, settings):
        totals_df = with_group_totals(df, ["key"], size=count("*"))
        assert max(totals_df.toArrow()["size"].to_pylist()) == 48_000
    assert "skew=true" in get_physical_plan(totals_df)


@pytest.fixture
def always_salting(monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 7)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, always_salting, how):
    left_df = spark.range(300).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id % 50, 1)) AS key", "id"
    )
    right_df = spark.range(60).selectExpr("nullif(id % 40, 2) AS key", "id AS partner")
    actual_df = salted_join(left_df, right_df, "key", how)
    expected_df = left_df.join(right_df, "key", how)
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


@pytest.mark.parametrize(
    ("hot_key", "hot_rows", "partners_each"),
    [("0", 4_000, 1), ("-1", 4_000, 1), ("NULL", 4_000, 1), ("0", 50, 80)],
)
def test_salted_join_distributes_hot_key_across_partitions(
    spark, monkeypatch, hot_key, hot_rows, partners_each
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    left_df = spark.range(hot_rows).selectExpr(f"CAST({hot_key} AS LONG) AS key", "id")
    right_df = spark.range(2 * partners_each).selectExpr(
        "id % 2 AS key", "id AS partner"
    )
    with configured(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        partition_sizes = Counter(
            salted_join(left_df, right_df, "key", "left")
            .select(spark_partition_id())
            .collect()
        )
    assert partition_sizes.total() == 4_000 and max(partition_sizes.values()) < 1_600


def test_lookup_join_keeps_unmatched_rows(spark):
    df = create_literal_df(spark, [("a",), ("b",)], "key string")
    joined_df = join_lookup(
        df, create_literal_df(spark, [("a", 1)], "key string, value bigint"), ["key"]
    )
    assert_same_rows(joined_df, [{"key": "a", "value": 1}, {"key": "b", "value": None}])
