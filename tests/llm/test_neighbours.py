from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import pytest

from spendlens.llm import jobs, neighbours
from spendlens.llm.neighbour_tiles import TileSearch, inner_product_bounds, quantise
from spendlens.llm.neighbours import find_nearest_neighbours
from tests.llm.corpus import (
    read_sample_rows,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


def make_embeddings_df(spark, rows):
    columns = {
        "vec_id": [vec_id for vec_id, _ in rows],
        "embedding": [vector for _, vector in rows],
    }
    table = pa.table(
        columns, pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def brute_force_knn(queries, rows, k):
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows], np.float64)
    for query_id, query in queries:
        scores = np.cumsum(vectors * np.array(query, np.float64), axis=1)[:, -1]
        top_k = [
            index for index in np.lexsort([ids, -scores]) if ids[index] != query_id
        ][:k]
        yield from (
            (query_id, rank, int(ids[index]), float(scores[index]))
            for rank, index in enumerate(top_k, 1)
        )


@pytest.mark.parametrize("dimensions", [1, 64, 1500])
def test_bounds_hold_for_vectors_of_any_scale(dimensions):
    rng = np.random.default_rng(0)
    vectors = rng.standard_cauchy((300, dimensions)) * 10.0 ** rng.integers(
        -20, 20, (300, 1)
    )
    lower, upper = inner_product_bounds(quantise(vectors[:40]), quantise(vectors))
    exact = vectors[:40] @ vectors.T
    assert quantise(vectors).codes.dtype == np.int8
    assert (lower <= exact).all() and (exact <= upper).all()


def test_bounds_prune_nearly_all_pairs():
    vectors = np.random.default_rng(0).normal(size=(5000, 64))
    lower, upper = inner_product_bounds(quantise(vectors[:20]), quantise(vectors))
    assert np.mean(upper >= np.sort(lower, axis=1)[:, [-21]]) < 0.02


def test_later_tiles_compute_fewer_exact_inner_products():
    ids = np.arange(20_000)
    vectors = np.random.default_rng(0).normal(size=(20_000, 32))
    search = TileSearch(ids[:10], vectors[:10], 20, exclude_self=True)
    rescored_counts = [
        search.meet(ids[block::20], vectors[block::20]) for block in range(20)
    ]
    assert rescored_counts[0] >= 10 * 20 > 4 * rescored_counts[-1]
    rows = list(enumerate(vectors))
    actual = [
        pair for top_k in search.nearest for pair in zip(*top_k.in_order(), strict=True)
    ]
    assert actual == [
        (vec_id, score) for _, _, vec_id, score in brute_force_knn(rows[:10], rows, 20)
    ]


@pytest.mark.parametrize(
    ("block_values", "tiles_per_strip"), [(200, 256), (200, 5), (1 << 22, 256)]
)
def test_matches_brute_force_when_a_third_of_the_vectors_are_equal(
    spark, monkeypatch, block_values, tiles_per_strip
):
    monkeypatch.setattr(neighbours, "TILES_PER_STRIP", tiles_per_strip)
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(600, 8)) * rng.uniform(0.5, 2, (600, 1))).astype(
        np.float32
    )
    vectors[::3] = 3 * vectors[0]
    vectors[1::30] = vectors[0] + rng.normal(size=(20, 8)).astype(np.float32) / 10_000
    rows = list(enumerate(vectors.tolist(), -100))
    df = make_embeddings_df(spark, rows)
    result_df = find_nearest_neighbours(
        df.filter("vec_id % 10 = 0"), df, 15, block_values=block_values
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        brute_force_knn(rows[::10], rows, 15)
    )


def test_skips_invalid_rows_and_deduplicates_ids(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [2.0, 1.0]), (3, [-1.0, 5.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    df = make_embeddings_df(
        spark,
        [
            *valid_rows,
            *valid_rows,
            (2, [9.0, 9.0]),
            (None, [1.0, 1.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    assert to_sorted_tuples(find_nearest_neighbours(df, df, 20)) == to_sorted_tuples(
        brute_force_knn(valid_rows, valid_rows, 20)
    )
    assert to_sorted_tuples(
        find_nearest_neighbours(df.filter("vec_id = 3"), df, 1, exclude_self=False)
    ) == [(3, 1, 3, 26.0)]


def test_handles_empty_input(spark):
    df = make_embeddings_df(spark, [(1, [1.0])])
    assert find_nearest_neighbours(df.limit(0), df, 3).isEmpty()
    assert find_nearest_neighbours(df, df.limit(0), 3).isEmpty()


def test_job_has_full_recall_without_a_cross_join(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_sample_rows(sample_dir, "embeddings")
    ]
    result_df = jobs.embedding_neighbours(spark, sample_dir)
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        brute_force_knn([row for row in rows if row[0] % 20 == 0], rows, 20)
    )
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


def test_search_partitions_are_not_coalesced(spark):
    df = make_embeddings_df(spark, [(vec_id, [1.0, vec_id]) for vec_id in range(50)])
    plan = get_physical_plan(find_nearest_neighbours(df, df, 3))
    assert (
        re.findall(r"Exchange .*task#.*\), (\w+),", plan) == ["REPARTITION_BY_NUM"] * 2
    )
