from __future__ import annotations

import pytest

from spendlens.llm import frames, sieve
from spendlens.llm.frames import anti_join
from spendlens.llm.sieve import BloomFilter
from spendlens.llm.simhash import drop_near_duplicates
from spendlens.llm.warc import read_archive, write_archive
from spendlens.session import create_literal_df
from tests.llm.corpus import (
    documents,
    prose,
    to_sorted_tuples,
    with_conflicting_columns,
)

JOIN_STRATEGIES = {
    "broadcast": [],
    "sieve": [(frames, "MAX_BROADCAST_ROWS", 0)],
    "crowded sieve": [(frames, "MAX_BROADCAST_ROWS", 0), (sieve, "_ADDRESS_BITS", 1)],
    "shuffle": [(frames, "MAX_BROADCAST_ROWS", 0), (frames, "SIEVE_CAPACITY", 0)],
}


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "_ADDRESS_BITS", 7)
    df = spark.range(20_480)
    hash_expr = "xxhash64(id)"
    full_filter = BloomFilter(df.filter("id % 10 = 0"), hash_expr)
    candidates_df = full_filter.possible(df, hash_expr)
    assert candidates_df.filter("id % 10 = 0").count() == 2_048
    assert candidates_df.filter("id % 10 > 0").count() < 18_432 / 5
    assert (
        candidates_df.count() + full_filter.ruled_out(df, hash_expr).count() == 20_480
    )


@pytest.mark.parametrize("route", JOIN_STRATEGIES)
def test_anti_join_removes_exactly_the_matching_rows_with_every_strategy(
    spark, monkeypatch, route
):
    for override in JOIN_STRATEGIES[route]:
        monkeypatch.setattr(*override)
    rows = [
        (key, text) for key in [None, *range(200)] for text in ("a", "a", "b", None)
    ]
    excluded_rows = [
        (None, "b"),
        (7, None),
        (2**40, "a"),
        *((key, "a") for key in range(0, 200, 4)),
    ]
    df = with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id int, text string")
    )
    df = df.selectExpr("*", "1 AS kept", "2 AS unwanted", "3 AS sieve")
    result_df = anti_join(
        df, create_literal_df(spark, excluded_rows, "doc_id long, text string")
    )
    assert result_df.dtypes == df.dtypes
    assert to_sorted_tuples(result_df.select("doc_id", "text")) == to_sorted_tuples(
        row for row in rows if row not in excluded_rows
    )


def test_drops_near_duplicates_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    rows = [(key, prose(key % 10, 40)) for key in range(30)]
    deduplicated_df = drop_near_duplicates(documents(spark, [*rows, rows[3]]))
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text")
    ) == to_sorted_tuples(rows[:10])


def test_archives_each_revisit_once_above_broadcast_threshold(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    pages = [(key, None, prose(key % 10, 40)) for key in range(30)]
    write_archive(
        create_literal_df(spark, pages, "page_id long, url string, html string"),
        str(tmp_path),
    )
    result_df = read_archive(spark, str(tmp_path)).select("page_id", "refers_to")
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (key, 20 + key % 10 if key < 20 else None) for key in range(30)
    )
