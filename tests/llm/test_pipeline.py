from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from spendlens.session import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, junk, prose, replace_words_at

BENCHMARK_ITEM = prose(900, 30)
CLEAN_DOCS = [
    (doc_id, prose(doc_id, 60 + 7 * doc_id), "abc"[doc_id % 3]) for doc_id in range(120)
]
LOW_QUALITY_DOCS = [
    (doc_id, junk(doc_id, 60 + 20 * (doc_id - 200)), "a") for doc_id in range(200, 240)
]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[5][1], "b"),
    (301, replace_words_at(CLEAN_DOCS[119][1], [0]), "c"),
]
CONTAMINATED_DOCS = [
    (
        400,
        f"{prose(400, 150)} {replace_words_at(BENCHMARK_ITEM, [7, 15, 23])} {prose(401, 20)}",
        "a",
    )
]
ROWS = CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    labels = [(row[0], 1) for row in CLEAN_DOCS] + [
        (row[0], 0) for row in LOW_QUALITY_DOCS
    ]
    documents(spark, ROWS).write.parquet(f"{folder}/documents.parquet")
    create_literal_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    create_literal_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def collect_ids_by_stage(spark, df, corpus_dir, folder):
    columns = df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert df.columns == columns
        stage(spark, df, corpus_dir).write.parquet(f"{folder}/{name}")
        df = spark.read.parquet(f"{folder}/{name}")
        yield Counter(row.doc_id for row in df.select("doc_id").collect())


def test_each_stage_takes_effect_and_retains_clean_documents(
    spark, corpus_dir, tmp_path
):
    filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids, written_ids = (
        collect_ids_by_stage(spark, documents(spark, ROWS), corpus_dir, tmp_path)
    )
    assert filtered_ids == Counter(
        row[0] for row in CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    assert deduplicated_ids == Counter(row[0] for row in CLEAN_DOCS + CONTAMINATED_DOCS)
    assert decontaminated_ids == Counter(row[0] for row in CLEAN_DOCS)
    copies_by_source = {
        source: {
            mixed_ids[doc_id]
            for doc_id, _, doc_source in CLEAN_DOCS
            if doc_source == source
        }
        for source in "abc"
    }
    assert copies_by_source == {"a": {2}, "b": {1, 2}, "c": {0, 1}}
    assert written_ids == mixed_ids

    output_rows = corpus_pipeline.run(spark, corpus_dir).orderBy("start").collect()
    assert [row.doc_id for row in output_rows] == sorted(mixed_ids.elements())
    assert [row.start for row in output_rows] == [
        0,
        *(row.start + row.n_tokens for row in output_rows[:-1]),
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus_dir, name, stage
):
    edge_case_rows = [
        (doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS, 500)
    ]
    df = documents(
        spark,
        [
            *edge_case_rows,
            *edge_case_rows,
            *CLEAN_DOCS[:9],
            CLEAN_DOCS[0],
            (None, None, None),
            (600, prose(600, 100_000), "d"),
        ],
    )
    output_ids = {
        row.doc_id for row in stage(spark, df, corpus_dir).select("doc_id").collect()
    }
    assert {row[0] for row in CLEAN_DOCS[:9]} <= output_ids
    assert stage(spark, df.limit(0), corpus_dir).isEmpty()
