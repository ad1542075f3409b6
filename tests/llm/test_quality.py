from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from spendlens.llm import jobs
from spendlens.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from spendlens.llm.quality import (
    filter_by_quality,
    score_documents,
    train_quality_model,
)
from spendlens.llm.text_features import FEATURES, extract_text_features
from spendlens.session import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    read_sample_rows,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import index_by_key, get_physical_plan

LABELLED_DOCS = [
    (doc_id, (junk if doc_id % 5 == 0 else prose)(doc_id, 40 + doc_id % 90))
    for doc_id in range(300)
]


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, quality int")
    )


@pytest.fixture(scope="module")
def model(spark):
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 5 != 0)) for doc_id, _ in LABELLED_DOCS]
    )
    return train_quality_model(documents(spark, LABELLED_DOCS), labels_df)


def test_features_match_hand_computed_values():
    features = dict(
        zip(
            FEATURES,
            extract_text_features(pa.array(["a b C!\na b C!\n1234 #"]))[0],
            strict=True,
        )
    )
    assert features["upper_share"] == features["exclamation_share"] == 2 / 20
    assert (
        features["digit_share"],
        features["symbol_share"],
        features["space_share"],
    ) == (4 / 20, 1 / 20, 7 / 20)
    assert (
        features["mean_word_length"],
        features["short_word_share"],
        features["plain_word_share"],
    ) == (13 / 8, 7 / 8, 6 / 8)
    assert (features["distinct_word_share"], features["top_word_share"]) == (
        5 / 8,
        2 / 8,
    )
    assert (features["repeated_trigram_share"], features["repeated_line_share"]) == (
        1 / 8,
        1 / 3,
    )


def test_features_do_not_depend_on_the_batch():
    texts = pa.array(
        [text or "" for text in EDGE_CASE_TEXTS] + [prose(1, 200), junk(3, 50)]
    )
    unbatched_features = np.vstack(
        [extract_text_features(texts[index : index + 1]) for index in range(len(texts))]
    )
    assert np.array_equal(extract_text_features(texts), unbatched_features)
    assert not unbatched_features[0].any()


def test_pairwise_interactions_learn_xor_but_main_effects_cannot():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    xor_labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(float)

    def fit_and_evaluate(config):
        fitted_model = fit_additive_model(features[:3000], xor_labels[:3000], config)
        return fitted_model, np.mean(
            (fitted_model.probabilities(features[3000:]) > 0.5) == xor_labels[3000:]
        )

    fitted_model, pairwise_accuracy = fit_and_evaluate(BoostingConfig(pairs=1))
    assert fit_and_evaluate(BoostingConfig(pairs=0))[1] < 0.6 < 0.95 < pairwise_accuracy
    assert fitted_model.terms[-1].features == (1, 3)
    assert np.array_equal(
        AdditiveModel.from_json(fitted_model.to_json()).probabilities(features),
        fitted_model.probabilities(features),
    )


def test_filter_drops_only_low_quality_unseen_documents(spark, model):
    unseen_df = documents(
        spark,
        [
            (doc_id, (junk if doc_id < 1020 else prose)(doc_id, 80))
            for doc_id in range(1000, 1060)
        ],
    )
    filtered_df = filter_by_quality(unseen_df, model)
    assert filtered_df.columns == unseen_df.columns
    assert sorted(index_by_key(filtered_df, "doc_id")) == list(range(1020, 1060))


def test_end_of_long_text_affects_score(spark, model):
    scores = index_by_key(
        score_documents(
            documents(spark, [(1, f"{prose(1, 500)} {junk(0, 600_000)}")]), model
        ),
        "doc_id",
    )
    assert scores[1]["predicted"] == 0


def test_scores_all_edge_case_and_duplicate_rows(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, EDGE_CASE_TEXTS[3]),
        (None, EDGE_CASE_TEXTS[3]),
    ]
    scored_rows = to_sorted_tuples(score_documents(documents(spark, rows), model))
    by_id = {doc_id: score for doc_id, score, _ in scored_rows}
    assert len(scored_rows) == len(rows) == len(set(scored_rows)) + 1
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, score, predicted in scored_rows
    )
    assert by_id[0] == by_id[1] and by_id[None] == by_id[3]


def test_scores_default_to_one_half_without_valid_labels(spark):
    df = documents(spark, LABELLED_DOCS[:3])
    untrained_model = train_quality_model(
        df, make_labels_df(spark, [(0, None), (None, 1), (99, 0)])
    )
    assert {row.score for row in score_documents(df, untrained_model).collect()} == {
        0.5
    }
    assert score_documents(
        df.limit(0), train_quality_model(df.limit(0), make_labels_df(spark, []))
    ).isEmpty()


def test_capped_training_sample_is_independent_of_partitioning_and_duplicates(spark):
    labels = [(doc_id, int(doc_id % 5 != 0)) for doc_id, _ in LABELLED_DOCS]
    baseline_model = train_quality_model(
        documents(spark, LABELLED_DOCS, 1), make_labels_df(spark, labels), max_rows=100
    )
    model_with_duplicates = train_quality_model(
        documents(spark, LABELLED_DOCS * 2, 5),
        make_labels_df(spark, labels * 2),
        max_rows=100,
    )
    assert baseline_model.to_json() == model_with_duplicates.to_json()


def test_job_is_accurate_on_holdout_labels(spark, sample_dir):
    result_df = jobs.quality_scores(spark, sample_dir)
    scores = index_by_key(result_df, "doc_id")
    assert len(scores) == len(read_sample_rows(sample_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    holdout_labels = [
        row
        for row in read_sample_rows(sample_dir, "labels")
        if scores[row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [
                scores[row["doc_id"]]["predicted"] == row["quality"]
                for row in holdout_labels
            ]
        )
        >= 0.95
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_holdout_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    labels_df, documents_df = (
        jobs.read_corpus_table(spark, small_dir, name)
        for name in ("labels", "documents")
    )
    flipped_df = labels_df.withColumn(
        "quality", labels_df.quality.bitwiseXOR(jobs.is_held_out().cast("int"))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    models = [
        jobs.train_default_quality_model(documents_df, folder).to_json()
        for folder in (small_dir, str(tmp_path))
    ]
    assert models[0] == models[1]
