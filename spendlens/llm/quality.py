"""Quality classifier: an additive model over full-text statistics. Scores depend only on the text.

Null text is scored as an empty string. Duplicate rows get the same score, empty input gives an empty result, and
columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from spendlens.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from spendlens.llm.batches import split_batches, slice_texts
from spendlens.llm.frames import select_id_and_text, small_arrow_batches, text_or_empty
from spendlens.llm.text_features import FEATURES, extract_text_features

MAX_TRAINING_ROWS = 50_000
QUALITY_THRESHOLD = 0.3


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train on ``labels.quality`` (0 or 1 per ``doc_id``) using at most ``max_rows`` documents, sampled by id hash.

    Features are computed on the executors, and only one feature row per sampled id is collected to the driver. Labels
    that are null, have no id or match no document are dropped. If an id has several labels they are averaged, and if
    it has several texts the shortest is used. With no training data, every score is 0.5.
    """
    sampled_labels_df = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    training_df = (
        select_id_and_text(documents)
        .join(broadcast(sampled_labels_df), "doc_id")
        .mapInArrow(
            _build_training_examples,
            "doc_id long, label double, features array<double>",
        )
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
    )
    with small_arrow_batches(documents.sparkSession):
        examples = training_df.toArrow().sort_by("doc_id")
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(features, examples["label"].to_numpy(), boosting)


def quality_score(model: AdditiveModel, column: str = "text") -> Column:
    """Return the probability that the text in ``column`` is high quality."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for rows in slice_texts(texts):
            scores[rows] = model.probabilities(extract_text_features(texts[rows]))
        return pa.array(scores)

    return score(text_or_empty(column))


def score_documents(
    documents: DataFrame, model: AdditiveModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for each row, without a shuffle."""
    scored_df = documents.select("doc_id", quality_score(model).alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    documents: DataFrame, model: AdditiveModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep rows that score at least ``threshold``, preserving the input schema."""
    return documents.filter(quality_score(model) >= threshold)


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        yield batch.select(["doc_id", "label"]).append_column(
            "features", pa.array(list(extract_text_features(batch["text"])))
        )
