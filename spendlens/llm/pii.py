"""PII detection using weak supervision.

A single pass over the texts extracts base and candidate spans and collects votes from regex, gazetteer and context
labelers. Spark counts each combination of votes and features across the corpus. Both have low cardinality, so the
aggregate is bounded in size. Expectation-maximisation estimates each labeler's reliability from these counts, and the
resulting soft labels train a logistic span classifier. Candidates are reported only if the classifier accepts them;
base spans are always reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, exp, inline, lit, struct, transform
from pyspark.sql.pandas.types import from_arrow_schema

from spendlens.llm.batches import split_batches
from spendlens.llm.frames import select_id_and_text
from spendlens.llm.label_model import (
    estimate_reliabilities,
    fit_logistic,
    compute_soft_labels,
)
from spendlens.llm.pii_labelers import FEATURE_COUNT, LABELERS, featurise_span
from spendlens.llm.pii_spans import BASE_KINDS, find_spans
from spendlens.session import checkpoint_df

CONFIDENCE_THRESHOLD = 0.7

_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
_CANDIDATE_TYPE = pa.struct(
    _SPAN_FIELDS | {"votes": pa.list_(pa.int8()), "features": pa.list_(pa.int16())}
)
_VOTES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "candidates": pa.list_(_CANDIDATE_TYPE)}
)


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler reliabilities, keyed by name, and the span classifier's weights."""

    reliabilities: dict[str, float]
    weights: list[float]

    def confidence(self, features: Column) -> Column:
        """Return the probability that a span with these features is PII."""
        weights = lit(self.weights)
        log_odds = aggregate(
            features, lit(0.0), lambda acc, feature: acc + weights[feature.cast("int")]
        )
        return 1 / (1 + exp(-log_odds))


def detect_pii(
    documents: DataFrame,
    model: SpanModel | None = None,
    threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` (kind, start, end, base, confidence) of each row, sorted by start.

    Offsets are in code points, end exclusive. If no ``model`` is given, one is trained on ``documents``. Each text is
    read once, in full, and never shuffled. Null or empty texts have no spans, null and duplicate ids pass through,
    empty input gives an empty result, and other columns are ignored.
    """
    votes_df = vote_on_spans(documents)
    if model is None:
        votes_df = checkpoint_df(votes_df)
        model = train_span_model(votes_df)

    def score_span(candidate: Column) -> Column:
        span_fields = (candidate[name].alias(name) for name in _SPAN_FIELDS)
        confidence = model.confidence(candidate["features"]).alias("confidence")
        return struct(
            *span_fields, candidate["kind"].isin(*BASE_KINDS).alias("base"), confidence
        )

    spans = F.filter(
        transform("candidates", score_span),
        lambda span: span["base"] | (span["confidence"] >= threshold),
    )
    return votes_df.select("doc_id", spans.alias("spans"))


def vote_on_spans(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``candidates``: all of its spans, with labeler votes and features."""
    return select_id_and_text(documents).mapInArrow(
        _vote, from_arrow_schema(_VOTES_SCHEMA)
    )


def train_span_model(votes_df: DataFrame) -> SpanModel:
    """Train a model on the output of ``vote_on_spans``, excluding spans on which every labeler abstains."""
    spans_df = votes_df.select(inline("candidates")).where(
        "exists(votes, vote -> vote != 0)"
    )
    count_rows = sorted(spans_df.groupBy("votes", "features").count().collect())
    if not count_rows:
        reliabilities = estimate_reliabilities(
            np.zeros((0, len(LABELERS))), np.zeros(0)
        )
        return _build_span_model(reliabilities, np.zeros(FEATURE_COUNT))
    votes, features, counts = map(np.array, zip(*count_rows, strict=True))
    reliabilities = estimate_reliabilities(votes, counts)
    # The leading features encode the votes. Initialise them from labeler log-odds to give rare span kinds a prior.
    initial_weights = np.zeros(FEATURE_COUNT)
    initial_weights[: 3 * len(LABELERS)] = np.outer(
        np.log(reliabilities / (1 - reliabilities)), [-1, 0, 1]
    ).ravel()
    return _build_span_model(
        reliabilities,
        fit_logistic(
            features, compute_soft_labels(votes, reliabilities), counts, initial_weights
        ),
    )


def _build_span_model(reliabilities: np.ndarray, weights: np.ndarray) -> SpanModel:
    names = [labeler.__name__ for labeler in LABELERS]
    return SpanModel(
        dict(zip(names, reliabilities.tolist(), strict=True)), weights.tolist()
    )


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        candidates = [
            [(*span, *featurise_span(text, span)) for span in find_spans(text)]
            for text in batch["text"].to_pylist()
        ]
        yield pa.record_batch(
            [batch["doc_id"], pa.array(candidates, pa.list_(_CANDIDATE_TYPE))],
            schema=_VOTES_SCHEMA,
        )
