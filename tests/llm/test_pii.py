"""All names, addresses, numbers and credentials in this module are synthetic test data."""

from __future__ import annotations

import hashlib
import re
import time

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from spendlens.llm import jobs
from spendlens.llm.label_model import estimate_reliabilities, compute_soft_labels
from spendlens.llm.pii import detect_pii, train_span_model, vote_on_spans
from spendlens.llm.pii_spans import BASE_KINDS, find_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_rows,
    to_sorted_tuples,
)
from tests.support import index_by_key

PII_EXAMPLES = [
    ("write to ", "jo.9@mail.example.com", "email"),
    ("login from ", "203.0.113.7", "ip"),
    ("card ", "4111 1111 1111 1111", "card"),
    ("call ", "+1 (202) 555-0143", "phone"),
    ("phone ", "(202) 555-0143", "tel"),
    ("ssn ", "219-09-9999", "ssn"),
    ("iban ", "DE89 3704 0044 0532 0130 00", "iban"),
    ("token: ", "0a1b2c3d4e5f60718293a4b5c6d7e8f9", "secret"),
    ("Dear ", "Jane Doe", "name"),
    ("mail ", "jo [at] example [dot] org", "mailbox"),
]
NON_PII_EXAMPLES = [
    "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9",
    "order 1234567890123456",
    "the General Public License",
    "in Lower Saxony",
    "invoice 000-12-3456",
    "on 2024-11-05 at 10.30 for 1,250.75",
    "a_rather_long_identifier_v2",
]


def is_luhn_valid(digits):
    return (
        sum(
            sum(map(int, str(int(digit) << position % 2)))
            for position, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def compute_reference_base_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    *"a@._-+ ()1é😀٣\n",
    "0",
    "255",
    "256",
    "007.",
    "1.2.",
    "b.c",
    "x@y.z",
    "0" * 7,
]
TEXT_FRAGMENTS += ["4111 1111 ", "1111 1111", "+49 30 "]


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert [
        span for span in find_spans(text) if span.kind in BASE_KINDS
    ] == compute_reference_base_spans(text)


def test_find_spans_takes_linear_time_on_repetitive_text():
    start_time = time.process_time()
    for fragment in (
        "a",
        "7",
        "1.",
        "a@",
        "A",
        "+1 ",
        "a-",
        "Aa ",
        "a1",
        "a(at)",
        "a.",
    ):
        find_spans(fragment * 100_000 + " 1 [at]")
    assert time.process_time() - start_time < 20


def test_reliabilities_are_recovered_from_votes_alone():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.8, 0.6, 0.6, 0.6])
    true_labels = rng.choice([-1, 1], 20_000)
    is_correct = rng.random((20_000, 5)) < true_reliabilities
    has_voted = rng.random((20_000, 5)) < 0.8
    votes = np.where(is_correct, 1, -1) * true_labels[:, None] * has_voted
    estimated = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert np.abs(estimated - true_reliabilities).max() < 0.03
    majority_vote_accuracy = np.mean((votes.sum(axis=1) > 0) == (true_labels > 0))
    assert (
        np.mean((compute_soft_labels(votes, estimated) > 0.5) == (true_labels > 0))
        > majority_vote_accuracy + 0.05
    )


def test_classifier_detects_pii_and_ignores_non_pii(spark):
    texts = (
        [f"😀 {prefix}{value} {prose(1, 9)}" for prefix, value, _ in PII_EXAMPLES]
        + NON_PII_EXAMPLES
        + [prose(2, 200)]
    )
    df = documents(spark, list(enumerate(texts)) * 20)
    model = train_span_model(vote_on_spans(df))
    assert len(set(model.reliabilities.values())) > 1
    by_id = index_by_key(detect_pii(df, model).distinct(), "doc_id")
    spans = [
        [
            (text[span["start"] : span["end"]], span["kind"])
            for span in by_id[doc_id]["spans"]
        ]
        for doc_id, text in enumerate(texts)
    ]
    assert spans == [[(value, kind)] for _, value, kind in PII_EXAMPLES] + [[]] * (
        len(NON_PII_EXAMPLES) + 1
    )


def test_keeps_base_spans_despite_negative_votes_and_in_edge_case_rows(spark):
    long_text = f"{prose(1, 200_000)} a@b.co"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "version v127.0.0.1")] * 2,
        (20, long_text),
    ]
    result_df = detect_pii(documents(spark, rows)).selectExpr(
        "doc_id", "spans.kind", "spans.end"
    )
    expected = [(doc_id, [], []) for doc_id in range(len(EDGE_CASE_TEXTS))] + [
        (None, ["ip"], [18])
    ] * 2
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        [*expected, (20, ["email"], [len(long_text)])]
    )


def test_handles_text_without_pii_and_empty_input(spark):
    assert to_sorted_tuples(detect_pii(documents(spark, [(1, "nothing")]))) == [(1, [])]
    assert detect_pii(documents(spark, [])).isEmpty()


def test_job_matches_reference_regexes_and_detects_secrets_in_assignments(
    spark, sample_dir
):
    by_id = index_by_key(jobs.personal_data(spark, sample_dir), "doc_id")
    for document in read_sample_rows(sample_dir, "documents"):
        text, row = document["text"], by_id[document["doc_id"]]
        base_spans = [
            ":".join(map(str, span)) for span in compute_reference_base_spans(text)
        ]
        secret_spans = [
            f"secret:{match.start(1)}:{match.end(1)}"
            for match in re.finditer('token = "(\\w{40})"', text)
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in base_spans)
            for kind in BASE_KINDS
        )
        assert {*base_spans, *secret_spans} <= set(row["spans"].split(","))
        assert re.search("[0-9@]", text) or not row["spans"]
