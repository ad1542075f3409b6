from __future__ import annotations

import json
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spendlens.llm import jobs, tokenization
from spendlens.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from spendlens.llm.token_counts import MergeTable, TokenCounter, count_tokens
from spendlens.llm.tokenization import TextEncoder, supports_chunking, read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_rows,
    to_sorted_tuples,
)
from tests.support import get_physical_plan

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x01\x85\xa0 　'.,|1aAséΣ̸́<=漢",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    " |",
]
TEXTS_STRATEGY = st.lists(
    st.lists(
        st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=20
    ).map("".join),
    max_size=5,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=500, deadline=None, derandomize=True, database=None
)


@cache
def built(kind, name):
    return kind(read_tokenizer(name))


def get_reference_token_ids(name, text):
    return (
        built(Tokenizer.from_str, name).encode(text or "", add_special_tokens=False).ids
    )


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_counts_match_reference_tokenizer(texts):
    counts = built(TokenCounter, BYTE_TOKENIZER).count(pa.array(texts, pa.string()))
    assert counts.tolist() == [
        len(get_reference_token_ids(BYTE_TOKENIZER, text)) for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    assert encode_to_lists(built(TextEncoder, name), texts) == [
        get_reference_token_ids(name, text) for text in texts
    ]


def test_chunk_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenization, "_MAX_REMEMBERED_BYTES", 500)
    for text in (prose(seed, 25) for seed in range(6)):
        assert encode_to_lists(built(TextEncoder, WORD_TOKENIZER), [text]) == [
            get_reference_token_ids(WORD_TOKENIZER, text)
        ]


def test_falls_back_to_full_text_when_chunking_is_unsupported():
    assert all(
        supports_chunking(json.loads(read_tokenizer(name)))
        for name in (BYTE_TOKENIZER, WORD_TOKENIZER)
    )
    spec = json.loads(read_tokenizer(BYTE_TOKENIZER))
    spec["pre_tokenizer"]["add_prefix_space"] = True
    reference_tokenizer = Tokenizer.from_str(json.dumps(spec))
    texts = EDGE_CASE_TEXTS[1:]
    assert not supports_chunking(spec)
    assert encode_to_lists(TextEncoder(json.dumps(spec)), texts) == [
        reference_tokenizer.encode(text).ids for text in texts
    ]


def test_bpe_merges_leftmost_lowest_rank_pair_per_sequence():
    a, b, aa, ab, aaaa = range(5)
    merge_table = MergeTable(np.array([(a, a, aa), (a, b, ab), (aa, aa, aaaa)]))
    sequences = [[a], [a, a, a], [a] * 5, [a, a, a, b], [a, a, b], [b, a], [b]]
    counts = merge_table.surviving_symbols(
        np.concatenate(sequences), np.array([len(sequence) for sequence in sequences])
    )
    assert counts.tolist() == [1, 2, 2, 2, 2, 2, 1]


def test_rejects_unsupported_tokenizers(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), read_tokenizer(WORD_TOKENIZER))
    with pytest.raises(ValueError, match="ranks before"):
        MergeTable(np.array([(2, 0, 3), (0, 1, 2)]))


def test_handles_edge_case_long_and_duplicate_rows_and_empty_input(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, prose(1, 150_000)),
        (None, "twice over"),
        (None, "twice over"),
    ]
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(get_reference_token_ids(BYTE_TOKENIZER, text)),
        )
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        count_tokens(documents(spark, rows), read_tokenizer(BYTE_TOKENIZER))
    ) == to_sorted_tuples(expected)
    assert count_tokens(documents(spark, []), read_tokenizer(BYTE_TOKENIZER)).isEmpty()


def test_job_matches_reference_tokenizer_without_shuffle(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    counts = [
        (doc_id, len(text.encode()), len(get_reference_token_ids(BYTE_TOKENIZER, text)))
        for doc_id, text in rows
    ]
    result_df = jobs.token_lengths(spark, sample_dir)
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (*row, row[2] > 512) for row in counts
    )
    assert "Exchange" not in get_physical_plan(result_df)
