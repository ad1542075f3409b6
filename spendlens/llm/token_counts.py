"""Exact token counts for byte-level BPE, using vectorised rank-synchronous merging.

The pre-tokens of a batch are concatenated into one symbol array. Each iteration finds the lowest-ranked pair in every
sequence and merges all of its occurrences, across all sequences at once. A sequence is finished when it has no
mergeable pair, and its remaining symbols are its tokens. The tokenizers library is only used for pre-tokenisation.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers.pre_tokenizers import ByteLevel

from spendlens.llm.batches import (
    WorkerLocal,
    lengths_to_offsets,
    lengths_to_parent_indices,
    split_batches,
)
from spendlens.llm.frames import select_id_and_text
from spendlens.llm.tokenization import (
    ChunkCache,
    supports_chunking,
    split_into_chunks,
    is_byte_level,
    flatten_runs,
)


def count_tokens(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row's full text, without a shuffle.

    No special tokens are added, and a special token string in the text counts as one token. Both counts are 0 for null
    or empty text. Null and duplicate ids pass through, empty input gives an empty result, and other columns are
    ignored. Raises ``ValueError`` if the tokenizer is not plain byte-level BPE.
    """
    _require_byte_level_bpe(json.loads(tokenizer_json))
    counter = WorkerLocal(documents.sparkSession, TokenCounter, tokenizer_json)

    def add_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            counts = pa.array(counter.get().count(batch["text"]))
            yield batch.select(["doc_id", "n_bytes"]).append_column("n_tokens", counts)

    texts_df = select_id_and_text(documents).withColumn(
        "n_bytes", octet_length("text").cast("long")
    )
    return texts_df.mapInArrow(
        add_token_counts, "doc_id long, n_bytes long, n_tokens long"
    )


class MergeTable:
    """Lookup table of BPE merge rules, built from (left id, right id, merged id) rows in rank order."""

    def __init__(self, merges: np.ndarray) -> None:
        left, right, self._merged = merges.T
        self._no_rank = len(merges)
        last_merge_rank = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(last_merge_rank, self._merged, np.arange(len(merges)))
        if (
            np.maximum(last_merge_rank[left], last_merge_rank[right])
            >= np.arange(len(merges))
        ).any():
            raise ValueError(
                "A merge ranks before one that makes its parts, so pairs cannot be merged at once."
            )
        order = np.argsort(left << 32 | right)
        self._pairs = np.append((left << 32 | right)[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, self._no_rank).astype(np.int32)

    def surviving_symbols(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the symbol count of each sequence after applying all merges. Sequences must be non-empty."""
        counts = lengths.copy()
        seq_ids = np.arange(len(lengths))
        symbols, ranks, stale = (
            symbols.astype(np.int64),
            np.empty(len(symbols), np.int32),
            np.ones(len(symbols), bool),
        )
        while len(seq_ids):
            offsets = lengths_to_offsets(lengths)
            self._refresh(ranks, symbols, np.flatnonzero(stale[:-1]))
            ranks[offsets[1:] - 1] = self._no_rank
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            is_active = min_ranks < self._no_rank
            keep_mask = np.repeat(is_active, lengths)
            merge_pos = _drop_overlapping_merges(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[merge_pos] = self._merged[ranks[merge_pos]]
            keep_mask[merge_pos + 1] = False
            stale = np.zeros(len(symbols), bool)
            stale[merge_pos] = stale[merge_pos - 1] = True
            lengths = (lengths - np.diff(np.searchsorted(merge_pos, offsets)))[
                is_active
            ]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            stale = stale[keep_mask]
            seq_ids = seq_ids[is_active]
            counts[seq_ids] = lengths
        return counts

    def _refresh(
        self, ranks: np.ndarray, symbols: np.ndarray, positions: np.ndarray
    ) -> None:
        """Update ``ranks`` in place for the pairs starting at ``positions``."""
        pairs = symbols[positions] << 32 | symbols[positions + 1]
        table_indices = np.searchsorted(self._pairs, pairs)
        ranks[positions] = np.where(
            self._pairs[table_indices] == pairs,
            self._ranks[table_indices],
            self._no_rank,
        )


class TokenCounter:
    """Counts tokens in batches of texts, caching each chunk's count to avoid splitting and merging it again."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._table = MergeTable(np.array(merges, np.int64).reshape(-1, 3))
        alphabet = ByteLevel.alphabet()
        self._symbol_of = np.zeros(ord(max(alphabet)) + 1, np.int32)
        self._symbol_of[[ord(char) for char in alphabet]] = [
            vocab[char] for char in alphabet
        ]
        added_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        self._splitter = ByteLevel(add_prefix_space=False)
        self._memory = ChunkCache(
            lambda chunks: (self._count_chunks(chunks), np.arange(len(chunks)) + 1)
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        chunks = split_into_chunks(texts)
        counts, _ = flatten_runs(self._memory.look_up(chunks.distinct))
        return np.diff(lengths_to_offsets(counts[chunks.codes])[chunks.offsets])

    def _count_chunks(self, chunks: list[str]) -> np.ndarray:
        pre_tokens = []
        added_token_counts = []
        offsets = [0]
        for chunk in chunks:
            segments = self._added.split(chunk)
            pre_tokens += [
                token
                for segment in segments
                for token, _ in self._splitter.pre_tokenize_str(segment)
            ]
            added_token_counts.append(len(segments) - 1)
            offsets.append(len(pre_tokens))
        symbols = self._symbol_of[
            np.frombuffer("".join(pre_tokens).encode("utf-16-le"), "<u2")
        ]
        merged_lengths = self._table.surviving_symbols(
            symbols, np.fromiter(map(len, pre_tokens), np.int64)
        )
        counts = np.array(added_token_counts, np.int64)
        np.add.at(counts, lengths_to_parent_indices(np.diff(offsets)), merged_lengths)
        return counts


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, so that in "aaa" only the left pair merges."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    return positions[
        (positions - np.maximum.accumulate(np.where(is_run_start, positions, 0))) % 2
        == 0
    ]


def _require_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    unsupported_keys = (
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported_keys))
        or not (is_byte_level(spec) and supports_chunking(spec))
    ):
        raise ValueError(
            "Token counts need a byte-level BPE tokenizer without normaliser, affixes or dropout."
        )
