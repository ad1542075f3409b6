"""Batch tokenisation that encodes each distinct word only once.

Byte-level and word-level BPE tokenizers never merge across certain boundaries. Splitting at those boundaries gives
chunks, mostly single words, whose concatenated tokens are identical to the tokens of the full text.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable, Iterable, Iterator
from itertools import compress
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

from spendlens.llm.batches import ragged_array, utf8_view

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
# The split pattern of word-level BPE tokenizers, which discard whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Matches a single word of Latin-1 letters, which NFC leaves unchanged and _WORD_PATTERN does not split.
_PLAIN_WORD = re.compile(r"[ \n]?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Contains a chunk boundary, so it can never occur inside a chunk.
_SEPARATOR = "\x01 |"

_CHUNKS_PER_CALL = 256
_MAX_REMEMBERED_BYTES = 32 << 20


class Chunks(NamedTuple):
    """Dictionary-encoded chunks: ``codes`` indexes ``distinct``; ``offsets`` marks each text's start in ``codes``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON, resolving a relative ``name`` against ``folder`` (default: ``$TOKENIZER_DIR``)."""
    path = (
        Path(name)
        if os.path.isabs(name)
        else Path(folder or os.environ["TOKENIZER_DIR"], name)
    )
    return path.read_text(encoding="utf-8")


def split_into_chunks(texts: pa.Array) -> Chunks:
    """Split texts before a space or newline followed by a visible character, and between a letter and punctuation."""
    data, offsets = utf8_view(texts)
    current_bytes, next_bytes = data[:-1], data[1:]
    next_is_visible = next_bytes > ord(" ")
    for lead_byte in _UNICODE_SPACE_LEAD_BYTES:
        next_is_visible &= next_bytes != lead_byte
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (
        (current_bytes == ord(" ")) | (current_bytes == ord("\n"))
    ) & next_is_visible
    # Ignore the lookahead at the last byte of each text, since it reads into the next text.
    is_boundary[offsets - 1] = False
    is_boundary[1:-1] |= ((current_bytes | 0x20) - ord("a") < 26) & (
        next_bytes < ord("0")
    )
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    encoded = ragged_array(pa.large_string(), data, bounds).dictionary_encode()
    return Chunks(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(bounds, offsets)
    )


def is_byte_level(spec: dict[str, Any]) -> bool:
    """Return whether the tokenizer uses the standard byte-level split pattern with no normaliser or prefix space."""
    splitter = spec["pre_tokenizer"] or {}
    is_standard = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
    )
    return is_standard and spec["normalizer"] is None


def supports_chunking(spec: dict[str, Any]) -> bool:
    """Return whether the tokenizer is known to produce the same token ids with and without chunking."""
    added_tokens = spec["added_tokens"]
    contents = pa.array([token["content"] for token in added_tokens], pa.string())
    if len(split_into_chunks(contents).codes) > len(added_tokens):
        return False
    for token in added_tokens:
        if (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["content"] != token["content"].strip()
        ):
            return False
    return not spec["model"].get("dropout") and (
        is_byte_level(spec) or _is_word_level(spec)
    )


def has_end_of_word_suffix(spec: dict[str, Any]) -> bool:
    """Return whether the tokenizer normalises a plain word only by lowercasing and suffixes only its last token."""
    model = spec["model"]
    if (
        not _is_word_level(spec)
        or {"type": "Lowercase"} not in _get_normalizers(spec)
        or model.get("ignore_merges")
    ):
        return False
    if model.get("end_of_word_suffix") != "</w>" or model.get(
        "continuing_subword_prefix"
    ):
        return False
    _, *byte_level_steps = spec["pre_tokenizer"].get("pretokenizers", [None])
    return (
        [step["add_prefix_space"] for step in byte_level_steps] == [False]
        and all(f"{symbol}</w>" in model["vocab"] for symbol in ByteLevel.alphabet())
        and all(
            set(token["content"]) & set(string.punctuation)
            for token in spec["added_tokens"]
        )
    )


def _get_normalizers(spec: dict[str, Any]) -> list[dict[str, Any]]:
    return (spec["normalizer"] or {"normalizers": []}).get(
        "normalizers", [spec["normalizer"]]
    )


def _is_word_level(spec: dict[str, Any]) -> bool:
    collapse_spaces = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    normalizes_per_word = all(
        step in ({"type": "NFC"}, {"type": "Lowercase"}, collapse_spaces)
        for step in _get_normalizers(spec)
    )
    first, *rest = (spec["pre_tokenizer"] or {}).get("pretokenizers") or [
        spec["pre_tokenizer"]
    ]
    splits_words = first == {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    return (
        normalizes_per_word
        and splits_words
        and all(step["type"] == "ByteLevel" for step in rest)
    )


class ChunkCache:
    """Size-bounded cache mapping each chunk to the run (sequence of uint32 values) that ``compute`` returns for it.

    ``compute`` takes a list of chunks and returns their concatenated runs and the end offset of each run.
    """

    def __init__(
        self, compute: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]
    ) -> None:
        self._compute = compute
        self._forget()

    def look_up(self, chunks: pa.Array) -> pa.LargeBinaryArray:
        """Return the run for each chunk, computing any cache misses. ``chunks`` must be distinct.

        Runs are returned as binary values so that Arrow can gather a whole run at a time.
        """
        if self._chunks.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        # Build the hash table on the batch, since it is the smaller side.
        batch_indices = pc.index_in(self._chunks, chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
        if len(misses):
            self._learn(chunks.take(misses))
        return self._runs.take(cache_indices)

    def _learn(self, chunks: pa.Array) -> None:
        values, ends = self._compute(chunks.to_numpy(zero_copy_only=False).tolist())
        runs = ragged_array(
            pa.large_binary(),
            values.astype(np.uint32, copy=False),
            4 * np.append(0, ends),
        )
        self._runs = pa.concat_arrays([self._runs, runs])
        self._chunks = pa.concat_arrays([self._chunks, chunks])

    def _forget(self) -> None:
        self._chunks, self._runs = pa.array([], pa.large_string()), pa.array(
            [], pa.large_binary()
        )


def flatten_runs(runs: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated uint32 values of ``ChunkCache`` runs and the offsets of the runs."""
    data, offsets = utf8_view(runs)
    return data.view(np.uint32), offsets >> 2


class TextEncoder:
    """Encodes texts to the same ids as the tokenizers library, without adding special tokens, truncating or padding.

    If the tokenizer supports chunking, each chunk is encoded once and its ids are cached. With ``literal_specials``,
    special token strings in the input are treated as ordinary text.
    """

    def __init__(self, tokenizer_json: str, literal_specials: bool = False) -> None:
        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = literal_specials
        spec = json.loads(tokenizer_json)
        self._memory = None
        if supports_chunking(spec):
            encoder_cls = (
                _WordEncoder if has_end_of_word_suffix(spec) else _ChunkEncoder
            )
            self._memory = ChunkCache(encoder_cls(self._tokenizer).encode)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids and the offsets of the texts."""
        if not self._memory:
            return _encode_texts(self._tokenizer, texts.to_pylist())
        chunks = split_into_chunks(texts)
        ids, offsets = flatten_runs(
            self._memory.look_up(chunks.distinct).take(chunks.codes)
        )
        return ids, offsets[chunks.offsets]


class _ChunkEncoder:
    """Encodes chunks to concatenated token ids and end offsets, using a separator token to find each chunk's end."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._tokenizer = tokenizer

    def encode(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, _ = _encode_texts(self._tokenizer, _join_chunks(chunks, _SEPARATOR))
        is_separator = ids == self._tokenizer.token_to_id(_SEPARATOR)
        return ids[~is_separator], np.flatnonzero(is_separator) - np.arange(len(chunks))


class _WordEncoder(_ChunkEncoder):
    """Passes plain words directly to the BPE model, since normalisation and pre-tokenisation cost more than merging."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        self._bare = Tokenizer(tokenizer.model)
        self._bare.pre_tokenizer = WhitespaceSplit()
        split = tokenizer.pre_tokenizer.pre_tokenize_str
        letters = filter(_PLAIN_WORD.fullmatch, map(chr, range(256)))
        self._spelling = {
            ord(letter): split(letter.lower())[0][0] for letter in letters
        } | {ord(" "): " "}
        vocab = self._bare.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [token_id for token, token_id in vocab.items() if token.endswith(suffix)]
        ] = True

    def encode(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        is_plain = np.array(
            [_PLAIN_WORD.fullmatch(chunk) is not None for chunk in chunks], bool
        )
        parts = self._encode_words(list(compress(chunks, is_plain))), super().encode(
            list(compress(chunks, ~is_plain))
        )
        grouped_runs = pa.concat_arrays(
            [
                pa.LargeListArray.from_arrays(np.append(0, ends), ids)
                for ids, ends in parts
            ]
        )
        runs = grouped_runs.take(np.argsort(~is_plain, kind="stable").argsort())
        return runs.flatten().to_numpy(), runs.offsets.to_numpy()[1:]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, _ = _encode_texts(
            self._bare,
            (text.translate(self._spelling) for text in _join_chunks(words, " ")),
        )
        return ids, np.flatnonzero(self._ends_word[ids]) + 1


def _join_chunks(chunks: list[str], terminator: str) -> Iterator[str]:
    """Join chunks in batches, with ``terminator`` after each, since call overhead exceeds the cost of one word."""
    starts = range(0, len(chunks), _CHUNKS_PER_CALL)
    return (
        terminator.join(chunks[start : start + _CHUNKS_PER_CALL]) + terminator
        for start in starts
    )


def _encode_texts(
    tokenizer: Tokenizer, texts: Iterable[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and the offsets of the texts."""
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        for text in texts
    )
    id_arrays = [
        np.empty(0, np.uint32),
        *(np.array(encoding.ids, np.uint32) for encoding in encodings),
    ]
    return np.concatenate(id_arrays), np.cumsum([len(ids) for ids in id_arrays])
