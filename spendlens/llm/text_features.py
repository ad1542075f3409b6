"""Document-level text quality features for any language with space-delimited words."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendlens.llm.batches import lengths_to_parent_indices, utf8_view

_BYTE_CLASSES = {
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": string.whitespace.encode(),
    "pause_share": b".,;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
}

FEATURES = (
    "log_bytes",
    *_BYTE_CLASSES,
    "mean_word_length",
    "word_length_spread",
    "short_word_share",
    "plain_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "mean_line_length",
    "repeated_line_share",
)

_PLAIN_WORD = r"^[\"'(]?\pL[\p{Ll}\p{Lo}\pM'-]*[\"')]?[.,;:!?]?$"
_SHORT_WORD_LETTERS = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text. Texts must be non-null; empty texts give all zeros."""
    features = _byte_features(texts) | _word_features(texts) | _line_features(texts)
    return np.column_stack([features[name] for name in FEATURES])


class _EncodedSegments:
    """Dictionary-encoded non-empty segments (words or lines) of a batch of texts."""

    def __init__(self, segment_lists: pa.ListArray) -> None:
        segments = segment_lists.flatten()
        non_empty = pc.binary_length(segments).to_numpy() > 0
        encoded = segments.dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()[non_empty]
        self.owners = lengths_to_parent_indices(
            pc.list_value_length(segment_lists).to_numpy()
        )[non_empty]
        self.counts = np.bincount(self.owners, minlength=len(segment_lists))
        self.lengths = pc.utf8_length(self.distinct).to_numpy().astype(float)

    def share(
        self, text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum the weights (1 by default) for each text and divide by its segment count."""
        return np.bincount(text_indices, weights, len(self.counts)) / np.maximum(
            self.counts, 1
        )

    def mean(self, values_by_code: np.ndarray) -> np.ndarray:
        """Return the mean over each text's segments, given one value per distinct segment."""
        return self.share(self.owners, values_by_code[self.codes])


def _count_codes(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and frequency of each distinct (text, 32-bit code) pair."""
    pairs, frequencies = np.unique(
        text_indices << 32 | codes.astype(np.int64), return_counts=True
    )
    return pairs >> 32, frequencies


def _byte_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = utf8_view(texts)
    sizes = np.diff(offsets)
    n_classes = len(_BYTE_CLASSES) + 1
    byte_to_class = np.full(256, n_classes - 1, np.uint8)
    for class_index, class_bytes in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_index
    bins = np.repeat(np.arange(len(texts)) * n_classes, sizes)
    bins += byte_to_class[data]
    shares = np.bincount(bins, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    ).T / np.maximum(sizes, 1)
    return {
        "log_bytes": np.log1p(sizes),
        **dict(zip(_BYTE_CLASSES, shares[:-1], strict=True)),
    }


def _word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words = _EncodedSegments(pc.ascii_split_whitespace(texts))
    mean_length = words.mean(words.lengths)
    text_indices, frequencies = _count_codes(words.owners, words.codes)
    max_frequencies = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequencies, text_indices, frequencies)
    is_plain = pc.match_substring_regex(words.distinct, _PLAIN_WORD).to_numpy(
        zero_copy_only=False
    )
    return {
        "mean_word_length": mean_length,
        "word_length_spread": np.sqrt(
            np.maximum(words.mean(words.lengths**2) - mean_length**2, 0)
        ),
        "short_word_share": words.mean(words.lengths <= _SHORT_WORD_LETTERS),
        "plain_word_share": words.mean(is_plain),
        "distinct_word_share": words.share(text_indices),
        "top_word_share": max_frequencies / np.maximum(words.counts, 1),
        "repeated_trigram_share": _repeated_trigram_share(words),
    }


def _repeated_trigram_share(words: _EncodedSegments) -> np.ndarray:
    codes = words.codes.astype(np.uint64)
    hashes = (
        (codes[:-2] * _HASH_MULTIPLIER + codes[1:-1]) * _HASH_MULTIPLIER + codes[2:]
    ) * _HASH_MULTIPLIER >> 32
    within_text = words.owners[:-2] == words.owners[2:]
    text_indices, frequencies = _count_codes(
        words.owners[2:][within_text], hashes[within_text]
    )
    return words.share(text_indices, frequencies - 1)


def _line_features(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = _EncodedSegments(pc.split_pattern(texts, "\n"))
    text_indices, frequencies = _count_codes(lines.owners, lines.codes)
    return {
        "mean_line_length": lines.mean(lines.lengths),
        "repeated_line_share": lines.share(text_indices, frequencies - 1),
    }
