"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers, in blocks of 256.

Block layout (little-endian, padded to a multiple of four bytes):

    4 bytes      block minimum, subtracted from every value
    4 bytes      bit width, exception count, bytes per exception, 0
    32 * width   low ``width`` bits of every value, bit-packed
    n bytes      positions of the exceptions (values that exceed the bit width)
    n * bytes    high bits of the exceptions, by byte plane: all first bytes, then all second bytes, and so on

See Zukowski, Heman, Nes and Boncz, "Super-Scalar RAM-CPU Cache Compression" (ICDE 2006).
"""

from __future__ import annotations

import math

import numpy as np

from spendlens.llm.batches import lengths_to_offsets, lengths_to_parent_indices

BLOCK_VALUES = 256
_HEADER_WORDS = 2
_WORDS_PER_BIT = BLOCK_VALUES // 32


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Encode complete blocks of values and return the encoded bytes and each block's size in bytes.

    Each block uses the smallest bit width that fits ``percentile`` percent of its values.
    """
    blocks = values.astype(np.uint32, copy=False).reshape(-1, BLOCK_VALUES)
    minimums = blocks.min(axis=1)
    deltas = blocks - minimums[:, None]
    cutoff_index = math.ceil(BLOCK_VALUES * percentile / 100) - 1
    widths = _bit_lengths(np.partition(deltas, cutoff_index, axis=1)[:, cutoff_index])
    high_bits = deltas >> widths.astype(np.uint32)[:, None]
    exception_indices = np.flatnonzero(high_bits != 0)
    counts = np.bincount(exception_indices // BLOCK_VALUES, minlength=len(blocks))
    high_bytes = (_bit_lengths(high_bits.max(axis=1)) + 7) // 8

    sizes = (
        _HEADER_WORDS + _WORDS_PER_BIT * widths + (counts * (1 + high_bytes) + 3) // 4
    )
    starts = lengths_to_offsets(sizes)[:-1]
    words = np.zeros(sizes.sum(), "<u4")
    words[starts], words[starts + 1] = minimums, widths | counts << 8 | high_bytes << 16
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        words[_packed_offsets(starts[rows], width)] = _pack(deltas[rows], width)

    data = words.view(np.uint8)
    high_bits = high_bits.ravel()[exception_indices]
    block_ids, offsets = _exception_offsets(starts, widths, counts)
    data[offsets] = exception_indices % BLOCK_VALUES
    for plane in range(high_bytes.max(initial=0)):
        in_plane = high_bytes[block_ids] > plane
        data[(offsets + (plane + 1) * counts[block_ids])[in_plane]] = (
            high_bits[in_plane] >> 8 * plane & 0xFF
        )
    return data, 4 * sizes


def decode_blocks(encoded: bytes, byte_starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the given byte offsets into a flat array of values."""
    data = np.frombuffer(encoded, np.uint8)
    words = np.frombuffer(encoded, "<u4")
    starts = byte_starts // 4
    widths, counts, high_bytes = (
        data[byte_starts + field].astype(np.int64) for field in (4, 5, 6)
    )
    blocks = np.zeros((len(starts), BLOCK_VALUES), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        blocks[rows] = _unpack(words[_packed_offsets(starts[rows], width)], width)

    block_ids, offsets = _exception_offsets(starts, widths, counts)
    high_bits = np.zeros(len(offsets), np.uint32)
    for plane in range(high_bytes.max(initial=0)):
        in_plane = high_bytes[block_ids] > plane
        high_bits[in_plane] |= (
            data[(offsets + (plane + 1) * counts[block_ids])[in_plane]].astype(
                np.uint32
            )
            << 8 * plane
        )
    blocks[block_ids, data[offsets]] |= high_bits << widths[block_ids].astype(np.uint32)
    blocks += words[starts][:, None]
    return blocks.ravel()


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _packed_offsets(starts: np.ndarray, width: int) -> np.ndarray:
    return (starts + _HEADER_WORDS)[:, None] + np.arange(_WORDS_PER_BIT * width)


def _exception_offsets(
    starts: np.ndarray, widths: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each exception's block index and the byte offset where its position is stored."""
    block_ids = lengths_to_parent_indices(counts)
    exception_starts = 4 * (starts + _HEADER_WORDS + _WORDS_PER_BIT * widths)
    return block_ids, (exception_starts - lengths_to_offsets(counts)[:-1])[
        block_ids
    ] + np.arange(len(block_ids))


def _pack(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each group of 32 values into ``width`` words, vectorised across groups."""
    lanes = np.ascontiguousarray(blocks.reshape(-1, 32).T) & np.uint32(2**width - 1)
    words = np.zeros((width, lanes.shape[1]), np.uint32)
    for lane_index, lane in enumerate(lanes):
        word, shift = divmod(lane_index * width, 32)
        words[word] |= lane << shift
        if shift + width > 32:
            words[word + 1] |= lane >> 32 - shift
    return words.T.reshape(len(blocks), -1)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.reshape(-1, width).T)
    lanes = np.empty((32, words.shape[1]), np.uint32)
    for lane_index, lane in enumerate(lanes):
        word, shift = divmod(lane_index * width, 32)
        np.right_shift(words[word], shift, out=lane)
        if shift + width > 32:
            lane |= words[word + 1] << 32 - shift
    lanes &= np.uint32(2**width - 1)
    return lanes.T.reshape(len(packed), BLOCK_VALUES)
