"""The token shard file format. All integers are little-endian, and those outside the blocks are 64-bit:

blocks         concatenated token ids as patched (PFOR) blocks; the last block is padded with its last id
block starts   the byte offset of each block, followed by the end offset of the last block
document ids
offsets        the token offset of each document, followed by the total token count
footer         the counts of blocks, documents and leading null document ids, followed by ``MAGIC``
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

from spendlens.llm.batches import lengths_to_offsets
from spendlens.llm.patched_blocks import BLOCK_VALUES, decode_blocks, encode_blocks

MAGIC = b"PFORIDS1"
_FOOTER = "<qqq8s"


class ShardWriter:
    """Appends documents to a shard, buffering only the index and a partial block of token ids in memory."""

    def __init__(self, sink: pa.NativeFile, percentile: float) -> None:
        self._sink, self._percentile = sink, percentile
        self._unwritten = np.empty(0, np.uint32)
        self._block_sizes: list[np.ndarray] = []
        self._lengths: list[np.ndarray] = []
        self._doc_ids: list[pa.Array] = []
        self.tokens = self.documents = 0

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append documents from their concatenated token ids. Documents with a null id must precede all others."""
        self._doc_ids.append(doc_ids)
        self._lengths.append(lengths)
        self.tokens, self.documents = self.tokens + len(
            token_ids
        ), self.documents + len(doc_ids)
        self._write_whole_blocks(np.concatenate([self._unwritten, token_ids]))

    def finish(self) -> None:
        """Flush the last block, then write the index and footer."""
        if len(self._unwritten):
            self._write_whole_blocks(
                np.pad(
                    self._unwritten, (0, BLOCK_VALUES - len(self._unwritten)), "edge"
                )
            )
        block_starts = lengths_to_offsets(np.concatenate(self._block_sizes))
        doc_ids = pa.concat_arrays(self._doc_ids)
        for section in (
            block_starts,
            doc_ids.fill_null(0).to_numpy(),
            lengths_to_offsets(np.concatenate(self._lengths)),
        ):
            self._sink.write(section.astype("<i8").tobytes())
        self._sink.write(
            struct.pack(
                _FOOTER, len(block_starts) - 1, len(doc_ids), doc_ids.null_count, MAGIC
            )
        )

    def _write_whole_blocks(self, token_ids: np.ndarray) -> None:
        aligned_length = len(token_ids) - len(token_ids) % BLOCK_VALUES
        data, sizes = encode_blocks(token_ids[:aligned_length], self._percentile)
        self._sink.write(data)
        self._block_sizes.append(sizes)
        self._unwritten = token_ids[aligned_length:]


class ShardReader:
    """Provides random access to a shard's token ids, decoding only the blocks that cover the requested range."""

    def __init__(self, source: pa.NativeFile) -> None:
        footer_size = struct.calcsize(_FOOTER)
        footer_offset = max(0, source.size() - footer_size)
        footer = source.read_at(footer_size, footer_offset).ljust(footer_size)
        n_blocks, n_documents, n_null_ids, magic = struct.unpack(_FOOTER, footer)
        if magic != MAGIC:
            raise ValueError("The file does not end in the footer of a token shard.")
        index_size = 8 * (n_blocks + 2 * n_documents + 2)
        index = np.frombuffer(
            source.read_at(index_size, footer_offset - index_size), "<i8"
        )
        self._block_starts, doc_ids, self.offsets = np.split(
            index, [n_blocks + 1, n_blocks + 1 + n_documents]
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_documents) < n_null_ids)
        self._source = source

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the range ``[start, stop)``, relative to this shard."""
        if not 0 <= start <= stop <= self.offsets[-1]:
            raise IndexError(
                f"The file has {self.offsets[-1]} ids, so none from {start} to {stop}."
            )
        first_block, offset_in_block = divmod(start, BLOCK_VALUES)
        bounds = self._block_starts[
            first_block : (stop + BLOCK_VALUES - 1) // BLOCK_VALUES + 1
        ]
        encoded = self._source.read_at(bounds[-1] - bounds[0], bounds[0])
        return decode_blocks(encoded, bounds[:-1] - bounds[0])[
            offset_in_block : offset_in_block + stop - start
        ]
