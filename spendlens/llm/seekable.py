"""Reader and writer for the Zstandard seekable format: independent frames, then a seek table in a skippable frame.

Any Zstandard decoder can read the file sequentially. The seek table stores the frame sizes to allow random access.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import xxhash
import zstandard

# Magic numbers and layouts from the format's specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<III"
_FOOTER_FORMAT = "<IBI"


class SeekableWriter:
    """Writes records into compressed frames of about ``frame_bytes`` of input. A record never spans two frames."""

    def __init__(self, sink: pa.NativeFile, frame_bytes: int, level: int) -> None:
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._frame = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its byte offset within the uncompressed frame."""
        location = len(self._entries), len(self._frame)
        self._frame += record
        if len(self._frame) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Flush the last frame and write the seek table."""
        if self._frame:
            self._end_frame()
        table = b"".join(self._entries) + struct.pack(
            _FOOTER_FORMAT, len(self._entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        self._sink.write(
            struct.pack(_SKIPPABLE_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(table)) + table
        )

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._frame)
        self._sink.write(compressed)
        self._entries.append(
            struct.pack(
                _ENTRY_FORMAT, len(compressed), len(self._frame), _checksum(self._frame)
            )
        )
        self._frame = bytearray()


class SeekableReader:
    """Reads individual frames using the seek table. Raises ``ValueError`` if the file is truncated or corrupt."""

    def __init__(self, source: pa.NativeFile) -> None:
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        footer_offset = max(0, source.size() - footer_size)
        n_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT,
            source.read_at(footer_size, footer_offset).ljust(footer_size),
        )
        if magic != _SEEKABLE_MAGIC or flags != _CHECKSUM_FLAG:
            raise ValueError("The file does not end in a seek table with checksums.")
        table_size = n_frames * struct.calcsize(_ENTRY_FORMAT)
        self._source = source
        self._entries = list(
            struct.iter_unpack(
                _ENTRY_FORMAT, source.read_at(table_size, footer_offset - table_size)
            )
        )
        self._starts = [0, *accumulate(entry[0] for entry in self._entries)]

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, index: int) -> bytes:
        """Return the decompressed frame at ``index`` after verifying its checksum."""
        compressed_size, _, checksum = self._entries[index]
        try:
            frame = zstandard.decompress(
                self._source.read_at(compressed_size, self._starts[index])
            )
        except zstandard.ZstdError as error:
            raise ValueError(
                f"Frame {index} is damaged: it cannot be decompressed."
            ) from error
        if _checksum(frame) != checksum:
            raise ValueError(
                f"Frame {index} is damaged: it does not match its checksum."
            )
        return frame


def _checksum(frame: bytes | bytearray) -> int:
    return xxhash.xxh64_intdigest(frame) & 0xFFFFFFFF
