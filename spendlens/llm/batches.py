"""Helpers for processing Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Tool = TypeVar("Tool")

# Vectorised code needs tens of bytes of scratch memory per byte of text, so text is processed in chunks of this size.
SLICE_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, with the total length as the final offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to the parent segment index of each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous slices covering all items. A slice exceeds ``limit`` by at most the size of its last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    """Yield slices covering about ``SLICE_BYTES`` of text each. ``texts`` must not contain nulls."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``SLICE_BYTES`` of ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch[column])
    )


def utf8_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes, along with the byte offsets of the texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def ragged_array(kind: pa.DataType, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a ``large_string`` or ``large_binary`` array from a data buffer and byte offsets."""
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


class WorkerLocal(Generic[Tool]):
    """A resource, such as a tokenizer, that each Python worker lazily builds from a broadcast spec and caches."""

    def __init__(
        self, spark: SparkSession, build: Callable[[str], Tool], recipe: str
    ) -> None:
        self._build = build
        self._shelf = spark.sparkContext.broadcast({"recipe": recipe})

    def get(self) -> Tool:
        cache = self._shelf.value
        if "tool" not in cache:
            cache["tool"] = self._build(cache["recipe"])
        return cache["tool"]
