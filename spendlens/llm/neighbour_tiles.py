"""Top-k inner product search between one query block and a sequence of candidate blocks.

Vectors are quantised to int8 with a per-vector scale. If q' and x' are the quantised forms of q and x, then
|q.x - q'.x'| <= |q| |x - x'| + |q - q'| |x'|. A pair is pruned if its upper bound is below the query's k-th largest
lower bound, or below its k-th best score from earlier tiles. Only the remaining pairs are rescored in double
precision, and pruning becomes more effective with each tile.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_MAX_TILE_CELLS = 1 << 20
_INT8_MAX = 127
# Relative tolerance added to the bounds to cover float64 rounding error.
_ROUNDING_TOLERANCE = 1e-9


class QuantisedVectors(NamedTuple):
    """Per-vector int8 ``codes``, dequantisation ``scales``, vector norms and quantisation error norms."""

    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """Scale each non-zero vector to a maximum absolute value of 127 and round to int8."""
    max_abs = np.abs(vectors).max(axis=1).astype(np.float64)
    scaled = vectors / max_abs[:, None] * _INT8_MAX
    codes = np.rint(scaled).astype(np.int8)
    scales = max_abs / _INT8_MAX
    norms, errors = (
        scales * np.linalg.norm(rows, axis=1) for rows in (scaled, scaled - codes)
    )
    return QuantisedVectors(codes, scales, norms, errors + _ROUNDING_TOLERANCE * norms)


def inner_product_bounds(
    queries: QuantisedVectors, candidates: QuantisedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the inner product of every query-candidate pair."""
    dtype = _exact_float_dtype(queries.codes.shape[1])
    products = (
        queries.codes.astype(dtype, copy=False)
        @ candidates.codes.astype(dtype, copy=False).T
    )
    estimates = products * candidates.scales
    estimates *= queries.scales[:, None]
    candidate_terms = np.stack(
        [candidates.errors, candidates.norms + candidates.errors]
    )
    margins = np.column_stack([queries.norms, queries.errors]) @ candidate_terms
    return estimates - margins, estimates + margins


class TopKHeap:
    """Min-heap of the top ``k`` candidates seen so far for one query."""

    def __init__(self, k: int) -> None:
        self._k = k
        self._heap: list[tuple[float, int]] = []

    @property
    def floor(self) -> float:
        """Minimum score needed to enter the heap, or ``-inf`` until it is full."""
        return self._heap[0][0] if len(self._heap) == self._k else -np.inf

    def offer(self, ids: list[int], scores: list[float]) -> None:
        """Add candidates to the heap. They must be sorted nearest first."""
        for vec_id, score in zip(ids, scores, strict=True):
            entry = (score, -vec_id)
            if len(self._heap) < self._k:
                heapq.heappush(self._heap, entry)
            elif heapq.heappushpop(self._heap, entry) is entry:
                break

    def in_order(self) -> tuple[list[int], list[float]]:
        """Return the ids and scores, sorted nearest first."""
        entries = sorted(self._heap, reverse=True)
        return [-negated_id for _, negated_id in entries], [
            score for score, _ in entries
        ]


class TileSearch:
    """Search state for a query block. ``nearest`` holds each query's top k across the candidate blocks seen so far."""

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, exclude_self: bool
    ) -> None:
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._exclude_self = exclude_self
        self.nearest = [TopKHeap(k) for _ in query_ids]

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> int:
        """Search a candidate block sorted by ascending ``ids`` and return the number of pairs rescored exactly."""
        keep_indices = _limit_duplicates(vectors, self._k + self._exclude_self)
        ids = ids[keep_indices]
        vectors = vectors[keep_indices]
        rescored_count = 0
        for row, shortlist in self._survivors(vectors):
            if self._exclude_self:
                shortlist = shortlist[ids[shortlist] != self._query_ids[row]]
            # cumsum fixes the summation order, so identical vectors get exactly the same score in every tile.
            scores = np.cumsum(
                vectors[shortlist] * self._queries[row].astype(np.float64), axis=1
            )[:, -1]
            top_k = np.argsort(-scores, kind="stable")[: self._k]
            self.nearest[row].offer(
                ids[shortlist[top_k]].tolist(), scores[top_k].tolist()
            )
            rescored_count += len(shortlist)
        return rescored_count

    def _survivors(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (query index, candidate indices) for each query that has candidates left after pruning."""
        candidates = quantise(vectors)
        candidates = candidates._replace(
            codes=candidates.codes.astype(_exact_float_dtype(vectors.shape[1]))
        )
        batch_size = max(1, _MAX_TILE_CELLS // len(vectors))
        kth = max(0, len(vectors) - self._k - self._exclude_self)
        for start in range(0, len(self._queries), batch_size):
            rows = slice(start, start + batch_size)
            lower, upper = inner_product_bounds(
                quantise(self._queries[rows]), candidates
            )
            lower.partition(kth, axis=1)
            thresholds = np.fmax(
                lower[:, kth], [heap.floor for heap in self.nearest[rows]]
            )
            pruned = upper < thresholds[:, None]
            for row in np.flatnonzero(~pruned.all(axis=1)).tolist():
                yield start + row, np.flatnonzero(~pruned[row])


def _exact_float_dtype(dimensions: int) -> type:
    """Return a float dtype that represents every int8 dot product exactly, since NumPy has no fast int8 matmul."""
    return np.float32 if dimensions * _INT8_MAX**2 < 2**24 else np.float64


def _limit_duplicates(vectors: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the indices of each vector's first ``max_copies`` occurrences. Later ones always lose the tie-break."""
    as_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
    order = np.argsort(as_bytes, kind="stable")
    keep_mask = np.ones(len(order), bool)
    keep_mask[max_copies:] = (
        as_bytes[order[max_copies:]] != as_bytes[order[:-max_copies]]
    )
    return np.sort(order[keep_mask])
