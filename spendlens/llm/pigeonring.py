"""Hamming distance similarity search over 64-bit fingerprints, using pigeonring filtering.

The bits are split into m segments arranged in a ring. If two fingerprints differ in at most d bits, there is a start
segment from which every chain of l consecutive segments differs in at most l * d / m bits (Qin and Xiao, "Pigeonring: A
Principle for Faster Thresholded Similarity Search", VLDB 2018). With m = d + 1 the first segment of that chain matches
exactly, so fingerprints are bucketed once per start segment, and the full distance is computed only for pairs whose
chain stays within its mismatch budget.

Oversized buckets are split by extending the chain. For each combination of mismatched pieces (sub-segments) that the
budget allows in the next segment, the remaining pieces are added to the bucket key. This loses no pairs and keeps the
work per bucket bounded as the corpus, or a single cluster of near-duplicates, grows.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, from_json, inline, lit

from spendlens.llm.batches import slice_by_size, lengths_to_offsets
from spendlens.llm.components import find_local_roots
from spendlens.operators.scaling.joins import salted_join
from spendlens.session import checkpoint_df, materialize_to_parquet

MAX_BUCKET_ROWS = 2_048
_PIECES_PER_SEGMENT = 3
_SEARCH_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class Ring:
    """Segment layout and mismatch budgets for a maximum Hamming distance. Bit masks are signed 64-bit integers."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < 16:
            raise ValueError("max_distance must be from 0 to 15.")

    @property
    def segments(self) -> int:
        return self.max_distance + 1

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.segments

    def chain(self, start: int, length: int) -> int:
        """Return the bit mask of ``length`` consecutive segments beginning at ``start``."""
        return sum(
            piece for step in range(length) for piece in self._pieces(start + step)
        )

    def extensions(
        self, start: int, length: int, mismatches: int
    ) -> list[dict[str, int | tuple[int, ...]]]:
        """List the ways to extend a chain that already has ``mismatches`` unequal pieces to ``length`` segments.

        Each entry holds the mask of the new bits that must match and the masks of the new unequal pieces.
        """
        pieces = self._pieces(start + length - 1)
        return [
            {"equal": sum(pieces) - sum(unequal), "unequal": unequal}
            for count in range(self.budget(length) - mismatches + 1)
            for unequal in combinations(pieces, count)
        ]

    def _pieces(self, segment: int) -> list[int]:
        bits = np.array_split(np.int64(1) << np.arange(64), self.segments)[
            segment % self.segments
        ]
        return [int(piece.sum()) for piece in np.array_split(bits, _PIECES_PER_SEGMENT)]


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Return edges (``source``, ``target``) with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be materialised, with distinct longs in its ``fingerprint`` column. Each task reduces its
    matches to one edge per fingerprint, which avoids emitting every pair in a dense cluster.
    """
    ring = Ring(max_distance)
    buckets_df = (
        _assign_buckets(fingerprints, ring, max_bucket_rows)
        .groupBy("bucket", "start")
        .agg(collect_list("fingerprint").alias("members"))
        .filter("size(members) > 1")
    )
    return buckets_df.mapInArrow(
        partial(_search_buckets, ring=ring), "source long, target long"
    )


def apply_chain_filter(
    differences: np.ndarray, starts: np.ndarray, chain_masks: np.ndarray, ring: Ring
) -> np.ndarray:
    """Return the indices of pairs whose partial chains stay within budget, using masks from ``build_chain_masks``."""
    candidates = np.arange(len(differences))
    for length in range(2, ring.segments):
        in_budget = np.bitwise_count(
            differences & chain_masks[length][starts]
        ) <= ring.budget(length)
        candidates = candidates[in_budget]
        differences = differences[in_budget]
        starts = starts[in_budget]
    return candidates


def build_chain_masks(ring: Ring) -> np.ndarray:
    """Build the unsigned bit mask of every chain shorter than the full ring, indexed by length and start."""
    indices = range(ring.segments)
    return np.array(
        [[ring.chain(start, length) for start in indices] for length in indices],
        np.int64,
    ).view(np.uint64)


def _assign_buckets(
    fingerprints: DataFrame, ring: Ring, max_bucket_rows: int
) -> DataFrame:
    """Assign fingerprints to buckets, splitting oversized ones.

    If a bucket is still oversized once the chain covers the full ring, its members differ in only a few pieces.
    """
    start_expr = f"explode(sequence(0, {ring.segments - 1})) AS start"
    df = fingerprints.selectExpr(
        "fingerprint", start_expr, "0L AS mask", "0 AS spent", "-1L AS varying"
    )
    df = _extend_chains(df, ring, 1)
    completed_dfs = []
    for length in range(2, ring.segments + 1):
        varying_bits = expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying")
        sizes_df = df.groupBy("bucket").agg(F.count("*").alias("size"), varying_bits)
        oversized_df = checkpoint_df(
            sizes_df.filter(col("size") > max_bucket_rows).drop("size")
        )
        if oversized_df.isEmpty():
            break
        joined_df = salted_join(df, oversized_df, "bucket", "left")
        completed_dfs.append(joined_df.filter("varying IS NULL").drop("varying"))
        df = _extend_chains(
            materialize_to_parquet(joined_df.filter("varying IS NOT NULL")),
            ring,
            length,
        )
    return reduce(lambda left, right: left.unionByName(right), completed_dfs, df)


def _extend_chains(df: DataFrame, ring: Ring, length: int) -> DataFrame:
    """Explode each row by chain extension, skipping those that need a mismatch in a piece constant in its bucket."""
    mismatch_counts = range(ring.budget(length - 1) + 1)
    extensions = [
        [ring.extensions(start, length, n) for n in mismatch_counts]
        for start in range(ring.segments)
    ]
    lookup = from_json(
        lit(json.dumps(extensions)),
        "array<array<array<struct<equal long, unequal array<long>>>>>",
    )
    return (
        df.select("*", inline(lookup[col("start")][col("spent")]))
        .filter("forall(unequal, piece -> (piece & varying) != 0)")
        .selectExpr(
            "fingerprint",
            "start",
            "mask | equal AS mask",
            "spent + size(unequal) AS spent",
        )
        .withColumn("bucket", expr("xxhash64(start, mask, fingerprint & mask)"))
    )


def _search_buckets(
    batches: Iterator[pa.RecordBatch], ring: Ring
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.list_value_length(batch["members"]).to_numpy()
        for rows in slice_by_size(sizes, _SEARCH_BATCH_SIZE):
            members = batch["members"][rows].flatten().to_numpy()
            distinct, nodes = np.unique(members, return_inverse=True)
            pairs = _find_close_pairs(
                members.view(np.uint64),
                sizes[rows],
                batch["start"][rows].to_numpy(),
                ring,
            )
            roots = distinct[
                find_local_roots(len(distinct), (nodes[pair] for pair in pairs))
            ]
            yield pa.record_batch(
                {
                    "source": roots[roots != distinct],
                    "target": distinct[roots != distinct],
                }
            )


def _find_close_pairs(
    members: np.ndarray, sizes: np.ndarray, starts: np.ndarray, ring: Ring
) -> Iterator[np.ndarray]:
    """Yield the indices of matching pairs in concatenated buckets, vectorised across buckets one offset at a time."""
    chain_masks = build_chain_masks(ring)
    starts = np.repeat(starts, sizes)
    bucket_ends = np.repeat(lengths_to_offsets(sizes)[1:], sizes)
    left_indices = np.arange(len(members))
    for offset in range(1, sizes.max()):
        left_indices = left_indices[left_indices + offset < bucket_ends[left_indices]]
        differences = members[left_indices] ^ members[left_indices + offset]
        candidates = apply_chain_filter(
            differences, starts[left_indices], chain_masks, ring
        )
        matches = left_indices[
            candidates[np.bitwise_count(differences[candidates]) <= ring.max_distance]
        ]
        yield np.stack([matches, matches + offset])
