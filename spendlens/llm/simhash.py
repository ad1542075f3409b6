"""Near-duplicate detection with 64-bit SimHash fingerprints.

Texts are lowercased (ASCII only) and split on ASCII whitespace. Every shingle of ``shingle_size`` words, joined by
spaces, is hashed with XXH64 (seed 42), including duplicates; a shorter text forms a single shingle. A fingerprint bit
is 1 if it is set in more than half of the hashes, so ties resolve to 0.

A text that is null or has no words gets fingerprint 0, which is matched like any other. Long texts are processed in
chunks without truncation. Empty input gives an empty result, and only ``doc_id`` and ``text`` are used for matching.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, min_by, struct, xxhash64
from xxhash import xxh64_intdigest

from spendlens.llm.batches import split_batches
from spendlens.llm.components import connected_components
from spendlens.llm.frames import select_id_and_text, small_arrow_batches, anti_join
from spendlens.llm.pigeonring import MAX_BUCKET_ROWS, find_hamming_edges
from spendlens.operators.scaling.joins import broadcast_if_small, salted_join
from spendlens.session import checkpoint_df

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_SEED = 42
_CHUNK_BYTES = 1 << 20
_WHITE_SPACE = re.compile(rb"\s|\Z")


def compute_simhash(text: bytes, shingle_size: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a UTF-8 text as a signed 64-bit integer."""
    bit_counts, n_hashes = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_size):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        n_hashes += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_hashes, bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def fingerprint_documents(
    documents: DataFrame, shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and the SimHash ``fingerprint`` (a long) for each row."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes = [
                compute_simhash(text, shingle_size)
                for text in batch["text"].cast(pa.large_binary()).to_pylist()
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": pa.array(hashes, pa.int64())}
            )

    return select_id_and_text(documents).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def group_near_duplicates(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest
    ``doc_id`` in the connected component. Texts are scanned once and never shuffled, and fingerprints are deduplicated
    before the search. ``max_bucket_rows`` controls how the search is partitioned and does not affect the result.

    Duplicate rows are preserved. Rows with a null id are clustered like any other; a component with only null ids has
    a null ``component_id``.
    """
    with small_arrow_batches(documents.sparkSession):
        fingerprints_df = checkpoint_df(fingerprint_documents(documents, shingle_size))
    distinct_df = checkpoint_df(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("copies")
        )
    )
    edges_df = find_hamming_edges(
        distinct_df.select("fingerprint"), max_distance, max_bucket_rows
    )
    components_df = broadcast_if_small(
        connected_components(edges_df).withColumnRenamed("node", "fingerprint")
    )
    duplicates_df = checkpoint_df(
        distinct_df.join(components_df, "fingerprint", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "first_id", "coalesce(component, fingerprint) AS component"
        )
    )
    min_ids_df = checkpoint_df(
        duplicates_df.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    labels_df = checkpoint_df(
        salted_join(duplicates_df, min_ids_df, "component").select(
            "fingerprint", "component_id"
        )
    )
    clustered_df = salted_join(fingerprints_df, labels_df, "fingerprint", "left")
    return clustered_df.selectExpr(
        "doc_id", "fingerprint", "coalesce(component_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate cluster, preserving all columns.

    Rows that share an id (including null) are kept if that id represents a cluster, and are deduplicated by text.
    """
    id_status_df = (
        group_near_duplicates(documents, shingle_size, max_distance)
        .groupBy(col("doc_id").alias("judged_id"))
        .agg(
            bool_or(expr("doc_id <=> component_id")).alias("heads"),
            count("*").alias("copies"),
        )
    )
    flagged_ids_df = checkpoint_df(id_status_df.filter("NOT heads OR copies > 1"))
    unique_df = anti_join(documents, flagged_ids_df.selectExpr("judged_id AS doc_id"))
    duplicate_ids_df = flagged_ids_df.filter("heads")
    if duplicate_ids_df.isEmpty():
        return unique_df
    packed_df = documents.select("doc_id", "text", struct("*").alias("row"))
    duplicate_rows_df = packed_df.join(
        broadcast_if_small(duplicate_ids_df), expr("doc_id <=> judged_id"), "semi"
    )
    min_hash_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    return unique_df.union(
        duplicate_rows_df.groupBy("doc_id", "text").agg(min_hash_row).select("row.*")
    )


def _iter_shingles(text: bytes, shingle_size: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles chunk by chunk to bound memory use. Trailing words carry over so shingles can span chunks."""
    words, n_words, position = [], 0, 0
    while position < len(text):
        end = _WHITE_SPACE.search(text, position + _CHUNK_BYTES).start()
        new_words = text[position:end].lower().split()
        words = words[max(0, len(words) - shingle_size + 1) :] + new_words
        n_words, position = n_words + len(new_words), end
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    if 0 < n_words < shingle_size:
        yield iter([b" ".join(words)])
