"""Exact nearest neighbour search by inner product, implemented as a block matrix join.

Queries and candidates are hash-partitioned into blocks by id, so duplicate vectors do not cause skew. Each pair of
blocks forms a tile of bounded size, which is searched using int8 codes with error bounds. The bounds are guaranteed,
so the result matches a brute-force search.

Candidates are shuffled once, and each candidate block is written to a file in the shared directory. Each task searches
one query block against a group of these files (a strip) and emits only the top ``k`` per query. The partial results
from all strips are then merged using heaps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, size, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from spendlens.llm.files import create_file, make_unique_path, open_file, qualify_path
from spendlens.llm.neighbour_tiles import TopKHeap, TileSearch
from spendlens.session import resolve_output_dir, materialize_to_parquet

BLOCK_VALUES = 1 << 22
# Longer strips reduce query replication but increase the work to redo when a task fails.
TILES_PER_STRIP = 256
NEIGHBOURS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)
_PARTIAL_TOP_K_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)
# Approximate memory footprint of one heap entry, measured in vector elements.
_VALUES_PER_HEAP_ENTRY = 32
_ROWS_PER_BATCH = 10_000


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's ``k`` nearest candidates (or all, if there are fewer) as ``NEIGHBOURS_SCHEMA`` rows.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Scores are double-precision inner
    products, with ties broken by the smaller id. Each block holds about ``block_values`` values, which bounds task
    memory without affecting the result.

    Rows are skipped if the id is null or the vector is null, empty, all zeros, or contains a null or non-finite value.
    Only vectors of the same dimension are compared. Rows are deduplicated by id, keeping the lexicographically
    smallest vector. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    n_query_blocks = _block_count(
        queries, col("dimensions") + _VALUES_PER_HEAP_ENTRY * k, block_values
    )
    min_strips = math.ceil(
        queries.sparkSession.sparkContext.defaultParallelism / n_query_blocks
    )
    n_candidate_blocks = max(
        _block_count(candidates, col("dimensions"), block_values), min_strips
    )
    n_strips = max(math.ceil(n_candidate_blocks / TILES_PER_STRIP), min_strips)
    files = _write_blocks(candidates, n_candidate_blocks)

    def group_by_task(df: DataFrame, query_block: Column, strip: Column) -> GroupedData:
        # Partition explicitly, or AQE would coalesce these small but compute-heavy partitions into too few tasks.
        assigned = df.select(
            "*", query_block.alias("query_block"), strip.alias("strip")
        )
        with_task_id = assigned.withColumn(
            "task", col("query_block") * n_strips + col("strip")
        )
        return with_task_id.repartitionById(n_query_blocks * n_strips, "task").groupBy(
            "task", "dimensions"
        )

    return (
        group_by_task(queries, _block_id(n_query_blocks), _explode_range(n_strips))
        .cogroup(
            group_by_task(
                files, _explode_range(n_query_blocks), col("block") % n_strips
            )
        )
        .applyInArrow(
            lambda left, right: _search_blocks(left, right, k, exclude_self),
            from_arrow_schema(_PARTIAL_TOP_K_SCHEMA),
        )
        .repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(
            partial(_merge_partial_top_k, k=k), from_arrow_schema(NEIGHBOURS_SCHEMA)
        )
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    dtype = (
        "array<float>"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    all_finite = (
        "forall(embedding, value -> coalesce(abs(value) < double('inf'), false))"
    )
    return (
        vectors.select(col("vec_id").cast("long"), col("embedding").cast(dtype))
        .where(
            f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, value -> value != 0)"
        )
        .withColumn("dimensions", size("embedding"))
    )


def _block_count(vectors: DataFrame, values: Column, block_values: int) -> int:
    return math.ceil((vectors.agg(F.sum(values)).first()[0] or 1) / block_values)


def _block_id(n_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _write_blocks(vectors: DataFrame, n_blocks: int) -> DataFrame:
    """Write one Arrow file per (``dimensions``, ``block``) group and return each file's ``location``."""
    spark = vectors.sparkSession
    folder = qualify_path(spark, resolve_output_dir(spark, None, "vector-blocks"))

    def write_block(block: pa.Table) -> pa.Table:
        location = f"{folder}/{make_unique_path('blocks', '.arrow')}"
        with create_file(location) as sink, pa.ipc.new_file(
            sink, block.schema
        ) as writer:
            writer.write_table(block)
        return block.select(["dimensions", "block"])[:1].append_column(
            "location", [[location]]
        )

    grouped = vectors.withColumn("block", _block_id(n_blocks)).groupBy(
        "dimensions", "block"
    )
    return materialize_to_parquet(
        grouped.applyInArrow(write_block, "dimensions int, block int, location string")
    )


def _search_blocks(
    queries: pa.Table, files: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    if not queries.num_rows or not files.num_rows:
        return _PARTIAL_TOP_K_SCHEMA.empty_table()
    query_ids, vectors = _block_to_matrix(queries)
    search = TileSearch(query_ids, vectors, k, exclude_self)
    for location in files["location"].to_pylist():
        with open_file(location) as source:
            search.meet(*_block_to_matrix(pa.ipc.open_file(source).read_all()))
    vec_ids, scores = zip(*(heap.in_order() for heap in search.nearest), strict=True)
    return pa.table(
        [query_ids, list(vec_ids), list(scores)], schema=_PARTIAL_TOP_K_SCHEMA
    )


def _block_to_matrix(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's unique ids in ascending order and a matrix with one vector per id."""
    ids = block["vec_id"].to_numpy()
    vectors = (
        block["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    )
    unique_ids, row_indices = np.unique(ids, return_index=True)
    if len(unique_ids) < len(ids):
        order = np.lexsort([*vectors.T[::-1], ids])
        row_indices = order[np.searchsorted(ids[order], unique_ids)]
    return unique_ids, vectors[row_indices]


def _merge_partial_top_k(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    ranked = _rank_neighbours(
        (row for batch in batches for row in batch.to_pylist()), k
    )
    while rows := list(islice(ranked, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*rows, strict=True)), NEIGHBOURS_SCHEMA)


def _rank_neighbours(
    partial_results: Iterator[dict], k: int
) -> Iterator[tuple[int, int, int, float]]:
    """Merge each query's partial results in a single heap and yield its ranked neighbours."""
    for query_id, query_results in groupby(partial_results, itemgetter("query_id")):
        heap = TopKHeap(k)
        for result in query_results:
            heap.offer(result["vec_ids"], result["scores"])
        for rank, (vec_id, score) in enumerate(zip(*heap.in_order(), strict=True), 1):
            yield query_id, rank, vec_id, score
