"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit

from spendlens.llm.batches import SLICE_BYTES
from spendlens.llm.sieve import SIEVE_CAPACITY, BloomFilter
from spendlens.operators.scaling.joins import MAX_BROADCAST_ROWS

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def anti_join(df: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Null-safe anti join of ``df`` on all columns of ``exclusions``, which should already be materialized.

    A small exclusion table is broadcast. For a larger one, a Bloom filter is built on its first column (an id) and only
    possible matches are shuffled for the exact join; this scans ``df`` twice. A full shuffle is used only when the
    table would saturate the Bloom filter. All three strategies return the same result.
    """
    count, (key, key_type) = exclusions.count(), exclusions.dtypes[0]
    condition = expr(
        " AND ".join(f"kept.{name} <=> unwanted.{name}" for name in exclusions.columns)
    )
    df, exclusions = df.alias("kept"), exclusions.alias("unwanted")
    if count <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(exclusions), condition, "anti")
    if count > SIEVE_CAPACITY:
        return df.join(exclusions, condition, "anti")
    bloom = BloomFilter(exclusions, f"xxhash64({key})")
    key_hash = f"xxhash64(TRY_CAST(kept.{key} AS {key_type}))"
    return bloom.ruled_out(df, key_hash).union(
        bloom.possible(df, key_hash).join(exclusions, condition, "anti")
    )


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition a materialized file list into as many partitions as rows, since each file is expensive to process."""
    return files.repartition(max(1, files.count()))


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to about ``SLICE_BYTES``, restoring the previous setting on exit.

    Each task holds several off-heap copies of its batch and only processes one slice at a time anyway.
    """
    previous_limit = spark.conf.get(ARROW_BATCH_BYTES)
    spark.conf.set(ARROW_BATCH_BYTES, SLICE_BYTES)
    try:
        yield
    finally:
        spark.conf.set(ARROW_BATCH_BYTES, previous_limit)
