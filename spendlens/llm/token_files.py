"""Read and write a corpus as a single stream of token ids, stored in compact binary shards.

The folder contains ``shards/*.pfor``, each covering a range of documents, and a Parquet ``manifest`` table that lists
each shard with its start offset in the global token stream.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from spendlens.llm.batches import (
    WorkerLocal,
    slice_by_size,
    ragged_array,
    split_batches,
)
from spendlens.llm.files import create_file, make_unique_path, open_file, qualify_path
from spendlens.llm.frames import (
    repartition_by_file,
    select_id_and_text,
    small_arrow_batches,
)
from spendlens.llm.token_shards import ShardReader, ShardWriter
from spendlens.llm.tokenization import TextEncoder

_READ_BATCH_TOKENS = 1 << 20


@dataclass(frozen=True)
class ShardLayout:
    """Block encoding and sharding options. These affect only the physical layout, not the data read back."""

    # Percentage of a block's token ids that must fit in its bit width.
    percentile: float = 90.0
    # Roll over to a new shard after reaching this many tokens.
    shard_tokens: int = 1 << 27
    # Approximate maximum number of documents sorted and encoded per task.
    task_documents: int = 100_000

    def __post_init__(self) -> None:
        if not 0 < self.percentile <= 100:
            raise ValueError("percentile must be above 0 and at most 100.")


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_json: str,
    end_id: int,
    layout: ShardLayout = ShardLayout(),
) -> DataFrame:
    """Write each full text's token ids, followed by ``end_id``, in ascending ``doc_id`` order and return the manifest.

    Texts are range-partitioned by ``doc_id`` in a single shuffle. Null or empty text is written as just ``end_id``.
    Null ids sort first, and rows with duplicate ids are all written, ordered by text. Other columns are ignored, and
    empty input gives an empty manifest. Fails if the folder already contains a manifest.
    """
    spark = documents.sparkSession
    folder = qualify_path(spark, folder)
    encoder = WorkerLocal(spark, TextEncoder, tokenizer_json)
    write_partition = partial(
        _write_shards, folder=folder, encoder=encoder, end_id=end_id, layout=layout
    )
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        ceil(documents.count() / layout.task_documents),
    )
    shards_df = (
        _repartition_by_id_range(select_id_and_text(documents), n_partitions)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            write_partition,
            "id_range long, serial long, shard string, documents long, tokens long",
        )
    )
    # This unpartitioned window is the only step that spans all ranges, and it has just one row per shard.
    preceding_window = Window.orderBy("id_range", "serial").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start_offset = zeroifnull(F.sum("tokens").over(preceding_window)).alias("start")
    with small_arrow_batches(spark):
        shards_df.select("shard", "documents", "tokens", start_offset).write.parquet(
            f"{folder}/manifest"
        )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per ``shard``, with its ``documents`` and ``tokens`` counts and global token offset ``start``."""
    return spark.read.schema(
        "shard string, documents long, tokens long, start long"
    ).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset, ``n_tokens`` and ``ids`` (little-endian uint32 bytes)."""
    read_partition = partial(_read_shards, folder=qualify_path(spark, folder))
    shards_df = repartition_by_file(read_manifest(spark, folder))
    return shards_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _repartition_by_id_range(df: DataFrame, n_partitions: int) -> DataFrame:
    """Range-partition by ``doc_id``, nulls first. ``repartitionByRange`` would rescan all texts just to sample ids."""
    bounds = df.approxQuantile(
        "doc_id", [i / n_partitions for i in range(n_partitions)], 0.1 / n_partitions
    )[1:]
    bucketizer = Bucketizer(
        splits=[-inf, *sorted(set(bounds or [0.0])), inf],
        inputCol="doc_id",
        outputCol="id_range",
    )
    return (
        bucketizer.transform(df)
        .repartitionById(n_partitions, zeroifnull("id_range").cast("int"))
        .drop("id_range")
    )


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: WorkerLocal[TextEncoder],
    end_id: int,
    layout: ShardLayout,
) -> Iterator[pa.RecordBatch]:
    batches = split_batches(batches)
    for shard_index, first_batch in enumerate(batches):
        shard_path = make_unique_path("shards", ".pfor")
        with create_file(f"{folder}/{shard_path}") as sink:
            writer = ShardWriter(sink, layout.percentile)
            for batch in chain([first_batch], batches):
                token_ids, offsets = encoder.get().encode(batch["text"])
                # Copy the document ids: a view would keep the batch's texts in memory until the shard is closed.
                doc_ids = pa.concat_arrays([batch["doc_id"]])
                writer.append(
                    doc_ids,
                    np.insert(token_ids, offsets[1:], end_id),
                    np.diff(offsets) + 1,
                )
                if writer.tokens >= layout.shard_tokens:
                    break
            writer.finish()
        shard_info = {
            "id_range": TaskContext.get().partitionId(),
            "serial": shard_index,
            "shard": shard_path,
        }
        yield pa.RecordBatch.from_pylist(
            [shard_info | {"documents": writer.documents, "tokens": writer.tokens}]
        )


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with open_file(f"{folder}/{entry['shard']}") as source:
            reader = ShardReader(source)
            for doc_slice in slice_by_size(np.diff(reader.offsets), _READ_BATCH_TOKENS):
                offsets = reader.offsets[doc_slice.start : doc_slice.stop + 1]
                token_ids = reader.read(offsets[0], offsets[-1]).astype(
                    "<u4", copy=False
                )
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[doc_slice],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": ragged_array(
                            pa.large_binary(), token_ids, 4 * (offsets - offsets[0])
                        ).cast(pa.binary()),
                    }
                )
