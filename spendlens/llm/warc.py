"""Read and write WARC archives as seekable Zstandard bundles.

An archive is a directory. ``bundles/*.warc.zst`` hold the records, grouped into independent frames, with a seek table
at the end of each file. The Parquet table ``index`` maps every record id to its bundle, its frame and its offset
in that frame, so reading one record only requires decompressing one frame.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from spendlens.llm.batches import split_batches
from spendlens.llm.files import create_file, make_unique_path, open_file, qualify_path
from spendlens.llm.frames import repartition_by_file, text_or_empty, anti_join
from spendlens.llm.seekable import SeekableReader, SeekableWriter
from spendlens.llm.warc_records import build_record, parse_record
from spendlens.operators.scaling.joins import salted_join, repartition_by_keys
from spendlens.session import checkpoint_df

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record_id": pa.string(),
    }
)


@dataclass(frozen=True)
class BundleLayout:
    """Size and compression settings. Larger frames compress better; smaller ones make single-record reads cheaper."""

    frame_bytes: int = 1 << 20
    bundle_bytes: int = 256 << 20
    bundle_records: int = 200_000
    level: int = 3


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    layout: BundleLayout = BundleLayout(),
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new archive, and return its index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as
    a response and the others as revisit records. Duplicates are detected by digest, so HTML is never a grouping key.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. A row with a null id is always
    a response and is never referenced by a revisit. Duplicate rows are all written, with the same type and record id.
    A page larger than the frame size produces an oversized frame. Other columns are ignored, and empty input produces
    an archive with no bundles. The write fails if ``folder`` already contains an index.
    """
    folder = qualify_path(pages.sparkSession, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    # Records store a SHA-1 digest, but SHA-1 has known collisions, so deduplicate on SHA-256.
    pages = pages.withColumn("content", unhex(sha2("payload", 256)))
    revisits = checkpoint_df(
        _find_revisits(pages.where(length("payload") >= min_revisit_bytes))
    )
    responses = anti_join(pages, revisits.select("page_id", "content"))
    records = responses.unionByName(
        revisits.withColumn("payload", lit(b"")), allowMissingColumns=True
    )
    write_partition = partial(_write_bundles, folder=folder, date=date, layout=layout)
    records.drop("content").mapInArrow(
        write_partition, from_arrow_schema(INDEX_SCHEMA)
    ).write.parquet(f"{folder}/index")
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive's index of record locations, using ``INDEX_SCHEMA``."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{folder}/index")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Parse and validate all records, returning rows of ``RECORDS_SCHEMA``. Revisit records have a null payload."""
    bundles = repartition_by_file(
        checkpoint_df(read_index(spark, folder).select("bundle").distinct())
    )
    return bundles.mapInArrow(
        partial(_read_bundles, folder=qualify_path(spark, folder)),
        from_arrow_schema(RECORDS_SCHEMA),
    )


def fetch_records(
    lookup_keys: DataFrame, folder: str, key: str = "record_id"
) -> DataFrame:
    """Fetch records whose ``record_id`` or ``page_id`` is in ``lookup_keys``, reading only the frames they are in."""
    spark = lookup_keys.sparkSession
    locations = read_index(spark, folder).join(
        lookup_keys.select(key).distinct(), key, "semi"
    )
    locations = repartition_by_keys(locations, ["bundle"]).sortWithinPartitions(
        "bundle", "frame", "offset"
    )
    return locations.mapInArrow(
        partial(_read_indexed_records, folder=qualify_path(spark, folder)),
        from_arrow_schema(RECORDS_SCHEMA),
    )


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Return pages that duplicate the payload of a page with a larger id, omitting the payload column."""
    digests = checkpoint_df(
        pages.where("page_id IS NOT NULL").selectExpr(
            "page_id",
            "url",
            "content",
            "unhex(sha1(payload)) AS sha1",
            "length(payload) AS payload_bytes",
        )
    )
    canonical_pages = (
        digests.groupBy("content")
        .agg(F.max(struct("page_id", "url")).alias("last"), count("*").alias("copies"))
        .where("copies > 1")
        .selectExpr("content", "last.page_id AS refers_to", "last.url AS refers_to_url")
    )
    return salted_join(digests, checkpoint_df(canonical_pages), "content").where(
        "page_id < refers_to"
    )


def _write_bundles(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, layout: BundleLayout
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in split_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    for first_page in pages:
        yield _write_bundle(chain([first_page], pages), folder, date, layout)


def _write_bundle(
    pages: Iterator[dict[str, Any]], folder: str, date: str, layout: BundleLayout
) -> pa.RecordBatch:
    """Write pages to one bundle until it reaches its size or record limit, and return its index rows."""
    bundle = make_unique_path("bundles", ".warc.zst")
    index_rows = []
    with create_file(f"{folder}/{bundle}") as sink:
        writer = SeekableWriter(sink, layout.frame_bytes, layout.level)
        for page in pages:
            record_id, record = build_record(page, date)
            index_rows.append(
                (record_id, page["page_id"], bundle, *writer.append(record))
            )
            if (
                sink.tell() >= layout.bundle_bytes
                or len(index_rows) >= layout.bundle_records
            ):
                break
        writer.finish()
    return pa.record_batch(list(zip(*index_rows, strict=True)), INDEX_SCHEMA)


def _read_bundles(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for bundle in (name for batch in batches for name in batch["bundle"].to_pylist()):
        with open_file(f"{folder}/{bundle}") as source:
            reader = SeekableReader(source)
            for frame in map(reader.frame, range(len(reader))):
                records, offset = [], 0
                while offset < len(frame):
                    record, offset = parse_record(frame, offset)
                    records.append(record)
                yield pa.RecordBatch.from_pylist(records, RECORDS_SCHEMA)


def _read_indexed_records(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    locations = (location for batch in batches for location in batch.to_pylist())
    for bundle, bundle_locations in groupby(locations, itemgetter("bundle")):
        with open_file(f"{folder}/{bundle}") as source:
            reader = SeekableReader(source)
            for frame_index, frame_locations in groupby(
                bundle_locations, itemgetter("frame")
            ):
                frame = reader.frame(frame_index)
                records = [
                    parse_record(frame, location["offset"])[0]
                    for location in frame_locations
                ]
                yield pa.RecordBatch.from_pylist(records, RECORDS_SCHEMA)
