from __future__ import annotations

import base64
import hashlib
import shutil
import struct

import pyarrow as pa
import pytest
import zstandard

from spendlens.llm import jobs
from spendlens.llm.seekable import SeekableReader, SeekableWriter
from spendlens.llm.warc import (
    BundleLayout,
    fetch_records,
    read_archive,
    read_index,
    write_archive,
)
from spendlens.session import create_literal_df
from tests.llm.corpus import (
    prose,
    read_sample_rows,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import index_by_key

SMALL_LAYOUT = BundleLayout(frame_bytes=2_000, bundle_bytes=6_000)

# Synthetic test data, including the page body and URL that mimic WARC record headers.
PAGES = [
    *(
        (page_id, f"https://example.org/{page_id}", f"<p>{prose(page_id, 60)}</p>")
        for page_id in range(60)
    ),
    *(
        (page_id, f"https://example.org/{page_id}", "<p>déjà vu</p>")
        for page_id in range(60, 90)
    ),
    (90, None, None),
    (91, "", ""),
    (
        92,
        "https://example.org/é x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00",
    ),
    (93, "https://example.org/long", prose(93, 400_000)),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(
            spark, rows, "page_id long, url string, html string"
        ).repartition(3)
    )


def build_expected_records(rows):
    max_id_by_html = {
        html or "": page_id for page_id, _, html in sorted(rows, key=lambda row: row[0])
    }
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max_id_by_html[html or ""]
        type_and_reference = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_reference


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archive") / "with space"
    write_archive(make_pages_df(spark, PAGES), str(folder), layout=SMALL_LAYOUT)
    return folder


def test_round_trip(spark, archive):
    result_df = read_archive(spark, str(archive))
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert to_sorted_tuples(result_df.select(*columns)) == to_sorted_tuples(
        build_expected_records(PAGES)
    )
    by_page = index_by_key(result_df, "page_id")
    by_record = index_by_key(by_page.values(), "record_id")
    for page_id, _, html in PAGES:
        record = by_page[page_id]
        assert (
            by_record[record["refers_to_record_id"] or record["record_id"]]["payload"]
            == (html or "").encode()
        )
    assert by_page[90]["url"] == by_page[91]["url"] == "about:blank"
    assert (
        by_page[92]["url"] == "https://example.org/%C3%A9%20x%0D%0AWARC-Type:%20revisit"
    )


def test_standard_zstd_decoder_finds_records_at_indexed_offsets(spark, archive):
    index = read_index(spark, str(archive)).collect()
    assert len({row.bundle for row in index}) > 3 and any(
        row.frame and row.offset for row in index
    )
    for row in index:
        data = (archive / row.bundle).read_bytes()
        num_frames, _, magic = struct.unpack("<IBI", data[-9:])
        frame_sizes = [
            size
            for _, size, _ in struct.iter_unpack(
                "<III", data[-9 - 12 * num_frames : -9]
            )
        ]
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )
        header = (
            decompressed[sum(frame_sizes[: row.frame]) + row.offset :]
            .partition(b"\r\n\r\n")[0]
            .decode()
        )
        assert magic == 0x8F92EAB1 and sum(frame_sizes) == len(decompressed)
        assert (
            header.startswith("WARC/1.1\r\n")
            and f"WARC-Record-ID: <{row.record_id}>" in header
        )


def test_fetches_individual_records_by_id(spark, archive):
    requested_df = read_archive(spark, str(archive)).filter("page_id IN (7, 8, 61, 92)")
    assert to_sorted_tuples(
        fetch_records(requested_df, str(archive))
    ) == to_sorted_tuples(requested_df)


def test_ignores_orphan_files_from_failed_tasks(spark, archive):
    shutil.copy(
        next(archive.glob("bundles/*.zst")),
        archive / "bundles" / "lost-attempt.warc.zst",
    )
    assert read_archive(spark, str(archive)).count() == len(PAGES)


def test_write_fails_if_archive_exists(spark, archive):
    with pytest.raises(Exception, match="already exists"):
        write_archive(make_pages_df(spark, PAGES[:1]), str(archive))


def test_corruption_is_detected_and_isolated_to_its_frame():
    sink = pa.BufferOutputStream()
    writer = SeekableWriter(sink, frame_bytes=1, level=3)
    assert [writer.append(record) for record in (b"first record", b"second")] == [
        (0, 0),
        (1, 0),
    ]
    writer.finish()
    data = bytearray(sink.getvalue())
    # Flip one bit to deliberately corrupt the first frame.
    data[12] ^= 1
    reader = SeekableReader(pa.BufferReader(data))
    assert reader.frame(1) == b"second"
    with pytest.raises(ValueError, match="damaged"):
        reader.frame(0)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(data[:-1]))


def test_handles_small_payloads_null_ids_and_duplicate_rows(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (None, "u", "abc"), (3, "u", "other")]
    rows += [(3, "u", "abc"), (4, "u", "abc")] * 2
    write_archive(make_pages_df(spark, rows), str(tmp_path), min_revisit_bytes=3)
    result_df = read_archive(spark, str(tmp_path)).select(
        "page_id", "payload_bytes", "refers_to"
    )
    expected = [
        (1, 2, None),
        (2, 2, None),
        (None, 3, None),
        (3, 5, None),
        *[(3, 3, 4), (4, 3, None)] * 2,
    ]
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected)


def test_handles_empty_input(spark, tmp_path):
    assert write_archive(make_pages_df(spark, []), str(tmp_path)).isEmpty()
    assert read_archive(spark, str(tmp_path)).isEmpty()


def test_job_matches_reference_digests(spark, sample_dir):
    rows = [
        (row["page_id"], row["url"], row["html"])
        for row in read_sample_rows(sample_dir, "pages")
    ]
    assert to_sorted_tuples(jobs.archived_pages(spark, sample_dir)) == to_sorted_tuples(
        build_expected_records(rows)
    )
