from __future__ import annotations

import shutil
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from spendlens.llm import batches, jobs
from spendlens.llm.batches import lengths_to_offsets
from spendlens.llm.jobs import WORD_TOKENIZER
from spendlens.llm.patched_blocks import decode_blocks, encode_blocks
from spendlens.llm.token_files import ShardLayout, read_token_files, write_token_files
from spendlens.llm.token_shards import ShardReader, ShardWriter
from spendlens.llm.tokenization import read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_rows,
    to_sorted_tuples,
)


def build_expected_stream(rows):
    tokenizer = Tokenizer.from_str(read_tokenizer(WORD_TOKENIZER))
    start = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        yield doc_id, start, len(ids), ids.tobytes()
        start += len(ids)


def test_encoded_block_has_expected_byte_layout():
    values = 1000 + np.arange(256, dtype=np.uint32) % 4
    values[[5, 200]] = 1000 + 0x404, 1000 + 0x12
    data, sizes = encode_blocks(values, 90)
    assert sizes.tolist() == [8 + 64 + 8]
    assert data[:8].tolist() == [0xE8, 0x03, 0, 0, 2, 2, 2, 0]
    assert data[8:10].tolist() == [0b11100100, 0b11100000]
    assert data[72:].tolist() == [5, 200, 0x01, 0x04, 0x01, 0x00, 0, 0]


@pytest.mark.parametrize("percentile", [0.1, 50, 90, 100])
def test_blocks_round_trip_at_every_bit_width(percentile):
    rng = np.random.default_rng(0)
    blocks = np.array(
        [rng.integers(2**bit_width, size=256) for bit_width in range(33)] * 2
        + [np.full(256, 2**32 - 1)]
    )
    blocks[:33, ::37] = rng.integers(2**32, size=(33, 7))
    data, sizes = encode_blocks(blocks.ravel(), percentile)
    assert np.array_equal(
        decode_blocks(data.tobytes(), lengths_to_offsets(sizes)[:-1]), blocks.ravel()
    )


def test_rare_outliers_do_not_increase_block_bit_width():
    values = np.random.default_rng(0).integers(500, 516, size=256 * 20)
    values[::50] = 49_000
    assert 2 * len(encode_blocks(values, 90)[0]) < len(encode_blocks(values, 100)[0])


def test_shard_reader_supports_random_access():
    ids = np.random.default_rng(0).integers(50_000, size=1000, dtype=np.uint32)
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, 90)
    writer.append(pa.array([None, 4], pa.int64()), ids[:100], np.array([1, 99]))
    writer.append(pa.array([7]), ids[100:], np.array([900]))
    writer.finish()
    reader = ShardReader(pa.BufferReader(shard_buffer := sink.getvalue()))
    assert (reader.doc_ids.to_pylist(), reader.offsets.tolist()) == (
        [None, 4, 7],
        [0, 1, 100, 1000],
    )
    for start, stop in [
        (0, 1000),
        (0, 0),
        (255, 257),
        (256, 512),
        (999, 1000),
        (1000, 1000),
    ]:
        assert np.array_equal(reader.read(start, stop), ids[start:stop])
    with pytest.raises(IndexError):
        reader.read(0, 1001)
    with pytest.raises(ValueError, match="footer"):
        ShardReader(pa.BufferReader(shard_buffer[:-1]))


def test_multi_shard_round_trip_with_edge_case_rows_and_orphan_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "SLICE_BYTES", 500)
    rows = [(7 * index % 101 + 20, prose(index, index)) for index in range(101)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, -5),
        (None, "b"),
        (None, "a"),
        (15, "z"),
        (15, "y"),
        (15, "z"),
    ]
    rows += [(16, prose(1, 100_000))]
    layout = ShardLayout(shard_tokens=600)
    manifest_df = write_token_files(
        documents(spark, rows), str(tmp_path), read_tokenizer(WORD_TOKENIZER), 2, layout
    )
    assert manifest_df.count() > 16
    shutil.copy(
        next(tmp_path.glob("shards/*.pfor")), tmp_path / "shards" / "lost-attempt.pfor"
    )
    assert to_sorted_tuples(read_token_files(spark, str(tmp_path))) == to_sorted_tuples(
        build_expected_stream(rows)
    )


def test_task_count_scales_with_corpus_size(spark, tmp_path):
    rows = [(doc_id, prose(doc_id, 5)) for doc_id in range(200)]
    layout = ShardLayout(task_documents=10)
    manifest_df = write_token_files(
        documents(spark, rows), str(tmp_path), read_tokenizer(WORD_TOKENIZER), 2, layout
    )
    assert manifest_df.count() == 20
    assert to_sorted_tuples(read_token_files(spark, str(tmp_path))) == to_sorted_tuples(
        build_expected_stream(rows)
    )


@pytest.mark.parametrize(
    "ids", [[None] * 3, [5] * 20, [-(2**63), *range(2**53 - 20, 2**53 + 20), 2**63 - 1]]
)
def test_sort_order_holds_for_null_duplicate_and_extreme_ids(spark, tmp_path, ids):
    rows = [(doc_id, prose(index, 3)) for index, doc_id in enumerate(ids)]
    write_token_files(
        documents(spark, rows), str(tmp_path), read_tokenizer(WORD_TOKENIZER), 2
    )
    assert to_sorted_tuples(read_token_files(spark, str(tmp_path))) == to_sorted_tuples(
        build_expected_stream(rows)
    )


def test_handles_empty_input(spark, tmp_path):
    assert jobs.write_and_summarise_tokens(
        documents(spark, []), str(tmp_path)
    ).isEmpty()


def test_job_matches_reference_tokenizer(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    expected = [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in build_expected_stream(rows)
    ]
    assert to_sorted_tuples(jobs.token_ids(spark, sample_dir)) == to_sorted_tuples(
        expected
    )
