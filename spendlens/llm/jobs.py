"""Predefined jobs over a directory of corpus tables. Each job applies one operator to a whole table."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, crc32, expr, lower, lpad, size

from spendlens.llm.additive_model import AdditiveModel
from spendlens.llm.decontamination import build_contamination_report
from spendlens.llm.mixing import MixPlan, plan_mix, word_count
from spendlens.llm.neighbours import find_nearest_neighbours
from spendlens.llm.pii import detect_pii
from spendlens.llm.pii_spans import BASE_KINDS
from spendlens.llm.quality import score_documents, train_quality_model
from spendlens.llm.simhash import group_near_duplicates
from spendlens.llm.token_counts import count_tokens
from spendlens.llm.token_files import read_token_files, write_token_files
from spendlens.llm.tokenization import read_tokenizer
from spendlens.llm.warc import read_archive, write_archive
from spendlens.session import resolve_output_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
CONTEXT_TOKENS = 512

# Default mix: weights are assigned round-robin to sources sorted by name, targeting 150% of the total word count.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_REPEATS = 2

QUERY_ID_MODULUS = 20
NEIGHBOURS_PER_QUERY = 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of ids whose labels are held out to evaluate the classifier."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_default_quality_model(documents: DataFrame, data_dir: str) -> AdditiveModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return train_quality_model(documents, labels.filter(~is_held_out()))


def plan_default_mix(documents: DataFrame) -> MixPlan:
    """Plan the default mix for documents that each have a single ``source``."""
    return plan_mix(
        documents,
        array("source"),
        word_count(),
        lambda sources: dict(zip(sources, cycle(SOURCE_WEIGHTS))),
        MIX_VOLUME,
        MAX_REPEATS,
    )


def write_and_summarise_tokens(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, then read them back to return each document's start offset, token count and checksum."""
    spark = documents.sparkSession
    folder = resolve_output_dir(spark, output_dir, "token_ids")
    write_token_files(
        documents, folder, read_tokenizer(WORD_TOKENIZER, tokenizer_dir), EOS_TOKEN_ID
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = score_documents(
        documents, train_default_quality_model(documents, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages with deduplicated payloads, then read back the record metadata."""
    folder = resolve_output_dir(spark, output_dir, "archive")
    write_archive(read_corpus_table(spark, data_dir, "pages"), folder)
    return read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or near-exact benchmark passage, and count the matched items."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return (
        build_contamination_report(*tables)
        .withColumn("items", size("item_ids"))
        .drop("item_ids")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise PII per document: base span counts by kind, a base span digest, and all spans as ``kind:start:end``."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return detect_pii(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"CAST(size(filter(spans, span -> span.kind = '{kind}')) AS LONG) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({format_spans('filter(spans, span -> span.base)')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``CONTEXT_TOKENS``."""
    documents = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(documents, read_tokenizer(BYTE_TOKENIZER, tokenizer_dir))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and the words it adds to the default mix."""
    plan = plan_default_mix(read_corpus_table(spark, data_dir, "documents"))
    return (
        plan.draws(plan.sized, col("sources"))
        .join(broadcast(plan.targets), expr("document.sources[0] <=> source"))
        .selectExpr(
            "document.doc_id",
            "document.size",
            "source_size",
            "target",
            "copies * document.size AS taken",
        )
    )


def token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token files, then read back a per-document summary."""
    return write_and_summarise_tokens(
        read_corpus_table(spark, data_dir, "documents"), output_dir, tokenizer_dir
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours of each embedding whose id is divisible by ``QUERY_ID_MODULUS``, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(col("vec_id") % QUERY_ID_MODULUS == 0),
        embeddings,
        NEIGHBOURS_PER_QUERY,
    )
