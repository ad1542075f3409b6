"""Pipeline that converts raw documents into token files for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except the
last preserves the schema of ``docs``. Null text is treated as an empty string throughout, and empty input produces
empty output. See each operator for how it handles null ids, ties and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from spendlens.llm.decontamination import drop_contaminated
from spendlens.llm.jobs import (
    read_corpus_table,
    plan_default_mix,
    train_default_quality_model,
    write_and_summarise_tokens,
)
from spendlens.llm.quality import filter_by_quality
from spendlens.llm.simhash import drop_near_duplicates
from spendlens.session import resolve_output_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``. Without labels, keep all rows."""
    return filter_by_quality(docs, train_default_quality_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping exactly one row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Rows sharing an id are dropped together."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the default source mix, emitting each row 0, 1 or 2 times. Null is treated as a separate source."""
    return plan_default_mix(docs).mixed(docs, array("source"))


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to the shared directory and return each row's position in them. Duplicate rows are kept."""
    return write_and_summarise_tokens(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_id_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output as Parquet to the shared directory."""
    output_dir = resolve_output_dir(spark, None, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
