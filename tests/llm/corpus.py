"""Small test corpora. All text, including the low-quality samples, is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import product

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spendlens.session import create_literal_df

_SYLLABLES = "ba co di fe gu han ki lo mur né pa ri so tu ve wö".split()
WORDS = [
    "".join(parts) for count in (1, 2, 3) for parts in product(_SYLLABLES, repeat=count)
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score predicted fingerprint component_id component node row tokens seed position word bits size sources pattern"
    " place copies document draws start ids content payload label features part side count col judged_id n_bytes"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS ",
    "a\n\nB  \n c   d  e　 f\x1c \x85g \x00 h  ",
    "don't  I'LL 's we've, it's!? 'tis",
    "<|endoftext|> x<|endoftext|><|startoftext|>y <|ENDOFTEXT|>  <|endoftext",
    "Straße ΟΔΟΣ İstanbul é ́a ﬁn 漢字かな 😀👍🏽 12345 ３.14",
    "x\x01 |\x01 | \x01",
    "a" * 3001 + " " + "ab" * 700 + "!" * 257 + " " * 100,
]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    tokens = [
        rng.choice(WORDS[:16] if rng.random() < 0.3 else WORDS) for _ in range(words)
    ]
    return " ".join(
        word + ("." if index % 11 == 10 else "") for index, word in enumerate(tokens)
    )


def junk(seed: int, words: int) -> str:
    tokens = prose(seed, words).split()
    variants = [
        "### ".join(tokens),
        "!! ".join(tokens[:9] * 6).upper(),
        " | ".join(tokens),
        f"{tokens[1]} " * words,
    ]
    return variants[seed % len(variants)]


def replace_words_at(text: str, indices: Iterable[int]) -> str:
    target_indices = set(indices)
    return " ".join(
        f"other{index}" if index in target_indices else word
        for index, word in enumerate(text.split())
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns, plus one whose name needs quoting."""
    return df.select(
        "*", *(lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, "odd.name"])
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame from (doc_id, text) or (doc_id, text, source) rows, with conflicting columns."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    return with_conflicting_columns(
        create_literal_df(
            spark, padded_rows, "doc_id long, text string, source string"
        ).repartition(num_partitions)
    )


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def to_sorted_tuples(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order, for comparing multisets."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
