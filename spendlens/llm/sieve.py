"""A Bloom filter built from Spark SQL functions, used to filter out most non-matching rows before a shuffle.

The filter is stored as one row per non-zero 64-bit word, so it has at most 2 ** 21 rows regardless of the key count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr

_ADDRESS_BITS = 21
# At this many keys, the false positive rate is about 1/6.
SIEVE_CAPACITY = 16 << _ADDRESS_BITS


class BloomFilter:
    """Bloom filter over row keys. ``hash_expr`` must be a SQL expression for a well-mixed 64-bit hash of the key."""

    def __init__(self, df: DataFrame, hash_expr: str) -> None:
        words_df = df.groupBy(expr(_word_index_expr(hash_expr)).alias("word")).agg(
            bit_or(expr(_bit_mask_expr(hash_expr))).alias("bits")
        )
        self._words = broadcast(words_df).alias("sieve")

    def possible(self, df: DataFrame, hash_expr: str) -> DataFrame:
        """Return the rows whose key might be in the filter: all true matches plus some false positives."""
        return self._sift(df, hash_expr, "semi")

    def ruled_out(self, df: DataFrame, hash_expr: str) -> DataFrame:
        """Return the rows whose key is definitely not in the filter (the complement of ``possible``)."""
        return self._sift(df, hash_expr, "anti")

    def _sift(self, df: DataFrame, hash_expr: str, how: str) -> DataFrame:
        all_bits_set = expr(
            f"({_word_index_expr(hash_expr)}) = sieve.word AND (({_bit_mask_expr(hash_expr)}) & ~sieve.bits) = 0"
        )
        return df.join(self._words, all_bits_set, how)


def _word_index_expr(hash_expr: str) -> str:
    return f"{hash_expr} & {2**_ADDRESS_BITS - 1}"


def _bit_mask_expr(hash_expr: str) -> str:
    return " | ".join(
        f"shiftleft(1L, CAST(shiftright({hash_expr}, {shift}) & 63 AS INT))"
        for shift in (32, 40, 48)
    )
