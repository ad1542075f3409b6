"""Skew-tolerant join helpers for attaching aggregates to rows and joining on row content."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from spendlens.functions.shapes import alias_columns
from spendlens.session import checkpoint_df

MAX_BROADCAST_ROWS = 100_000
ROWS_PER_SALT = 1_000_000
CONTENT_KEY = ["_content_hash", "_content"]


def with_scalars(rows: DataFrame, single_row: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to ``rows``, evaluating it once as a scalar subquery."""
    scalars = single_row.selectExpr("struct(*)").scalar()
    return rows.withColumn("_scalars", scalars).selectExpr(*rows.columns, "_scalars.*")


def cross_join_aggregates(
    spark: SparkSession, single_rows: Iterable[DataFrame]
) -> DataFrame:
    """Combine several single-row aggregates into one row, evaluating them concurrently."""
    return reduce(with_scalars, single_rows, spark.range(1, numPartitions=1).select())


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join an aggregate with one row per key, in a form that adaptive query execution (AQE) can optimize.

    A direct join reuses the aggregate's shuffle, so Spark can neither see its final size nor split a hot key in
    ``rows``. Null-safe equality hashes different expressions, which forces a separate shuffle of the aggregate:
    Spark then broadcasts it if it is small at runtime, and otherwise splits the skewed partitions.
    """
    if not keys:
        return with_scalars(rows, lookup_df)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    lookup_df = lookup_df.withColumnsRenamed(key_aliases)
    join_conditions = [
        rows[key].eqNullSafe(lookup_df[alias]) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup_df, join_conditions, "left").drop(*key_aliases.values())


def join_lookup_by_date(
    rows: DataFrame, lookup_df: DataFrame, key: str, date: str
) -> DataFrame:
    """Left-join a table with one row per ``key`` and ``date``, using only ``key`` as the join key.

    This avoids reshuffling rows already partitioned by the key. Each key's lookup rows are collected into a map,
    so use it only where the date range bounds their number.
    """
    value_struct = struct(
        *(name for name in lookup_df.columns if name not in (key, date))
    )
    values_by_date = map_from_entries(collect_list(struct(date, value_struct)))
    non_null_df = lookup_df.filter(f"{key} IS NOT NULL AND {date} IS NOT NULL")
    date_maps_df = (
        non_null_df.repartition(key).groupBy(key).agg(values_by_date.alias("_calendar"))
    )
    return rows.join(date_maps_df, key, "left").select(
        *rows.columns, inline(array(col("_calendar")[col(date)]))
    )


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a checkpointed or stored table with at most ``MAX_BROADCAST_ROWS`` rows.

    AQE would also choose a broadcast join, but only after it has started shuffling the other side.
    """
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_ROWS
        else materialized_df
    )


def salted_join(
    rows: DataFrame, materialized_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join that handles hot keys in ``rows``, regardless of the session configuration.

    ``materialized_df`` is broadcast if its row count is small. Otherwise each hot key, including null, gets one salt
    per ``ROWS_PER_SALT`` output rows, and only the right-side rows matching a hot key are replicated.
    """
    if materialized_df.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(materialized_df), key, how)
    rows = checkpoint_df(rows)
    hot_keys_df = broadcast_if_small(_find_hot_keys(rows, materialized_df, key))
    num_salts = coalesce("_salts", lit(1))
    salted_df = join_lookup(rows, hot_keys_df, [key]).withColumn(
        "_salt", pmod(xxhash64(*rows.columns), num_salts)
    )
    replicated_df = materialized_df.join(hot_keys_df, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_keys(rows: DataFrame, materialized_df: DataFrame, key: str) -> DataFrame:
    """Return the keys that need multiple ``_salts`` because of a high row count or join fan-out."""
    left_counts_df = rows.groupBy(key).agg(count("*").alias("_rows"))
    key_counts_df = left_counts_df.join(
        materialized_df.groupBy(key).agg(count("*").alias("_partners")), key, "left"
    )
    num_salts = expr(
        f"least(_rows, ceil(_rows / {ROWS_PER_SALT} * coalesce(_partners, 1))) AS _salts"
    )
    return checkpoint_df(key_counts_df.select(key, num_salts).filter("_salts > 1"))


def repartition_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition with an explicit partition count so AQE does not coalesce small but compute-heavy partitions."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to ``rows``. Unlike a window, this does not need a whole group in one task."""
    return join_lookup(
        rows, rows.groupBy(*keys).agg(*alias_columns(**aggregates)), keys
    )


def with_content_key(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the ``CONTENT_KEY`` columns, which form a null-safe join key over all ``columns``.

    The hash does not affect which rows match; it lets the join's sort avoid comparing whole rows.
    """
    return rows.withColumns(
        dict(zip(CONTENT_KEY, (xxhash64(*columns), struct(*columns)), strict=True))
    )
