"""Idempotent writers for plain Parquet tables: a write is safe to retry, even after a partial failure.

Each table expects one writer at a time.
"""

from __future__ import annotations

import secrets
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, trunc
from pyspark.sql.types import StructType

from spendlens.operators.scaling.joins import CONTENT_KEY, with_content_key
from spendlens.period import ALL_TIME, Period
from spendlens.session import PARQUET_CODEC, create_literal_df, get_tuning_setting
from spendlens.sources.paths import exists, get_file_size, write_text_file
from spendlens.sources.tables import read_if_present

# Maps a deduplication key column to the arrival-time column whose value all duplicates of a row share.
ARRIVAL_COLUMNS = {"load_date": "load_date", "touchpoint_id": "received_at"}

# Partition start dates; `None` is the partition for rows with a null date.
Partitions = Collection[date | None]
CompletionTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table partitioned by the day, week or month of ``date_column``, with its files sorted by that column.

    Use it either as an append-only log written with ``append_new``, or as a table derived from such a log, with
    ``replace_partitions`` overwriting the affected partitions. ``grain`` defaults to the session setting.
    """

    spark: SparkSession
    path: str
    schema: str
    date_column: str
    grain: str | None = None

    def read(self, period: Period = ALL_TIME) -> DataFrame:
        """Read the rows in ``period``, pruning partitions outside it."""
        df = self._read_with_partition()
        if period.start is not None:
            df = df.filter(
                col(self._partition) >= self._partition_of(lit(period.start))
            )
        if period.end is not None:
            df = df.filter(col(self._partition) <= period.end)
        return period.restrict(df, self.date_column).drop(self._partition)

    def read_partitions(self, partitions: Partitions) -> DataFrame:
        """Read all rows in the given partitions."""
        partition_filter = col(self._partition).isin(
            [start for start in partitions if start is not None]
        )
        if None in partitions:
            partition_filter |= col(self._partition).isNull()
        return (
            self._read_with_partition().filter(partition_filter).drop(self._partition)
        )

    def partitions_of(self, df: DataFrame) -> Partitions:
        """Collect the distinct partitions of ``df``; the result size is bounded by its date range."""
        return [
            start
            for (start,) in df.select(self._partition_of(col(self.date_column)))
            .distinct()
            .collect()
        ]

    def append_new(
        self, df: DataFrame, dedup_columns: Sequence[str] | None = None
    ) -> Partitions:
        """Append the distinct rows that are not yet stored, matching on ``dedup_columns`` (default: all columns).

        Returns the partitions of all input rows, new or not, so that a retry also reruns the caller's downstream
        updates. Only those partitions are scanned for duplicates, since duplicates share the same date.
        """
        dedup_columns = dedup_columns or df.columns
        arrival = next(
            (
                col(ARRIVAL_COLUMNS[name])
                for name in dedup_columns
                if name in ARRIVAL_COLUMNS
            ),
            lit(0),
        )
        df = self._typed(df)
        partition = self._partition_of(col(self.date_column))
        # Collect the bounds as strings so that the driver's time zone cannot shift them.
        stats = (
            df.groupBy(partition)
            .agg(F.min(arrival).cast("string"), F.max(arrival).cast("string"))
            .collect()
        )
        partitions = [row[0] for row in stats]
        bounds = [bound for row in stats for bound in row[1:] if bound]
        # Late data can be weeks old, but duplicates share an arrival time, so Parquet statistics can skip other loads.
        arrival_filter = arrival.isNull() | arrival.between(
            min(bounds, default=None), max(bounds, default=None)
        )
        existing_df = with_content_key(
            self.read_partitions(partitions).filter(arrival_filter), dedup_columns
        )
        if existing_df.isEmpty():
            self._add(self._distinct_by_date(df))
        else:
            self.append(
                with_content_key(df.distinct(), dedup_columns).join(
                    existing_df, CONTENT_KEY, "left_anti"
                )
            )
        return partitions

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without checking for duplicates."""
        self._add(self._rebalanced(self._typed(df)))

    def replace_partitions(
        self, df: DataFrame, derive_columns: CompletionTransform | None = None
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged.

        ``derive_columns`` adds row-level derived columns just before the write, so they are not shuffled or sorted.
        """
        write_text_file(
            self.spark, self._rewrite_note, "A rewrite has begun and has not finished."
        )
        writer = self._writer(
            self._rebalanced(df if derive_columns else self._typed(df)), derive_columns
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )
        write_text_file(self.spark, self._rewrite_note, "")

    def is_intact(self) -> bool:
        """Return whether ``replace_partitions`` has run and its last run finished. If not, partitions may be missing."""
        return get_file_size(self.spark, self._rewrite_note) == 0

    @property
    def _rewrite_note(self) -> str:
        return f"{self.path}/_REWRITE"

    @cached_property
    def _grain(self) -> str:
        grain = self.grain or get_tuning_setting(
            self.spark, "spark.spendlens.partitionGrain"
        )
        if grain not in ("day", "week", "month"):
            raise ValueError(
                f"A partition spans a day, a week or a month, not {grain!r}"
            )
        return grain

    @property
    def _partition(self) -> str:
        return f"{self._grain}_start"

    def _add(self, partitioned_df: DataFrame) -> None:
        # Use a random attempt ID: Hadoop commits all finished tasks with the same ID, even those from a killed write.
        attempt_options = {
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31)
        }
        self._writer(partitioned_df).mode("append").options(**attempt_options).parquet(
            self.path
        )

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        # Rebalancing gives few files per partition and still spreads a very large partition over many tasks.
        return self._with_partition(df).hint("rebalance", self._partition)

    def _distinct_by_date(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` and cluster it by date in a single shuffle. A hash salt splits skewed dates."""
        salted_df = df.withColumns(
            {
                "_day": col(self.date_column).cast("date"),
                "_lot": F.hash(*df.columns) % 4096,
            }
        )
        return self._with_partition(
            salted_df.repartitionByRange("_day", "_lot").distinct().drop("_day", "_lot")
        )

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self._partition, self._partition_of(col(self.date_column)))

    def _writer(
        self,
        partitioned_df: DataFrame,
        derive_columns: CompletionTransform | None = None,
    ) -> DataFrameWriter:
        sorted_df = partitioned_df.sortWithinPartitions(
            self._partition, self.date_column
        )
        if derive_columns:
            sorted_df = _cast_to_schema(
                derive_columns(sorted_df), f"{self.schema}, {self._partition} date"
            )
        return sorted_df.write.option("compression", PARQUET_CODEC).partitionBy(
            self._partition
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        return _cast_to_schema(df, self.schema)

    def _partition_of(self, timestamp: Column) -> Column:
        day = timestamp.cast("date")
        return day if self._grain == "day" else trunc(day, self._grain)

    def _read_with_partition(self) -> DataFrame:
        df = read_or_empty(
            self.spark, self.path, f"{self.schema}, {self._partition} date"
        )
        # With a mismatched grain, deduplication would scan the wrong partitions and write duplicates.
        if df.columns[-1] != self._partition:
            raise ValueError(
                f"{self.path} is partitioned by {df.columns[-1]}, not by {self._partition}"
            )
        return df


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table with one current row per ``key``. Upsert cost scales with changed rows, not table size.

    Revisions are numbered consecutively from 0, and the latest revision of a key is its current row. Most are deltas
    with only the changed rows. Every ``fan_in``-th revision compacts the deltas since the previous compaction, and so
    on at each power of ``fan_in``. Write and read amplification are thus logarithmic, and readers compute which folders
    to open. Each revision is partitioned by ``bucket``, an expression over the key with bounded cardinality.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...]
    bucket: str
    fan_in: int = 8

    def publish(self, revision: int, changes_df: DataFrame) -> None:
        """Write a revision, overwriting any existing revision with the same number."""
        df = _cast_to_schema(changes_df, self.schema)
        if to_compact := [
            number
            for number in self._covering(revision)
            if number > revision - self._span(revision)
        ]:
            df = self._latest(
                df.withColumn("revision", lit(revision)).unionByName(
                    self._read(to_compact)
                )
            )
        bucketed_df = df.withColumn("bucket", expr(self.bucket)).hint(
            "rebalance", "bucket"
        )
        bucketed_df.write.mode("overwrite").partitionBy("bucket").parquet(
            self._folder(revision)
        )
        write_text_file(self.spark, f"{self._folder(revision)}/_PUBLISHED", "")

    def current(self) -> DataFrame:
        """Return the snapshot as of the last fully published revision."""
        return self._latest(self._read(self._covering(self._revision_count())))

    def before(self, revision: int, among: DataFrame) -> DataFrame:
        """Return the snapshot before ``revision``, semi-joined to ``among``. Only the matching buckets are read."""
        if revision == 0:
            return create_literal_df(self.spark, [], self.schema)
        buckets = [
            bucket for (bucket,) in among.selectExpr(self.bucket).distinct().collect()
        ]
        return self._latest(
            self._read(self._covering(revision), buckets).join(
                among, among.columns, "left_semi"
            )
        )

    def _span(self, revision: int) -> int:
        """Return the number of revisions compacted into ``revision``, including itself."""
        span = 1
        while (revision + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        return span

    def _covering(self, count: int) -> list[int]:
        """Return the revisions that together contain all changes from the first ``count`` revisions."""
        return (
            [count - 1, *self._covering(count - self._span(count - 1))] if count else []
        )

    def _revision_count(self) -> int:
        """Count published revisions by exponential search, which avoids listing the table directory."""

        def is_missing(revision: int) -> bool:
            return not exists(self.spark, f"{self._folder(revision)}/_PUBLISHED")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=is_missing)

    def _folder(self, revision: int) -> str:
        return f"{self.path}/revision={revision}"

    def _read(
        self, revisions: Sequence[int], buckets: Sequence[int] | None = None
    ) -> DataFrame:
        schema = f"{self.schema}, revision bigint"
        if not revisions:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(f"{schema}, bucket bigint").option(
            "basePath", self.path
        )
        df = reader.parquet(*map(self._folder, revisions))
        return (df if buckets is None else df.filter(col("bucket").isin(buckets))).drop(
            "bucket"
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in df.columns if name not in (*self.key, "revision")
        ]
        return df.groupBy(*self.key).agg(
            *(expr(f"max_by({name}, revision) AS {name}") for name in value_columns)
        )


def hash_bucket(column: str) -> str:
    """Return a hash ``bucket`` expression for a ``VersionedTable`` whose key has no date."""
    return f"pmod(xxhash64({column}), 16)"


def week_bucket(column: str) -> str:
    """Return a weekly ``bucket`` expression for a ``VersionedTable`` whose key includes a date."""
    return f"unix_date({column}) DIV 7"


def _cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    return df.selectExpr(
        *(f"CAST({name} AS {type_}) AS {name}" for name, type_ in types.items())
    )


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if it does not exist."""
    df = read_if_present(spark, path, schema)
    return create_literal_df(spark, [], schema) if df is None else df
