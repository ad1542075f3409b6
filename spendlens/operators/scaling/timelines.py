"""Skew-tolerant window functions over per-key timelines, where one key may hold a third of all rows.

A regular window sends all of a key's rows to one task. This works for nearly all keys: their rows are shuffled once,
and duplicates, which are adjacent after the sort, are dropped in the same pass.

The few hot keys are handled separately. Their duplicates are merged before any shuffle, and a distributed sort splits
them into small slices regardless of skew in time. One summary row per slice provides the cross-slice state: timeline
totals, the sums of preceding slices and the first value of the next slice. Both paths give the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from math import isqrt
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    first,
    lag,
    lead,
    min_by,
    struct,
    xxhash64,
    zeroifnull,
)

from spendlens.operators.scaling.joins import repartition_by_keys
from spendlens.session import checkpoint_df, get_tuning_setting

# Caps the broadcast list of hot keys. Any key excluded by the cap holds under 1/20,000 of all rows.
MAX_HOT_KEYS = 20_000

_SLICE_COLUMN = "_slice"


class TimelineFunction(Protocol):
    """A window function that can be computed from per-slice partial aggregates."""

    def over(self, window: WindowSpec) -> Column:
        """Evaluate the function over a ``window`` that covers the whole timeline."""

    def summarise(self, sort_key: Column) -> Column:
        """Return the partial aggregate of this slice that other slices depend on."""

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Compute this slice's carry-over value from the slice summaries."""

    def finish(self, carry_over: Column, window: WindowSpec) -> Column:
        """Compute the final result from ``carry_over`` and a ``window`` that covers one slice."""


@dataclass(frozen=True, eq=False)
class Total:
    """An aggregate of ``value`` over the whole timeline. ``combine`` must support re-aggregation: sum, min or max."""

    value: Column
    combine: Callable[[Column], Column] = F.sum

    def over(self, window: WindowSpec) -> Column:
        return self.carry(self.value, window)

    def summarise(self, sort_key: Column) -> Column:
        return self.combine(self.value)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return self.combine(summary).over(
            summary_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )

    def finish(self, carry_over: Column, window: WindowSpec) -> Column:
        return carry_over


@dataclass(frozen=True, eq=False)
class First:
    """The ``value`` of the timeline's first row."""

    value: Column

    def over(self, window: WindowSpec) -> Column:
        return self.carry(self.value, window)

    def summarise(self, sort_key: Column) -> Column:
        return min_by(self.value, sort_key)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return first(summary).over(
            summary_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )

    def finish(self, carry_over: Column, window: WindowSpec) -> Column:
        return carry_over


@dataclass(frozen=True, eq=False)
class RunningSum:
    """The cumulative sum of ``value`` from the start of the timeline through the current row."""

    value: Column

    def over(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def summarise(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def finish(self, carry_over: Column, window: WindowSpec) -> Column:
        return self.over(window) + zeroifnull(carry_over)


@dataclass(frozen=True, eq=False)
class Next:
    """The ``value`` of the following row; null at the end of the timeline. ``value`` itself must not be null."""

    value: Column

    def over(self, window: WindowSpec) -> Column:
        return lead(self.value).over(window)

    def summarise(self, sort_key: Column) -> Column:
        return min_by(self.value, sort_key)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return lead(summary).over(summary_window)

    def finish(self, carry_over: Column, window: WindowSpec) -> Column:
        return coalesce(self.over(window), carry_over)


@dataclass(frozen=True)
class Timelines:
    """Timelines partitioned by the non-null ``key`` and ordered by the non-null ``time``, then by ``row_id``.

    Rows with the same ``row_id`` must be exact duplicates. A key is hot if its row count exceeds ``heavy_key_rows``,
    which defaults to the session setting.
    """

    key: str
    time: str
    row_id: str
    heavy_key_rows: int | None = None

    def annotate(
        self, df: DataFrame, *steps: Mapping[str, TimelineFunction]
    ) -> DataFrame:
        """Deduplicate ``df`` and add a column for each named function. A step may use columns from earlier steps.

        ``df`` is scanned up to three times, so pass a stored table with only the required columns.
        """
        spark = df.sparkSession
        hot_key_threshold = self.heavy_key_rows or int(
            get_tuning_setting(spark, "spark.spendlens.heavyKeyRows")
        )
        key_counts_df = (
            df.groupBy(self.key).count().filter(col("count") > hot_key_threshold)
        )
        hot_keys_arrow = (
            key_counts_df.orderBy(desc("count")).limit(MAX_HOT_KEYS).toArrow()
        )
        if hot_keys_arrow.num_rows == 0:
            return self._annotate_whole(df, steps)

        hot_keys_df = broadcast(
            spark.createDataFrame(hot_keys_arrow, key_counts_df.schema)
        )
        regular_df, skewed_df = (
            df.join(hot_keys_df, self.key, how) for how in ("left_anti", "left_semi")
        )
        # The square root keeps both the rows per slice and the slices per key small.
        sliced_df = self._sliced(
            skewed_df, slice_rows=isqrt(hot_keys_arrow["count"][0].as_py())
        )
        return self._annotate_whole(regular_df, steps).unionByName(
            self._annotate_sliced(sliced_df, steps)
        )

    def _sliced(self, df: DataFrame, slice_rows: int) -> DataFrame:
        """Deduplicate ``df`` and assign slice IDs that increase along each timeline.

        The result is checkpointed because recomputing the sort could produce different partition boundaries.
        """
        sorted_df = df.distinct().orderBy(self.key, self.time, self.row_id)
        return checkpoint_df(
            sorted_df.withColumn(
                _SLICE_COLUMN, expr(f"monotonically_increasing_id() DIV {slice_rows}")
            )
        )

    def _annotate_whole(
        self, df: DataFrame, steps: tuple[Mapping[str, TimelineFunction], ...]
    ) -> DataFrame:
        # Spark speeds up sorts with an 8-byte prefix of the first column. IDs often share that prefix; hashes do not.
        timeline_window = Window.partitionBy("_key_hash", self.key).orderBy(
            self.time, self.row_id
        )
        df = (
            df.withColumn("_key_hash", xxhash64(self.key))
            .withColumn("_previous_id", lag(self.row_id).over(timeline_window))
            .filter(f"_previous_id IS DISTINCT FROM {self.row_id}")
        )
        for functions in steps:
            df = df.withColumns(
                {
                    name: function.over(timeline_window)
                    for name, function in functions.items()
                }
            )
        return df.drop("_key_hash", "_previous_id")

    def _annotate_sliced(
        self, df: DataFrame, steps: tuple[Mapping[str, TimelineFunction], ...]
    ) -> DataFrame:
        sort_key = struct(self.time, self.row_id)
        summary_window = Window.partitionBy(self.key).orderBy(_SLICE_COLUMN)
        slice_window = Window.partitionBy(_SLICE_COLUMN, self.key).orderBy(
            self.time, self.row_id
        )
        for functions in steps:
            carry_over_df = (
                df.groupBy(_SLICE_COLUMN, self.key)
                .agg(
                    *(
                        function.summarise(sort_key).alias(name)
                        for name, function in functions.items()
                    )
                )
                .withColumns(
                    {
                        name: function.carry(col(name), summary_window)
                        for name, function in functions.items()
                    }
                )
            )
            joined_df = repartition_by_keys(df, [_SLICE_COLUMN, self.key]).join(
                carry_over_df, [_SLICE_COLUMN, self.key], "left"
            )
            df = joined_df.withColumns(
                {
                    name: function.finish(col(name), slice_window)
                    for name, function in functions.items()
                }
            )
        return df.drop(_SLICE_COLUMN)
