"""Row numbering and top-N ranking without a single-partition sort of the full dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from spendlens.functions.shapes import alias_columns
from spendlens.operators.scaling.joins import join_lookup
from spendlens.session import checkpoint_df


def with_ordinal(df: DataFrame, within: str, order: str) -> DataFrame:
    """Add ``ordinal``, a zero-based row number per ``within`` group, sorted by ``order``.

    Rows are numbered per partition after a distributed sort, then offset by the row counts of preceding partitions.
    The sorted rows are checkpointed because recomputing the sort could produce different partition boundaries.
    """
    sorted_df = checkpoint_df(
        df.orderBy(within, order).withColumns(
            {
                "_partition": spark_partition_id(),
                "_serial": monotonically_increasing_id(),
            }
        )
    )
    preceding_window = (
        Window.partitionBy(within)
        .orderBy("_partition")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = zeroifnull(F.sum("_rows").over(preceding_window)) - col("_first_serial")
    offsets_df = (
        sorted_df.groupBy(within, "_partition")
        .agg(*alias_columns(_rows=count("*"), _first_serial=F.min("_serial")))
        .select(within, "_partition", offset.alias("_offset"))
    )
    return join_lookup(sorted_df, offsets_df, [within, "_partition"]).selectExpr(
        *df.columns, "_serial + _offset AS ordinal"
    )


def get_top_n_rows(
    df: DataFrame, n: int, order: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows by ``order``, overall or per group, with a one-based ``top_rank``.

    Each task keeps only its local top rows before the shuffle, so no task receives an entire large group.
    """
    if not within:
        df = df.orderBy(*order).limit(n)
    rank_window = Window.partitionBy(*within).orderBy(*order)
    return df.withColumn("top_rank", row_number().over(rank_window)).filter(
        f"top_rank <= {n}"
    )
