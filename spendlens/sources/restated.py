"""Versioned storage for metrics that a platform may restate in later fetches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from spendlens.functions.shapes import alias_columns
from spendlens.sources.stored import DatePartitionedTable

# Sort columns that determine the latest version.
VERSION_ORDER = ("fetched_at", "record_id")


class RestatedTable:
    """A full version history (``versions``) and a snapshot of the latest row per ``key`` (``current``).

    Each current row holds the latest version unchanged, including nulls, plus the version count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        grain: str | None = None,
    ) -> None:
        schema = f"{schema}, record_id bigint, fetched_at timestamp_ntz"
        self.key = tuple(key)
        self.versions = DatePartitionedTable(
            spark, f"{folder}/versions", schema, "report_date", grain
        )
        self.current = DatePartitionedTable(
            spark,
            f"{folder}/current",
            f"{schema}, versions bigint",
            "report_date",
            grain,
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert feed records. Batches may arrive out of order or be replayed."""
        versions_df = self.versions.read_partitions(
            self.versions.append_new(batch_df, ["record_id"])
        )
        value_cols = [
            name
            for name in versions_df.columns
            if name not in (*self.key, *VERSION_ORDER)
        ]
        agg_exprs = alias_columns(
            latest=F.max(struct(*VERSION_ORDER, *value_cols)), versions=count("*")
        )
        self.current.replace_partitions(
            versions_df.groupBy(*self.key).agg(*agg_exprs).select("*", "latest.*")
        )
