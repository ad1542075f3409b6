"""Deduplicated keyword report history, with the earliest load date of each row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators.scaling.joins import CONTENT_KEY, with_content_key
from spendlens.session import checkpoint_df
from spendlens.sources.schemas import conform_to_schema, get_schema
from spendlens.sources.stored import DatePartitionedTable

_CONTENT_COLUMNS = {
    name: dtype
    for name, dtype in get_schema("keyword_reports").columns.items()
    if name != "load_date"
}
_SCHEMA = ", ".join(
    [
        *(f"{name} {dtype}" for name, dtype in _CONTENT_COLUMNS.items()),
        "first_load_date date",
    ]
)


class KeywordHistory:
    """A keyword report table whose loads are idempotent and independent of batch count and order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = DatePartitionedTable(
            spark, f"{folder}/keyword_history", _SCHEMA, "report_date"
        )

    def append(self, batch_df: DataFrame) -> None:
        """Append the batch's new rows, filling numeric nulls with 0.

        Batches that arrive in load date order are append-only. Partitions are rewritten only when an out-of-order
        batch has an earlier load date for an existing row.
        """
        incoming_df = (
            conform_to_schema(batch_df, "keyword_reports")
            .fillna(0)
            .withColumnRenamed("load_date", "first_load_date")
        )
        existing_df = with_content_key(
            self.table.read_partitions(self.table.partitions_of(incoming_df)),
            list(_CONTENT_COLUMNS),
        )
        existing_keys_df = existing_df.selectExpr(
            *CONTENT_KEY, "first_load_date AS stored_date", "true AS known"
        )
        changes_df = checkpoint_df(
            with_content_key(
                _deduplicate_by_earliest_load(incoming_df), list(_CONTENT_COLUMNS)
            )
            .join(existing_keys_df, CONTENT_KEY, "left")
            .filter("known IS NULL OR first_load_date < stored_date")
            .selectExpr(*incoming_df.columns, "known AS backdated")
        )
        if changes_df.filter("backdated").isEmpty():
            self.table.append(changes_df)
            return
        affected_df = self.table.read_partitions(self.table.partitions_of(changes_df))
        self.table.replace_partitions(
            checkpoint_df(
                _deduplicate_by_earliest_load(
                    affected_df.unionByName(changes_df.drop("backdated"))
                )
            )
        )


def _deduplicate_by_earliest_load(df: DataFrame) -> DataFrame:
    return df.groupBy(*_CONTENT_COLUMNS).agg(
        F.min("first_load_date").alias("first_load_date")
    )
