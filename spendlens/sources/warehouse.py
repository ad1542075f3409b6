"""The warehouse: five validated, deduplicated source tables and the daily campaign aggregates derived from them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lag,
    lit,
    row_number,
    struct,
    zeroifnull,
)

from spendlens.functions.shapes import alias_columns
from spendlens.operators.campaigns import (
    CAMPAIGN_DAY_KEY,
    RATIOS,
    ROLLING_WINDOWS,
    campaign_history_window,
    has_campaign_day_key,
    aggregate_campaign_days,
    with_ratios,
    with_rolling_ratios,
    with_rolling_sums,
)
from spendlens.operators.scaling.joins import broadcast_if_small, with_scalars
from spendlens.period import ALL_TIME, Period
from spendlens.session import (
    checkpoint_df,
    create_literal_df,
    map_concurrently,
    run_concurrently,
)
from spendlens.sources.paths import exists
from spendlens.sources.restated import RestatedTable
from spendlens.sources.results import ResultStore
from spendlens.sources.schemas import (
    SUMMED_MEASURES_SCHEMA,
    TOTAL_TYPE,
    WAREHOUSE_SOURCES,
    SchemaError,
    conform_to_schema,
    get_schema,
    normalize_column_names,
)
from spendlens.sources.stored import DatePartitionedTable, read_or_empty

CAMPAIGN_DAY_SCHEMA = ", ".join(
    [
        "campaign_id string, platform string, report_date date, campaign_type string",
        SUMMED_MEASURES_SCHEMA,
        *(f"{name} double" for name in RATIOS),
        *(
            f"{name}_rolling_{size}d {TOTAL_TYPE}"
            for size in ROLLING_WINDOWS
            for name in ("spend", "sales")
        ),
        *(
            f"{name}_rolling_{size}d double"
            for size in ROLLING_WINDOWS
            for name in ("roas", "acos")
        ),
    ]
)
_LOAD_SCHEMA = "source_table string, source_columns array<string>, error string, status string, loaded_at timestamp_ntz"

# The entity ID column of each source that can also be synced from a feed.
FEED_ID_COLUMNS = {
    "campaign_reports": "campaign_id",
    "keyword_reports": "keyword_id",
    "product_reports": "asin",
}


class IngestionResult(NamedTuple):
    """The outcome of loading or syncing one table: the loaded source's columns, or an error message."""

    source_table: str
    source_columns: Sequence[str] = ()
    error: str | None = None


class Warehouse:
    """Tables under one folder. Loads are idempotent: they only append missing rows, so they are safe to retry.

    Each source is the union of its batch-loaded rows and the latest version of each daily record synced from a feed.
    The two are stored separately, so loads and syncs can run in any order. ``campaign_days`` aggregates both and never
    increments its own previous totals, so a redelivered report cannot be double-counted.
    ``grain`` is the partition granularity; see ``DatePartitionedTable``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, grain: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.grain = grain
        reports_ddl = get_schema("campaign_reports").ddl
        costs_ddl = get_schema("product_costs").ddl
        self.campaign_days = DatePartitionedTable(
            spark, f"{folder}/campaign_days", CAMPAIGN_DAY_SCHEMA, "report_date", grain
        )
        self.quarantine = DatePartitionedTable(
            spark,
            f"{folder}/quarantine/campaign_reports",
            reports_ddl,
            "load_date",
            "month",
        )
        # Also store raw postings: costs are averaged per posting, and zero-filling nulls can turn two into duplicates.
        self.cost_postings = DatePartitionedTable(
            spark, f"{folder}/cost_postings", costs_ddl, "report_date", grain
        )
        self.loads = DatePartitionedTable(
            spark, f"{folder}/loads", _LOAD_SCHEMA, "loaded_at", "month"
        )

    def exists(self) -> bool:
        """Return whether any load or sync has finished in this warehouse."""
        return exists(self.spark, self.loads.path)

    def read(self, kind: str, period: Period = ALL_TIME) -> DataFrame:
        """Read a source's loaded and synced rows in ``period``, with its declared columns."""
        loaded_df = self.table(kind).read(period)
        if kind not in FEED_ID_COLUMNS:
            return loaded_df
        return loaded_df.unionByName(
            self.feed(kind).current.read(period).select(loaded_df.columns).fillna(0)
        )

    def ledger(self, period: Period = ALL_TIME) -> DataFrame:
        """Read the cost postings in ``period``, keeping only the columns seen in a loaded ledger."""
        loads_df = self.loads.read().filter("source_table = 'product_costs'")
        seen_columns = {
            name
            for (name,) in loads_df.select(explode("source_columns"))
            .distinct()
            .collect()
        }
        postings_df = self.cost_postings.read(period)
        return postings_df.select(
            [
                name
                for name in postings_df.columns
                if name in seen_columns or not seen_columns
            ]
        )

    def feed(self, kind: str) -> RestatedTable:
        """Return the table of a source's synced rows."""
        key = (FEED_ID_COLUMNS[kind], "platform", "report_date")
        schema = ", ".join(
            map(" ".join, (get_schema(kind).columns | {"platform": "string"}).items())
        )
        return RestatedTable(
            self.spark, f"{self.folder}/feeds/{kind}", schema, key, self.grain
        )

    def table(self, kind: str) -> DatePartitionedTable:
        """Return the table of a source's batch-loaded rows."""
        if kind not in WAREHOUSE_SOURCES:
            raise SchemaError(
                f"Unknown table kind {kind!r}; the warehouse takes {', '.join(WAREHOUSE_SOURCES)}"
            )
        schema = get_schema(kind)
        return DatePartitionedTable(
            self.spark,
            f"{self.folder}/{kind}",
            schema.ddl,
            schema.date_column,
            self.grain,
        )

    def load(self, sources: Mapping[str, DataFrame]) -> None:
        """Validate all ``sources``, keyed by kind, then write them concurrently and log the load."""
        tables = {
            kind: (self.table(kind), conform_to_schema(df, kind))
            for kind, df in sources.items()
        }
        map_concurrently(
            self.spark, lambda kind: self._store(kind, *tables[kind]), tables
        )
        self.record(
            IngestionResult(kind, normalize_column_names(df).columns)
            for kind, df in sources.items()
        )

    def restate(self, kind: str, records_df: DataFrame) -> None:
        """Upsert feed records, which have the source's columns plus ``platform``, ``record_id`` and ``fetched_at``."""
        self.feed(kind).apply(records_df)
        if kind == "campaign_reports":
            self.refresh_campaign_days(records_df)

    def keep_settings(self, settings_df: DataFrame) -> None:
        """Overwrite the stored campaign settings, so that analyses can run from the warehouse alone."""
        conformed_df = checkpoint_df(
            conform_to_schema(settings_df, "campaign_settings")
        )
        ResultStore(self.spark, self.folder).save("campaign_settings", conformed_df)

    def settings(self) -> DataFrame:
        """Read the last saved campaign settings, or return an empty DataFrame if there are none."""
        schema = get_schema("campaign_settings").ddl
        return read_or_empty(self.spark, f"{self.folder}/campaign_settings", schema)

    def record(self, results: Iterable[IngestionResult]) -> None:
        """Append load or sync results to the load log with the current UTC time."""
        now = datetime.now(UTC).replace(tzinfo=None)
        entries = [
            (*result, "error" if result.error else "success", now) for result in results
        ]
        self.loads.append(create_literal_df(self.spark, entries, _LOAD_SCHEMA))

    def last_load_time(self) -> datetime | None:
        """Return the UTC time of the last successful load or sync."""
        return (
            self.loads.read().filter("error IS NULL").agg(F.max("loaded_at")).first()[0]
        )

    def refresh_campaign_days(self, reports_df: DataFrame) -> None:
        """Incrementally refresh ``campaign_days`` for reports that have already been stored.

        Only partitions with a changed row are overwritten, and their other rows are preserved. Falls back to a full
        rebuild if the table does not exist yet, or if an interrupted overwrite may have lost a partition.
        """
        if not self.campaign_days.is_intact():
            self._replace_days(
                with_rolling_sums(
                    aggregate_campaign_days(self.read("campaign_reports")).drop(*RATIOS)
                )
            )
            return
        changed_df = checkpoint_df(self.changed_days(reports_df))
        existing_df = self.campaign_days.read_partitions(
            self.campaign_days.partitions_of(changed_df)
        )
        sort_key = struct("report_date", "platform")
        ranges_df = changed_df.groupBy(col("campaign_id").alias("changed_id")).agg(
            *alias_columns(first_changed=F.min(sort_key), last_changed=F.max(sort_key))
        )
        is_changed = expr("campaign_id = changed_id") & sort_key.between(
            col("first_changed"), col("last_changed")
        )
        unchanged_df = existing_df.join(
            broadcast_if_small(checkpoint_df(ranges_df)), is_changed, "left_anti"
        )
        self._replace_days(
            unchanged_df.select(changed_df.columns).unionByName(changed_df)
        )

    def changed_days(self, reports_df: DataFrame) -> DataFrame:
        """Return totals and rolling sums for the days ``reports_df`` may affect. Only reported days are re-aggregated.

        Each campaign gets one contiguous range, from its first reported day to the last affected by a rolling window.
        """
        keys_df = checkpoint_df(reports_df.select(*CAMPAIGN_DAY_KEY).distinct())
        period = Period(
            *keys_df.agg(F.min("report_date"), F.max("report_date")).first()
        )
        campaign_ids_df = broadcast_if_small(
            checkpoint_df(keys_df.select("campaign_id").distinct())
        )
        matched_df = self.read("campaign_reports", period).join(
            broadcast_if_small(keys_df), list(CAMPAIGN_DAY_KEY), "left_semi"
        )
        totals_df = aggregate_campaign_days(matched_df).drop(*RATIOS)
        existing_df = self.campaign_days.read().join(
            campaign_ids_df, "campaign_id", "left_semi"
        )
        sort_key = struct("report_date", "platform")
        dedup_order = ("report_date", "platform", desc("is_new"))
        history_df = (
            totals_df.withColumn("is_new", lit(True))
            .unionByName(existing_df.selectExpr(*totals_df.columns, "false AS is_new"))
            .withColumn(
                "outdated",
                lag(sort_key)
                .over(campaign_history_window().orderBy(*dedup_order))
                .eqNullSafe(sort_key),
            )
            .filter("NOT outdated")
            .withColumn("position", row_number().over(campaign_history_window()))
        )
        new_position = expr("if(is_new, position, NULL)")
        window = Window.partitionBy("campaign_id")
        bounds = {
            "first_new": F.min(new_position).over(window),
            "last_new": F.max(new_position).over(window),
        }
        is_affected = (
            f"position >= first_new AND position < last_new + {max(ROLLING_WINDOWS)}"
        )
        return (
            with_rolling_sums(history_df.withColumns(bounds))
            .filter(is_affected)
            .drop("is_new", "outdated", "position", *bounds)
        )

    def reconcile(self, kind: str, source_df: DataFrame) -> DataFrame:
        """Return one row with the source's read, duplicate and quarantined counts and the stored count and amount."""
        is_campaigns = kind == "campaign_reports"
        rows_read = zeroifnull(F.sum("count"))
        source_counts_df = (
            source_df.groupBy(*get_schema(kind).identity)
            .count()
            .agg(
                *alias_columns(
                    rows_read=rows_read,
                    rows_repeated=rows_read - count("*"),
                    rows_set_aside=count_if(
                        ~has_campaign_day_key() if is_campaigns else lit(False)
                    ),
                )
            )
        )
        stored_df = (self.campaign_days if is_campaigns else self.table(kind)).read()
        amount_sql = f"double(coalesce(sum({get_schema(kind).amount_column}), 0))"
        return with_scalars(
            source_counts_df,
            stored_df.selectExpr(
                "count(*) AS rows_stored", f"{amount_sql} AS amount_stored"
            ),
        )

    def _replace_days(self, totals_df: DataFrame) -> None:
        self.campaign_days.replace_partitions(
            totals_df, lambda df: with_rolling_ratios(with_ratios(df))
        )

    def _store(self, kind: str, table: DatePartitionedTable, df: DataFrame) -> None:
        if kind == "campaign_reports":
            run_concurrently(
                self.spark,
                lambda: self._store_reports(table, df.filter(has_campaign_day_key())),
                lambda: self.quarantine.append_new(df.filter(~has_campaign_day_key())),
            )
        elif kind == "product_costs":
            run_concurrently(
                self.spark,
                lambda: table.append_new(df.fillna(0)),
                lambda: self.cost_postings.append_new(df),
            )
        else:
            table.append_new(df.fillna(0), get_schema(kind).identity)

    def _store_reports(
        self, table: DatePartitionedTable, reports_df: DataFrame
    ) -> None:
        if table.append_new(reports_df):
            self.refresh_campaign_days(reports_df)
