"""Sinks for the touchpoint stream: exactly-once ingestion and incremental attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from spendlens.config import DEFAULTS, AttributionConfig
from spendlens.functions.arithmetic import as_double
from spendlens.functions.shapes import alias_columns
from spendlens.operators.attribution.journeys import is_conversion, campaign_or_default
from spendlens.operators.campaigns import sum_measures
from spendlens.operators.scaling.joins import with_group_totals
from spendlens.session import checkpoint_df
from spendlens.sources.schemas import MONEY_TYPE, TOTAL_TYPE
from spendlens.sources.stored import DatePartitionedTable, VersionedTable, hash_bucket
from spendlens.sources.warehouse import Warehouse
from spendlens.streaming.sink import StreamSink, first_deliveries

# The sort key of a touchpoint within its journey.
_TOUCH_POSITION_TYPE = "struct<touch_timestamp: timestamp_ntz, touchpoint_id: string>"
_TOUCH_LOG_SCHEMA = (
    "touchpoint_id string, customer_id string, campaign_id string, touch_timestamp timestamp_ntz,"
    f" conversion_value {MONEY_TYPE}, received_at timestamp_ntz, batch_id bigint"
)
_CREDIT_SCHEMA = (
    f"customer_id string, campaign_id string, touches bigint, value {TOTAL_TYPE}, first_touch {_TOUCH_POSITION_TYPE},"
    f" last_touch {_TOUCH_POSITION_TYPE}, position_weight double, position_credit double, equal_credit double"
)


class TouchIngest(StreamSink):
    """Appends deduplicated touchpoints to the touchpoints table of the warehouse in ``folder``."""

    source = "touchpoints"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.touches = Warehouse(spark, folder).table(self.source)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.touches.append_new(batch_df.fillna(0), ["touchpoint_id"])

    def current(self) -> DataFrame:
        """Return volume, conversion and late-arrival metrics for the stored touchpoints, per date and campaign."""
        return (
            self.touches.read()
            .groupBy(
                to_date("touch_timestamp").alias("touch_date"), campaign_or_default()
            )
            .agg(
                *alias_columns(
                    touches=count("*"),
                    click_touches=expr("count_if(touchpoint_type = 'click')"),
                    conversions=count_if(is_conversion()),
                    conversion_value=F.sum("conversion_value"),
                    late_touches=expr(
                        "count_if(received_at - touch_timestamp > INTERVAL 24 HOURS)"
                    ),
                )
            )
        )


class JourneyCredits(StreamSink):
    """Maintains position-based and linear attribution credit per customer and campaign.

    Both models need only each campaign's count, value and first and last touchpoint within a journey. These aggregates
    merge in any order, so a late touchpoint updates its journey without rereading the earlier touchpoints.
    """

    source = "touchpoints"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        config: AttributionConfig = DEFAULTS.attribution,
    ) -> None:
        super().__init__(spark, folder)
        self.config = config
        self.log = DatePartitionedTable(
            spark, f"{folder}/touch_log", _TOUCH_LOG_SCHEMA, "touch_timestamp"
        )
        key = ("customer_id", "campaign_id")
        self.credits = VersionedTable(
            spark,
            f"{folder}/journey_credits",
            _CREDIT_SCHEMA,
            key,
            hash_bucket("customer_id"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        touchpoints_df = first_deliveries(
            self.log,
            batch_df.filter("customer_id IS NOT NULL"),
            batch_id,
            ["touchpoint_id"],
        )
        sort_key = struct("touch_timestamp", "touchpoint_id")
        incoming_df = touchpoints_df.select(
            "customer_id",
            campaign_or_default(),
            *alias_columns(
                touches=lit(1),
                value=col("conversion_value"),
                first_touch=sort_key,
                last_touch=sort_key,
            ),
        )
        previous_df = self.credits.before(
            batch_id, among=touchpoints_df.select("customer_id").distinct()
        )
        merged_df = (
            incoming_df.unionByName(previous_df.select(incoming_df.columns))
            .groupBy(*self.credits.key)
            .agg(
                *sum_measures("touches", "value"),
                *alias_columns(
                    first_touch=F.min("first_touch"), last_touch=F.max("last_touch")
                ),
            )
        )
        self.credits.publish(batch_id, self._with_credit(checkpoint_df(merged_df)))

    def current(self) -> DataFrame:
        return self.credits.current().drop("value", "first_touch", "last_touch")

    def _with_credit(self, aggregates_df: DataFrame) -> DataFrame:
        journeys_df = with_group_totals(
            aggregates_df,
            ["customer_id"],
            length=F.sum("touches"),
            journey_value=as_double(F.sum("value")),
            opening=F.min("first_touch"),
            closing=F.max("last_touch"),
        )
        is_first = expr("int(first_touch = opening)")
        is_last = expr("int(last_touch = closing)")
        touches = col("touches")
        length = col("length")
        value = col("journey_value")
        middle_share = zeroifnull(try_divide(touches - is_first - is_last, length - 2))
        weight = when(length == 1, 1.0).otherwise(
            is_first * self.config.first_touch_weight
            + is_last * self.config.last_touch_weight
            + middle_share * self.config.middle_touch_weight
        )
        return journeys_df.withColumns(
            {
                "position_weight": weight,
                "position_credit": weight * value,
                "equal_credit": value * touches / length,
            }
        )
