"""Source table schemas and required-column validation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

MONEY_TYPE = "decimal(18,4)"
RATE_TYPE = "decimal(18,4)"
# Extra precision so that monetary sums do not overflow.
TOTAL_TYPE = "decimal(28,4)"

# Measures that a platform reports for a campaign or keyword.
MEASURE_TYPES = {
    "impressions": "bigint",
    "clicks": "bigint",
    "spend": MONEY_TYPE,
    "sales": MONEY_TYPE,
    "orders": "bigint",
}
MEASURES = tuple(MEASURE_TYPES)
SUMMED_MEASURES_SCHEMA = f"impressions bigint, clicks bigint, spend {TOTAL_TYPE}, sales {TOTAL_TYPE}, orders bigint"

# Column aliases common in exports, mapped to their canonical names.
COLUMN_ALIASES = {"date": "report_date", "timestamp": "touch_timestamp"}


class SchemaError(ValueError):
    """Raised when a table is unknown or is missing a required column."""


@dataclass(frozen=True)
class TableSchema:
    """A source table's column types, along with its required, date, amount and ID columns."""

    columns: dict[str, str]
    required: tuple[str, ...]
    date_column: str | None = None
    amount_column: str | None = None
    id_column: str | None = None

    @property
    def identity(self) -> list[str]:
        """The deduplication key: the ID column if there is one, otherwise all columns."""
        return [self.id_column] if self.id_column else list(self.columns)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


SCHEMAS = {
    "campaign_reports": TableSchema(
        columns={
            "campaign_id": "string",
            "platform": "string",
            "campaign_type": "string",
            "report_date": "date",
            **MEASURE_TYPES,
            "acos": "double",
            "roas": "double",
            "cpc": "double",
            "ctr": "double",
            "conversion_rate": "double",
            "load_date": "date",
        },
        required=("campaign_id", "platform", "report_date", *MEASURES),
        date_column="report_date",
        amount_column="spend",
    ),
    "keyword_reports": TableSchema(
        columns={
            "keyword_id": "string",
            "campaign_id": "string",
            "keyword": "string",
            "match_type": "string",
            **MEASURE_TYPES,
            "report_date": "date",
            "bid": MONEY_TYPE,
            "avg_position": "double",
            "load_date": "date",
        },
        required=("keyword_id", "campaign_id", "keyword", "spend", "sales"),
        date_column="report_date",
        amount_column="spend",
    ),
    "product_reports": TableSchema(
        columns={
            "asin": "string",
            "sku": "string",
            "platform": "string",
            "report_date": "date",
            "organic_sales": MONEY_TYPE,
            "paid_sales": MONEY_TYPE,
            "total_sales": MONEY_TYPE,
            "units_sold": "bigint",
            "cost_per_unit": MONEY_TYPE,
            "selling_price": MONEY_TYPE,
            "margin_per_unit": MONEY_TYPE,
            "inventory_value": MONEY_TYPE,
            "days_of_supply": "bigint",
            "load_date": "date",
        },
        required=("asin", "platform", "report_date", "total_sales"),
        date_column="report_date",
        amount_column="total_sales",
    ),
    "product_costs": TableSchema(
        columns={
            "asin": "string",
            "report_date": "date",
            "cost_of_goods_sold": MONEY_TYPE,
            "platform_fees": MONEY_TYPE,
            "fulfillment_fees": MONEY_TYPE,
            "storage_fees": MONEY_TYPE,
            "payment_terms_days": "bigint",
            "currency_rate": RATE_TYPE,
            "carrying_cost_rate": RATE_TYPE,
            "load_date": "date",
        },
        required=("asin", "report_date", "cost_of_goods_sold"),
        date_column="report_date",
        amount_column="cost_of_goods_sold",
    ),
    "touchpoints": TableSchema(
        columns={
            "touchpoint_id": "string",
            "customer_id": "string",
            "platform": "string",
            "touchpoint_type": "string",
            "touch_timestamp": "timestamp_ntz",
            "campaign_id": "string",
            "keyword_id": "string",
            "conversion_timestamp": "timestamp_ntz",
            "conversion_value": MONEY_TYPE,
            "attribution_weight": "double",
            "received_at": "timestamp_ntz",
        },
        required=(
            "customer_id",
            "touchpoint_id",
            "platform",
            "touch_timestamp",
            "conversion_value",
        ),
        date_column="touch_timestamp",
        amount_column="conversion_value",
        id_column="touchpoint_id",
    ),
    "feed_records": TableSchema(
        columns={
            "record_id": "bigint",
            "platform": "string",
            "feed": "string",
            "fetched_at": "timestamp_ntz",
            "payload": "string",
        },
        required=("record_id", "platform", "feed", "fetched_at", "payload"),
    ),
    "campaign_settings": TableSchema(
        columns={
            "campaign_id": "string",
            "portfolio_id": "bigint",
            "campaign_name": "string",
            "asin": "string",
            "daily_budget": MONEY_TYPE,
            "min_allocation": RATE_TYPE,
            "max_allocation": RATE_TYPE,
            "min_budget": MONEY_TYPE,
            "max_budget": MONEY_TYPE,
        },
        required=("campaign_id", "portfolio_id"),
    ),
    "cash_flows": TableSchema(
        columns={
            "flow_id": "bigint",
            "campaign_id": "string",
            "flow_date": "date",
            "amount": MONEY_TYPE,
        },
        required=("flow_id", "campaign_id", "flow_date", "amount"),
    ),
    "experiment_days": TableSchema(
        columns={
            "experiment_id": "bigint",
            "campaign_id": "string",
            "arm": "string",
            "report_date": "date",
            "spend": MONEY_TYPE,
            "revenue": MONEY_TYPE,
        },
        required=("experiment_id", "arm", "report_date", "spend", "revenue"),
    ),
}

# The tables that are loaded into the warehouse.
WAREHOUSE_SOURCES = (
    "campaign_reports",
    "keyword_reports",
    "product_reports",
    "product_costs",
    "touchpoints",
)


def get_schema(table_name: str) -> TableSchema:
    """Return the declared schema of a source table."""
    if table_name not in SCHEMAS:
        raise SchemaError(
            f"Unknown table kind {table_name!r}; expected one of {', '.join(SCHEMAS)}"
        )
    return SCHEMAS[table_name]


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename known column aliases to their canonical names, unless those columns already exist."""
    columns = df.columns
    rename_map = {
        alias: name
        for alias, name in COLUMN_ALIASES.items()
        if alias in columns and name not in columns
    }
    return df.withColumnsRenamed(rename_map) if rename_map else df


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Cast ``df`` to the declared schema. Missing optional columns become null; missing required columns raise."""
    df = normalize_column_names(df)
    schema = get_schema(table_name)
    actual_types = dict(df.dtypes)
    missing_cols = [name for name in schema.required if name not in actual_types]
    if missing_cols:
        raise SchemaError(
            f"{table_name} lacks the required columns {', '.join(missing_cols)}"
        )
    if list(actual_types.items()) == list(schema.columns.items()):
        return df
    return df.selectExpr(
        *(
            f"CAST({name if name in actual_types else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in schema.columns.items()
        )
    )
