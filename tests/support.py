"""Helpers for building small source tables and comparing results."""

from __future__ import annotations

import inspect
import json
import math
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spendlens import Config
from spendlens.plans.catalogue import all_jobs
from spendlens.plans.definitions import prepend_shared_ctes
from spendlens.sources.schemas import SCHEMAS

Record = Mapping[str, Any]

# A Monday.
START_DATE = date(2025, 1, 6)

# Row count at which the test session splits a journey, so small tables cover both the regular and hot-key paths.
HOT_KEY_ROWS = 5_000

# For tests that do not depend on model quality.
LINEAR_MODEL_CONFIG = Config().changed(models={"regressors": ["linear"]})

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
}


def day(offset: int) -> date:
    return START_DATE + timedelta(days=offset)


def make_timestamp(hours: float) -> datetime:
    return datetime(START_DATE.year, START_DATE.month, START_DATE.day) + timedelta(
        hours=hours
    )


def make_report(
    campaign: str | None,
    offset: int,
    spend: float | None,
    sales: float | None,
    **overrides: Any,
) -> Record:
    """Build a campaign report, by default from Amazon and loaded on time (the next day)."""
    defaults = {
        "platform": "amazon",
        "report_date": day(offset),
        "load_date": day(offset + 1),
    }
    return {
        "campaign_id": campaign,
        "spend": spend,
        "sales": sales,
        **defaults,
        **overrides,
    }


def make_touchpoint(
    touch_id: str,
    customer: str | None,
    hours: float,
    value: float | None = None,
    **overrides: Any,
) -> Record:
    """Build a touchpoint, by default an Amazon click with no ingestion delay."""
    defaults = {
        "platform": "amazon",
        "touchpoint_type": "click",
        "touch_timestamp": make_timestamp(hours),
    }
    id_fields = {"touchpoint_id": touch_id, "customer_id": customer}
    return {
        **id_fields,
        "conversion_value": value,
        "received_at": make_timestamp(hours),
        **defaults,
        **overrides,
    }


def make_feed_record(record_number: int, feed: str, **fields: Any) -> Record:
    """Build a mock Walmart API response, dated ``START_DATE`` by default and fetched ``record_number`` days later."""
    payload = json.dumps({"date": str(day(0)), **fields})
    envelope = {
        "record_id": record_number,
        "platform": "walmart",
        "feed": feed,
        "fetched_at": make_timestamp(24 * record_number),
    }
    return {**envelope, "payload": payload}


def make_arrow_table(table_name: str, records: Iterable[Record]) -> pa.Table:
    """Build an Arrow table with the declared schema of ``table_name``. Missing fields are null."""
    schema = pa.schema(
        {
            name: _ARROW_TYPES[type_]
            for name, type_ in SCHEMAS[table_name].columns.items()
        }
    )

    def coerce_value(name: str, value: Any) -> Any:
        is_decimal = pa.types.is_decimal(schema.field(name).type)
        return (
            round(Decimal(str(value)), 4) if is_decimal and value is not None else value
        )

    return pa.Table.from_pylist(
        [
            {name: coerce_value(name, value) for name, value in row.items()}
            for row in records
        ],
        schema,
    )


def frame(spark: SparkSession, table_name: str, records: Iterable[Record]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, records), SCHEMAS[table_name].ddl
    )


def write_tables(folder: Path, **tables: Iterable[Record]) -> str:
    """Write each named source table to a Parquet file and return the directory path."""
    folder.mkdir(exist_ok=True)
    for table_name, records in tables.items():
        pq.write_table(
            make_arrow_table(table_name, records), folder / f"{table_name}.parquet"
        )
    return str(folder)


def run_query(data_dir: str, sql: str) -> list[dict[str, Any]]:
    """Run DuckDB SQL over the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def run_query_with_shared_ctes(data_dir: str, sql: str) -> list[dict[str, Any]]:
    """Call ``run_query`` with the job definitions' shared CTEs prepended to the SQL."""
    return run_query(data_dir, prepend_shared_ctes(sql))


@dataclass(frozen=True)
class JobRun:
    """The result of a job and the physical plan of its last step."""

    table: pa.Table
    plan: str


def run_job(spark: SparkSession, name: str, data_dir: str) -> JobRun:
    job = all_jobs()[name]
    options = (
        {"config": LINEAR_MODEL_CONFIG}
        if "config" in inspect.signature(job).parameters
        else {}
    )
    result_df = job(spark, data_dir, **options)
    return JobRun(result_df.toArrow(), get_physical_plan(result_df))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_source_scans(plan: str) -> Counter[str]:
    """Count scans per source table in an executed plan, ignoring initial plans replaced by AQE."""
    scans, skipped_depth = Counter(), math.inf
    for line in plan.splitlines():
        depth = re.search(r"[\w=*]|$", line).start()
        if depth < skipped_depth:
            skipped_depth = depth if "== Initial Plan ==" in line else math.inf
            scans.update(re.findall(r"FileScan.*/(\w+)\.parquet", line))
    return scans


def collect_records(df: DataFrame) -> list[dict[str, Any]]:
    return df.toArrow().to_pylist()


def index_by_key(
    rows: DataFrame | Iterable[Record], *key_columns: str
) -> dict[Any, Record]:
    """Index rows by the key columns, asserting that each key is unique."""
    records = collect_records(rows) if isinstance(rows, DataFrame) else list(rows)
    by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[name] for name in key_columns)
        ): row
        for row in records
    }
    assert len(by_key) == len(records)
    return by_key


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | list[Record]
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing doubles with a 1e-9 tolerance."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    actual_rows = actual.to_pylist()
    expected_rows = (
        collect_records(expected) if isinstance(expected, DataFrame) else expected
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"Found {len(actual_rows)} rows where {len(expected_rows)} were expected"
    if expected_rows:
        assert actual.column_names == list(
            expected_rows[0]
        ), f"Found the columns {actual.column_names}"
    double_columns = {
        field.name for field in actual.schema if field.type == pa.float64()
    }
    sort_columns = sorted(actual.column_names, key=lambda name: name in double_columns)

    def sort_key(row: Record) -> list:
        return [(row[name] is None, row[name]) for name in sort_columns]

    def values_match(name: str, actual_value: Any, expected_value: Any) -> bool:
        if name in double_columns and None not in (actual_value, expected_value):
            return math.isclose(
                actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-9
            ) or (math.isnan(actual_value) and math.isnan(expected_value))
        return actual_value == expected_value

    for actual_row, expected_row in zip(
        sorted(actual_rows, key=sort_key),
        sorted(expected_rows, key=sort_key),
        strict=True,
    ):
        differences = {
            name: actual_row[name]
            for name in sort_columns
            if not values_match(name, actual_row[name], expected_row[name])
        }
        assert not differences, f"Found {differences} where {expected_row} was expected"


def measure_shuffle_write(
    spark: SparkSession, action: Callable[[], Any]
) -> tuple[int, int]:
    """Run ``action`` and return its total shuffle write as ``(records, bytes)``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return sum(stage.shuffleWriteRecords() for stage in stages), sum(
        stage.shuffleWriteBytes() for stage in stages
    )
