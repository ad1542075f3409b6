"""Spark session setup, shared storage and concurrency helpers."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cache
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendlens.sources.paths import resolve_hadoop_path

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12
PARQUET_CODEC = "zstd"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A full analysis compiles far more stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Package-specific session settings and their defaults. They affect execution and storage layout, never results.
TUNING = {
    # Partition granularity: day, week or month. Use day when a single day holds many gigabytes.
    "spark.spendlens.partitionGrain": "week",
    # Skew threshold: a journey with more rows than this, including duplicates, is split across multiple tasks.
    "spark.spendlens.heavyKeyRows": "50000",
    # CSV exports of return metrics are gzipped above this row count.
    "spark.spendlens.plainCsvRows": "500000",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. They do not affect results, so any session works."""
    builder = SparkSession.builder.appName("spendlens").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_tuning_setting(spark: SparkSession, name: str) -> str:
    """Return the session's value for a ``TUNING`` setting, or its default."""
    return spark.conf.get(name, TUNING[name])


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors reach: ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="spendlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def generate_run_id() -> str:
    """Generate a unique run ID that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for this run under the shared directory."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_shared_dir(spark)}/spendlens/{job_name}-{generate_run_id()}"
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small or empty DataFrame. Using Arrow embeds the rows in the query plan, avoiding Python tasks."""
    if not rows:
        return spark.createDataFrame([], schema).limit(0)
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records), struct_type)


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read it back.

    Prefer this to ``checkpoint_df`` for iterative self-joins. A checkpoint retains its plan's size estimate, and joins
    multiply those estimates until, after a dozen iterations, they are so large that planning stalls. Parquet reports
    its actual size. It also suits wide tables that are read repeatedly, since each scan benefits from column pruning.
    """
    return _write_and_read_parquet(
        resolve_output_dir(rows.sparkSession, None, "step"), rows
    )


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as Parquet in a new, uniquely named directory that is deleted on exit."""
    scratch_dir = resolve_output_dir(rows.sparkSession, None, "step")
    scratch_df = _write_and_read_parquet(scratch_dir, rows)
    try:
        yield scratch_df
    finally:
        file_system, hadoop_path = resolve_hadoop_path(rows.sparkSession, scratch_dir)
        file_system.delete(hadoop_path, True)


def _write_and_read_parquet(folder: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(folder, compression=PARQUET_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for repeated reads within a ``with`` block, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action for each item concurrently, so that short stages do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


def memoize(action: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe, memoized ``action``. The first caller runs it while the others wait for its result."""
    lock, cached_action = Lock(), cache(action)

    def wrapper() -> Result:
        with lock:
            return cached_action()

    return wrapper


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
