from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from spendlens import build_session
from spendlens.sources.schemas import SCHEMAS
from tests.awkward_tables import write_edge_case_tables, write_skewed_tables
from tests.support import HOT_KEY_ROWS, JobRun, run_job, write_tables

# Tests run thousands of tiny stages, too short to benefit from the optimising (C2) JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.spendlens.heavyKeyRows": str(HOT_KEY_ROWS),
            "spark.sql.maxMetadataStringLength": "500",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Results must not depend on the time zone, so the tests use one with daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{kind: [] for kind in SCHEMAS}
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def lopsided_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_skewed_tables(tmp_path_factory.mktemp("lopsided"))


@pytest.fixture(scope="module")
def job_runs(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Iterator[dict[tuple[str, str], Future[JobRun]]]:
    """Run jobs in a thread pool for the module's selected tests that are parametrized by ``job`` and ``data``."""
    selected = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    cases = dict.fromkeys(
        (item.callspec.params["job"], item.callspec.params["data"]) for item in selected
    )
    pool = ThreadPoolExecutor(4)
    yield {
        (job, data): pool.submit(run_job, spark, job, request.getfixturevalue(data))
        for job, data in cases
    }
    pool.shutdown(cancel_futures=True)
