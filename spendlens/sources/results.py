"""Storage for job output tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spendlens.session import PARQUET_CODEC, map_concurrently, resolve_output_dir
from spendlens.sources.csv_files import write_csv


@dataclass(frozen=True)
class ResultStore:
    """Named results stored under a base path.

    Each write overwrites any earlier result with the same name, so reruns do not create duplicates. The base
    directory and its other contents are left untouched.
    """

    spark: SparkSession
    path: str

    @classmethod
    def for_job(
        cls, spark: SparkSession, output_dir: str | None, job_name: str
    ) -> ResultStore:
        """Create a store at ``output_dir`` if given, otherwise at a new path under the shared directory."""
        return cls(spark, resolve_output_dir(spark, output_dir, job_name))

    def __truediv__(self, name: str) -> ResultStore:
        return ResultStore(self.spark, f"{self.path}/{name}")

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back, so that downstream steps avoid recomputing it."""
        df.write.mode("overwrite").parquet(
            f"{self.path}/{name}", compression=PARQUET_CODEC
        )
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def save_all(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Build and ``save`` independent tables concurrently."""
        saved_dfs = map_concurrently(
            self.spark, lambda name: self.save(name, builders[name]()), builders
        )
        return dict(zip(builders, saved_dfs, strict=True))

    def read(self, name: str) -> DataFrame:
        """Read a table written by ``save``."""
        return self.spark.read.parquet(f"{self.path}/{name}")

    def save_csv(self, name: str, df: DataFrame, gzipped: bool = False) -> None:
        """Write CSV files with a header."""
        write_csv(df, f"{self.path}/{name}", mode="overwrite", gzipped=gzipped)

    def save_json(self, name: str, df: DataFrame) -> None:
        """Write one JSON document per row, including null fields."""
        df.write.mode("overwrite").json(f"{self.path}/{name}", ignoreNullFields=False)
