"""Path utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can read."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path or glob matches anything, avoiding the stack trace that a failed read would log."""
    return bool(_glob_status(spark, path))


def get_file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or ``None`` if ``path`` is a directory or does not exist."""
    return next(
        (status.getLen() for status in _glob_status(spark, path) if status.isFile()),
        None,
    )


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting it if it exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _glob_status(spark: SparkSession, path: str) -> list[Any]:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return list(file_system.globStatus(hadoop_path) or [])


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
