"""Binary file I/O for tasks, using a directory shared by all executors.

Each task attempt writes to unique paths and returns them as rows. Spark commits only the rows of the successful
attempt, and readers open only the paths in those rows, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import posixpath
import re
import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return ``folder`` as a fully qualified URI, so tasks and Spark writers resolve it to the same location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return (
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        .makeQualified(path)
        .toString()
    )


def make_unique_path(subfolder: str, suffix: str) -> str:
    """Return a relative path that is unique across task attempts."""
    return f"{subfolder}/{uuid.uuid4().hex}{suffix}"


def create_file(location: str) -> pa.NativeFile:
    """Open an output stream to a new file, creating its parent directory if needed."""
    fs, path = _resolve_filesystem(location)
    fs.create_dir(posixpath.dirname(path))
    return fs.open_output_stream(path, compression=None)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_filesystem(location)
    return fs.open_input_file(path)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    if location.startswith(("file:", "/")):
        return LocalFileSystem(), re.sub("^file:/+", "/", location)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))
