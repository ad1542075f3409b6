"""CSV reading and writing with lossless round trips.

The dialect follows RFC 4180, with quotes escaped by doubling. Nulls are empty fields and empty strings are ``""``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so keep them small.
ROWS_PER_FILE = 1_000_000


def write_csv(
    df: DataFrame, folder: str, mode: str = "errorifexists", gzipped: bool = False
) -> None:
    """Write ``df`` as CSV files with a header."""
    compression = "gzip" if gzipped else "none"
    df.write.mode(mode).options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
        folder, compression=compression
    )


def read_csv(
    spark: SparkSession, folder: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read ``write_csv`` output, as strings unless a schema is given. Fail on malformed rows or headers."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.options(**get_reader_options()).csv(folder)


def get_reader_options() -> dict[str, str | bool]:
    """Return the options for batch and streaming reads of this CSV dialect."""
    # The reader also converts strings equal to `nullValue` to null, so use a random sentinel that matches no field.
    return _CSV_OPTIONS | {
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
