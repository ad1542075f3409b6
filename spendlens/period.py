"""The date range that a job covers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


@dataclass(frozen=True)
class Period:
    """An inclusive range of whole days from ``start`` to ``end``. ``None`` leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    def restrict(self, df: DataFrame, column: str = "report_date") -> DataFrame:
        """Filter ``df`` to rows whose date or timestamp falls within the period.

        The bounds are cast to the column's type to allow predicate pushdown to the file scan.
        """
        if self.start is not None:
            df = df.filter(
                col(column) >= lit(self.start).cast(df.schema[column].dataType)
            )
        if self.end is not None and self.end < date.max:
            exclusive_end = self.end + timedelta(days=1)
            df = df.filter(
                col(column) < lit(exclusive_end).cast(df.schema[column].dataType)
            )
        return df


ALL_TIME = Period()
