"""Helpers for aliasing columns and exploding rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, lit, struct

# Sentinel keys for the grand total row and for touchpoints without a campaign.
ALL_GROUPS = "(all)"
NO_CAMPAIGN = "(none)"


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each input row into one row per record. Records map column names to columns or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))
