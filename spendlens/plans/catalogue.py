"""Registry of built-in jobs."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from spendlens.plans import (
    allocation,
    attribution,
    campaigns,
    feeds,
    finance,
    loading,
    models,
    reporting,
    runs,
    streams,
)

JOB_MODULES = (
    loading,
    feeds,
    campaigns,
    attribution,
    finance,
    allocation,
    models,
    runs,
    reporting,
    streams,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
