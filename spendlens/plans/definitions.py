"""SQL definitions of the deterministic jobs: reference queries that the tests validate job output against.

``sql/<job>.sql`` is a DuckDB query over the source tables. It may also reference the CTEs defined in ``sql/shared``.
"""

from __future__ import annotations

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_SQL_DIR = files(__package__) / "sql"


def list_defined_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a SQL definition."""
    return sorted(_read_sql_files(_SQL_DIR))


def get_definition_sql(job_name: str) -> str:
    """Return a job's SQL definition as a self-contained query."""
    return prepend_shared_ctes((_SQL_DIR / f"{job_name}.sql").read_text())


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that ``query`` depends on, in dependency order."""
    shared_ctes = _read_sql_files(_SQL_DIR / "shared")
    required_ctes: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
            if name in shared_ctes and name not in required_ctes:
                collect_dependencies(shared_ctes[name])
                required_ctes[name] = shared_ctes[name]

    collect_dependencies(query)
    if not required_ctes:
        return query
    ctes_sql = ",\n".join(
        f"{name} AS (\n{statement})" for name, statement in required_ctes.items()
    )
    return f"WITH {ctes_sql}\nSELECT * FROM (\n{query})"


def _read_sql_files(folder: Traversable) -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text()
        for file in folder.iterdir()
        if file.name.endswith(".sql")
    }
