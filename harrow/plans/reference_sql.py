"""Reference SQL for queries whose result SQL can state directly.

Each ``sql/<query>.sql`` file computes what the query of that name returns,
written for DuckDB over views named after the raw tables. The test suite runs
both and compares the rows; the SQL is a specification, not an execution
path of the library.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL of query ``name``, or None if it has none."""
    path = resources.files("harrow.plans").joinpath("sql", f"{name}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None


def queries_with_reference_sql() -> list[str]:
    """Names of all queries that have reference SQL."""
    folder = resources.files("harrow.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
