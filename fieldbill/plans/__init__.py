"""Report and job plans built from the operators.

``sql/`` holds, for many reports, the same result written as plain SQL over
the stored tables (DuckDB dialect).  It documents each report's semantics in a
second, independent form, and the tests compare the Spark plans with it.
"""

from __future__ import annotations

from importlib import resources


def sql_statement(name: str) -> str | None:
    """The plain-SQL statement of report ``name``, or None if there is none."""
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def sql_statement_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
