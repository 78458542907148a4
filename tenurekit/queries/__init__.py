"""Predefined queries over a directory of input tables. Each is a function of (spark, data_dir).

Queries that write files use the session's shared scratch directory. For queries expressible in SQL, `sql/`
contains an independent DuckDB reference implementation that the tests compare against.
"""

from __future__ import annotations

from importlib import resources


def sql_definitions() -> dict[str, str]:
    """Return the available SQL definitions, keyed by query name."""
    sql_dir = resources.files(__package__) / "sql"
    entries = sorted(sql_dir.iterdir(), key=lambda entry: entry.name)
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in entries
    }
