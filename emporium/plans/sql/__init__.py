"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file reads the raw inputs as views named after them and
computes the query's result the straightforward way, on one machine.  The
tests compare the Spark queries with these statements on the test tables.
Instants are read in UTC with ``timezone('UTC', ts)``.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """All reference statements, keyed by query name."""
    here = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(here.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
