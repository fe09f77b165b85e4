"""Reference SQL for the reports, one file per query, written for DuckDB.

Each file states what its query returns over the landed tables registered as
views under their own names (``requests_hourly``, ``api_pulls``, ...).  The
test suite runs them with DuckDB and compares the Spark results row by row.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    """Queries that have a reference SQL file."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    """The reference SQL text of query ``name``."""
    return (_HERE / f"{name}.sql").read_text()
