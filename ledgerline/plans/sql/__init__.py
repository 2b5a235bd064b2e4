"""Reference SQL (DuckDB dialect) stating what some datasets return.

Each ``<dataset>.sql`` reads the landing tables as views named after them.
Tests run it next to the Spark dataset and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
