"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file computes the same table as the job of that name,
over the same Parquet tables registered as views under their table names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
