"""SQL (DuckDB dialect) that states what a query returns.

Each ``sql/<query>.sql`` file computes the same result as the query of that
name over the landed tables registered as views under their table names. The
files are used to cross-check the Spark jobs on sample data.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
