"""Access to the reference SQL files stored beside the query modules."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    """SQL text of ``<name>.sql`` (DuckDB dialect, tables as views by name)."""
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
