"""Reference SQL for some jobs, written independently for DuckDB over the raw feeds.

Each ``plans/sql/<job>.sql`` states what the job returns in plain SQL, with the raw
tables registered as views under their own names. Tests compare the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def job_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
