"""Reference SQL: independent statements of what some jobs return.

Each ``sql/<name>.sql`` file states, in plain SQL over the input tables
registered as views under their own names, the result of the job of the same
name.  Tests run them in DuckDB and compare with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statement(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_statements() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
