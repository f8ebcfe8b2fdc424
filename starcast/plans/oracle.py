"""Independent SQL statements (DuckDB dialect) of what the exact jobs return.

Each ``sql/<query>.sql`` file is an independent statement of one job's result
over the tables registered as views under their own names; the tests compare
every job with its statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Every statement, keyed by the job it describes."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
