"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<name>.sql`` file computes the result of the job of that name
directly from the stored tables (``fleet_activity``, ``price_quotes``,
``fleet_lists``), independently of the Spark implementation; the tests run
both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
