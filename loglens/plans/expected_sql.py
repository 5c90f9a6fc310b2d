"""DuckDB SQL stating the expected result of each job that has an exact answer.

Each ``sql/<job>.sql`` file reads the input tables as views named after them
(``visit_log``, ``cell_log``, ...).  Tests run the SQL in DuckDB and compare
with the Spark job; estimates and jobs whose batching is open have no file.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_sql() -> dict[str, str]:
    """Job name to SQL text."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
