"""DuckDB SQL stating what some queries return, used to test them.

Each ``sql/<query>.sql`` file beside this module reads the tables as views
named after them.  Percentages are computed on exact integers (prices in
1e-8 units as HUGEINT), because DuckDB divides decimals as doubles.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text, for every file in the sql folder."""
    return {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}
