"""DuckDB SQL that states what a query returns, used to check the Spark jobs.

Each statement is a ``.sql`` file in ``sql/`` named after the query it describes and runs
over views named like the input tables. Shared steps (the Bronze parsing rules, Silver
cleaning and the Gold history) are files of their own, included where a statement has a
``/*name*/`` marker.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
# Shared steps, included by statements rather than describing a query of their own.
FRAGMENTS = ("bronze_parsed", "silver_cleaned", "silver_rows", "gold_history_rows", "distinct_bars")
_MARKER = re.compile(r"/\*(\w+)\*/")


def statement(name: str) -> str:
    """The full SQL of a statement, with every included step expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _MARKER.sub(lambda m: statement(m.group(1)), text)


def statements() -> dict[str, str]:
    """Every query statement by name."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in FRAGMENTS)
    return {n: statement(n) for n in names}
