"""DuckDB SQL that states what some jobs return, used to test them.

Each ``<job>.sql`` file beside this module is a query over the source tables
registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def all_sql() -> dict[str, str]:
    if not _HERE.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}


def sql_for(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
