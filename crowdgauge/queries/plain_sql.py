"""Loader for the plain SQL files stored alongside the queries."""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_plain_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_plain_sql(name: str) -> str:
    """Read `<name>.sql`, recursively replacing `${other}` with the contents of `<other>.sql`."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: load_plain_sql(match[1]), sql)
