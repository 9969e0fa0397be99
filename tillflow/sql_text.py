"""Access to the DuckDB SQL files that state, independently of the Spark code,
what some queries return. Tests run them over the same tables and compare."""

from __future__ import annotations

import re
from importlib import resources

_SQL_FOLDERS = ("operators", "plans", "streaming")


def _raw(name: str) -> str:
    for folder in _SQL_FOLDERS:
        f = resources.files(f"tillflow.{folder}").joinpath(f"{name}.sql")
        if f.is_file():
            return f.read_text(encoding="utf-8")
    raise KeyError(name)


def reference_sql(name: str) -> str:
    """The text of `<name>.sql`, with each `{other}` placeholder replaced by
    the query `other.sql` states, so one statement can build on another.
    `{other:table}` states it over `table` in place of the table it reads
    (sales_feed or processed_sales)."""
    known = set(available())

    def expand(m: re.Match) -> str:
        inner, table = m.group(1), m.group(2)
        if inner not in known:
            return m.group(0)
        text = reference_sql(inner).strip().rstrip(";")
        if table:
            text = re.sub(r"\b(sales_feed|processed_sales)\b", table, text)
        return "(\n" + text + "\n)"

    return re.sub(r"\{([a-z][a-z_0-9]*)(?::([a-z][a-z_0-9]*))?\}", expand, _raw(name))


def available() -> list[str]:
    names = []
    for folder in _SQL_FOLDERS:
        for f in resources.files(f"tillflow.{folder}").iterdir():
            if f.name.endswith(".sql"):
                names.append(f.name[:-4])
    return sorted(names)
