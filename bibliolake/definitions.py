"""Reference SQL queries for validating the exact (non-approximate) jobs with DuckDB.

Each package stores them in its ``sql`` directory, one query per file. They read the archive tables
and are independent of the Spark code. A file may call the macros in ``macros.sql``, and may
reference other files as tables by listing them in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_MACRO_PATTERN = re.compile(
    r"^CREATE MACRO (\w+)\(value\) AS\s+(.+?);$", re.MULTILINE | re.DOTALL
)
_MACRO_ARGUMENT_PATTERN = r"\(((?:[^()]|\([^()]*\))*)\)"


def load_definition(name: str) -> str:
    """Load the named SQL file as a single statement that depends only on the archive tables."""
    return inline_dependencies(_read_sql_file(name))


def inline_dependencies(query: str) -> str:
    """Return ``query`` with its dependencies inlined as CTEs and its macros expanded."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
            if name not in ctes:
                collect_dependencies(_read_sql_file(name))
                ctes[name] = _read_sql_file(name)

    collect_dependencies(query)
    if ctes:
        cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
        query = f"WITH {cte_sql}\nSELECT * FROM (\n{query})"
    for macro, body in _MACRO_PATTERN.findall(_read_sql_file("macros")):
        template = body.replace("\\", r"\\").replace("value", r"(\1)")
        query = re.sub(rf"\b{macro}{_MACRO_ARGUMENT_PATTERN}", f"({template})", query)
    return query


def _read_sql_file(name: str) -> str:
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")
