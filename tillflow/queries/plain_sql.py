"""Reference implementations of the queries in DuckDB SQL, used by the tests to compute expected results.

Each file in ``sql/`` is a single SELECT over the exported tables and the dependencies listed in its ``-- uses:`` line.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL file exists for the named query."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def resolve_definitions(name: str) -> dict[str, str]:
    """Return the SQL for a query and its transitive dependencies, keyed by name in dependency order."""
    query_sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    deps = re.findall(
        r"\w+", " ".join(re.findall(r"^-- uses:(.*)", query_sql, re.MULTILINE))
    )
    return {
        dep_name: sql
        for dep in deps
        for dep_name, sql in resolve_definitions(dep).items()
    } | {name: query_sql}


def statement(name: str) -> str:
    """Build a self-contained SQL statement for the named query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in resolve_definitions(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
