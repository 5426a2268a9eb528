"""Reference SQL, in DuckDB's dialect, that defines the expected results of the queries.

Each statement is stored next to its query as ``<name>.sql`` and reads the input tables as views.
They are written for clarity, not for scale, and the tests validate the Spark jobs against them.
A ``-- uses: a, b`` directive includes ``a.sql`` and ``b.sql`` as common table expressions (CTEs),
and ``view=a`` overrides an input view with ``a.sql``.
"""

import functools
import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@functools.cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(query_name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return query_name in _find_sql_files()


def build_statement(query_name: str) -> str:
    """Build the full SQL statement for a query, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    body = _read_sql(query_name, ctes)
    cte_sql = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{body})" if ctes else body


def _read_sql(query_name: str, ctes: dict[str, str]) -> str:
    sql = _find_sql_files()[query_name].read_text(encoding="utf-8")
    for directive in _USES_PATTERN.findall(sql):
        for dependency in directive.split(", "):
            alias, _, source = dependency.partition("=")
            if alias not in ctes:
                ctes[alias] = _read_sql(source or alias, ctes)
    return sql
