"""Reference queries in DuckDB SQL, used to validate job outputs.

The queries live in ``sql`` folders next to the jobs and read each table as a view of the same name.
A ``-- uses: a, b AS c`` directive includes other files as common table expressions (CTEs).
If a table has no usable rows, the queries omit the fixed rows that a report still emits.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def _read(name: str) -> str:
    (path,) = Path(__file__).parent.rglob(f"{name}.sql")
    return path.read_text(encoding="utf-8")


def _collect_dependencies(query: str, ctes: dict[str, str]) -> dict[str, str]:
    for line in _USES_PATTERN.findall(query):
        for dependency in line.split(", "):
            name, _, alias = dependency.partition(" AS ")
            dependency_sql = _read(name)
            _collect_dependencies(dependency_sql, ctes).setdefault(
                alias or name, dependency_sql
            )
    return ctes


def load_definition(name: str) -> str:
    """Load a job's reference query with its dependencies included as CTEs."""
    query = _read(name)
    ctes = _collect_dependencies(query, {})
    # Inlined CTEs intermittently fail an internal assertion in DuckDB 2.0's operator cache.
    cte_sql = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{body})" for alias, body in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query})" if cte_sql else query
