"""Reference SQL for validating query results against DuckDB on small datasets.

Each ``.sql`` file sits next to the code it validates and favours readability over performance.
A ``-- uses: a, b`` line declares dependencies on other files, which become available as CTEs.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement(name: str) -> str:
    """Return the SQL in ``<name>.sql`` with its dependencies included."""
    return prepend_ctes(_load_sql_files()[name])


def prepend_ctes(sql: str) -> str:
    """Prepend a statement's transitive dependencies as CTEs, in topological order."""
    dependencies: dict[str, list[str]] = {}
    pending = _parse_dependencies(sql)
    while pending:
        name = pending.pop()
        if name not in dependencies:
            dependencies[name] = _parse_dependencies(_load_sql_files()[name])
            pending += dependencies[name]
    if not dependencies:
        return sql
    ctes = [
        f"{name} AS (\n{_load_sql_files()[name]})"
        for name in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})"


def _parse_dependencies(sql: str) -> list[str]:
    return [name for line in _USES.findall(sql) for name in line.split(", ")]


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
