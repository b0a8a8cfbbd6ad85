"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each definition is a file in the `sql` folder next to the code it describes. Definitions favor
simplicity over scalability, and the tests compare the Spark jobs against them. A `-- uses: a, b`
line declares dependencies on other definitions, which are included as CTEs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    all_deps = [
        dep for direct_dep in direct_deps for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*all_deps, name]))


def has_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _load_statements()


def build_sql_with_definitions(statement: str, *names: str) -> str:
    """Prepend the named definitions and their dependencies to a SELECT statement as CTEs."""
    cte_names = dict.fromkeys(
        dep for name in names for dep in _resolve_dependencies(name)
    )
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})" for cte_name in cte_names
    )
    return f"WITH {ctes}\n{statement}"


def sql_definition(name: str) -> str:
    """Build a self-contained query over the source tables for the named definition."""
    return build_sql_with_definitions(f"SELECT * FROM {name}", name)
