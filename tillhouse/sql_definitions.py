"""Reference implementations of the jobs in DuckDB SQL, used for tests and cross-checks.

Each package keeps its statements in its `sql` directory, named after their output. A statement
reads the exported tables and can reference any other statement by name. `{{name}}` inlines a
statement instead, so its table references resolve against the enclosing query.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def list_statement_names() -> set[str]:
    """Return the names of all statements, covering both jobs and their shared steps."""
    return set(_load_statements())


def sql_definition(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    statements = _load_statements()
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            statements.keys() & _TABLE_NAME.findall(statements[current])
        )
        pending.extend(
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        )
    ctes = ",\n".join(
        f"{cte} AS (\n{statements[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: sql_definition(match[1]), f"WITH {ctes}\nSELECT * FROM {name}"
    )
