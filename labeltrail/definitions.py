"""Reference implementations of the jobs, as plain DuckDB SQL over the source tables.

The queries live in the ``sql`` directory next to the jobs. They favour simplicity over
scalability, so they serve both as a readable specification and as an independent check. They are
composed using comment directives:

* ``-- uses: a, b`` makes other queries available as CTEs;
* ``-- include: a`` inlines the SQL of ``a``, to run it on other inputs with the same names;
* ``-- include with its inputs: a`` also inlines the dependencies of ``a``, to run them all on other sources.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INCLUDE_PATTERN = re.compile(r"-- include( with its inputs)?: (\w+)")


def has_definition(name: str) -> bool:
    """Return whether the named job has a SQL definition."""
    return name in _SQL_FILES


def definition(name: str) -> str:
    """Build a self-contained SQL query that computes the named result from the source tables."""
    dependency_graph: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependency_graph[current] = _get_dependencies(current)
        pending += [
            dep for dep in dependency_graph[current] if dep not in dependency_graph
        ]
    *dependencies, _ = TopologicalSorter(dependency_graph).static_order()
    if not dependencies:
        return _render_sql(name)
    ctes = ",\n".join(
        f"{dep} AS MATERIALIZED (\n{_render_sql(dep)})" for dep in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{_render_sql(name)})\n"


def _get_dependencies(name: str) -> list[str]:
    return [
        dep
        for line in _USES_PATTERN.findall(_SQL_FILES[name].read_text())
        for dep in line.split(", ")
    ]


def _render_sql(name: str) -> str:
    return _INCLUDE_PATTERN.sub(
        lambda match: (definition if match[1] else _render_sql)(match[2]),
        _SQL_FILES[name].read_text(),
    )
