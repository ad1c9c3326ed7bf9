"""Reference SQL for the queries, used to cross-check their results with DuckDB.

Each package stores its statements in `sql/<name>.sql`. A `-- uses: a, b` directive declares a
statement's dependencies, which `build_statement` prepends as CTEs in a WITH clause.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def build_statement(name: str) -> str:
    """Build the named statement with its dependencies, to run against views of the input tables."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_read_sql(dep)}\n)" for dep in _resolve_dependencies(name)
    )
    return f"WITH RECURSIVE {ctes}\nSELECT * FROM {name}"


def has_statement(name: str) -> bool:
    """Return whether the query has a SQL equivalent; models, sketches and samples do not."""
    return name in _files()


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _read_sql(name: str) -> str:
    return _files()[name].read_text(encoding="utf-8").strip()


def _resolve_dependencies(name: str) -> list[str]:
    """Return `name` and its transitive dependencies, deduplicated and in topological order."""
    directives = [
        line
        for line in _read_sql(name).splitlines()
        if line.startswith(_USES_DIRECTIVE)
    ]
    deps = [
        dep.strip()
        for line in directives
        for dep in line.removeprefix(_USES_DIRECTIVE).split(",")
    ]
    return list(
        dict.fromkeys(
            [
                *(cte_name for dep in deps for cte_name in _resolve_dependencies(dep)),
                name,
            ]
        )
    )
