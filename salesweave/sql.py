"""Reference SQL implementations of the jobs, in DuckDB's dialect.

Each job has a ``.sql`` file next to its code that produces the same result without optimizing for
scale, so the two can be compared. A file may depend on the results of other files, which it
declares on a line starting with ``-- needs:``.
"""

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- needs:"


def build_query(name: str) -> str:
    """Build one query over the raw tables from ``<name>.sql``, with its dependencies as CTEs."""
    ctes = [
        f"{cte} AS (\n{_load_sql_files()[cte]})" for cte in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return ``name`` and its transitive dependencies, deduplicated and in topological order."""
    lines = [
        line
        for line in _load_sql_files()[name].splitlines()
        if line.startswith(_DEPENDENCY_PREFIX)
    ]
    deps = [
        dep.strip()
        for line in lines
        for dep in line.removeprefix(_DEPENDENCY_PREFIX).split(",")
    ]
    return list(
        dict.fromkeys(
            [*(cte for dep in deps for cte in _resolve_dependencies(dep)), name]
        )
    )
