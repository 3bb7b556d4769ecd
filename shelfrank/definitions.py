"""Reference SQL definitions of the job outputs, in the DuckDB dialect.

The queries live in the `sql` directories next to the jobs. They specify each job's output without its
optimisations, and the tests compare the jobs against them. A file's `-- uses:` line lists its dependencies.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib import resources
from importlib.resources.abc import Traversable

_PACKAGES = ("shelfrank.plans", "shelfrank.streaming")
_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def definition(name: str) -> str:
    """Build a self-contained query over the source tables, with the definition's dependencies inlined as CTEs."""
    queries, deps, pending = {}, {}, [name]
    while pending:
        current = pending.pop()
        queries[current] = _find_sql_files()[current].read_text(encoding="utf-8")
        deps[current] = [
            dep
            for line in _USES_DIRECTIVE_PATTERN.findall(queries[current])
            for dep in line.split(", ")
        ]
        pending += [dep for dep in deps[current] if dep not in queries]
    ctes = ",\n".join(
        f"{cte_name} AS (\n{queries[cte_name]})"
        for cte_name in TopologicalSorter(deps).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def list_definition_names() -> list[str]:
    """Return the sorted names of all definitions, covering both jobs and shared intermediate steps."""
    return sorted(_find_sql_files())


def _find_sql_files() -> dict[str, Traversable]:
    sql_dirs = (resources.files(package) / "sql" for package in _PACKAGES)
    return {
        path.name.removesuffix(".sql"): path
        for sql_dir in sql_dirs
        for path in sql_dir.iterdir()
    }
