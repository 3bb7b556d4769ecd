"""Reference queries, in DuckDB's dialect, for the corpus jobs that can be expressed in SQL."""

from __future__ import annotations

from importlib import resources


def definition(name: str) -> str:
    """Load the named query from the `sql` directory. Each is a self-contained query over the corpus tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
