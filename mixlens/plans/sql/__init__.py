"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file is named after the query whose result it computes.  The SQL runs
over views named after the feed tables and serves as an independent check of
the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
