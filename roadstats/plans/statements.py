"""Plain SQL statements of what the analyses return.

Each ``sql/<name>.sql`` file states one analysis as a direct join-and-count
query over the tables registered as views under their names.  They are
executable specifications: they build every pair the analysis counts, so they
are meant for small inputs and for testing the Spark plans against.
"""

from __future__ import annotations

from importlib import resources


def sql_statement(name: str) -> str:
    """The SQL text stored for query ``name``."""
    return resources.files("roadstats.plans").joinpath("sql", f"{name}.sql").read_text("utf-8")


def sql_statement_names() -> list[str]:
    """Names of all stored statements."""
    folder = resources.files("roadstats.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
