"""Rendering of result rows as report lines, inside Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def printable(column: str | Column) -> Column:
    """Text of a value as a report prints it: NULL prints as ``None``."""
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(c.cast("string"), F.lit("None"))


def format_line(template: str, *columns: str | Column) -> Column:
    """``template`` with one ``%s`` per column, filled with :func:`printable` text."""
    return F.format_string(template, *[printable(c) for c in columns])
