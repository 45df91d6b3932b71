"""Predicates over raw crash labels.

All string tests are exact and case-sensitive: the export is raw text, and
``'MALE'``, ``'male'`` and ``'MALE '`` are different values.  Predicates
follow SQL three-valued logic, so a NULL input drops the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number: optional blanks, an optional sign, decimal digits only.
_WHOLE_NUMBER = r"^\s*([+-]?[0-9]+)\s*$"


def contains_text(column: str | Column, text: str) -> Column:
    """True when the value holds ``text`` as a substring (``LIKE '%text%'``)."""
    c = F.col(column) if isinstance(column, str) else column
    return c.contains(text)


def whole_number(column: str | Column, spark_type: str = "bigint") -> Column:
    """Read a code column as a whole number, or NULL.

    ``'5'``, ``' 7 '`` and ``'+5'`` read as numbers; ``'6.0'``, ``'DAMAGED 5'``,
    ``'NA'``, the empty string and NULL read as NULL.  Nothing raises, whatever
    the ANSI setting, and a number too large for ``spark_type`` is NULL.
    """
    c = F.col(column) if isinstance(column, str) else column
    digits = F.regexp_extract(c, _WHOLE_NUMBER, 1)
    return F.when(digits != "", digits.try_cast(spark_type))


def whole_number_above(column: str | Column, above: int) -> Column:
    """Whether :func:`whole_number` exceeds ``above`` (not negative), however many digits it has."""
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(whole_number(c) > above, c.rlike(r"^\s*\+?0*[1-9][0-9]{18,}\s*$"))
