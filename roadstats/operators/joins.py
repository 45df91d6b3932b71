"""Existence tests and top-N membership joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.operators.aggregate import distinct_keys, group_count
from roadstats.operators.ranking import descending_then_key, top_k


def keys_on_both_sides(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Distinct values of ``key`` that occur in both ``a`` and ``b``.

    Both sides are reduced to their distinct keys before the join, so a key
    with many rows on either side costs one row, and the semi-join runs on
    two inputs already partitioned by ``key``.  NULL keys never match.
    """
    return distinct_keys(a, key).join(distinct_keys(b, key), key, "left_semi")


def top_values(df: DataFrame, column: str, n: int, name: str = "rows") -> DataFrame:
    """The values of ``column`` among the ``n`` commonest groups of ``df``.

    Groups are ordered by row count descending, then value ascending with
    NULL last.  A NULL group can take one of the ``n`` slots, but it is left
    out of the result because NULL matches nothing in a join.  At most ``n``
    rows, whatever the size of ``df``.
    """
    counted = group_count(df, column, name)
    ranked = top_k(counted, descending_then_key(name, column), n, "_position")
    return ranked.where(F.col(column).isNotNull()).select(column)


def rows_with_top_values(df: DataFrame, base: DataFrame, column: str, n: int) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among the ``n`` commonest values of ``base``.

    The value list holds at most ``n`` rows, so it is broadcast: the large
    side is filtered in place without a shuffle.
    """
    return df.join(F.broadcast(top_values(base, column, n)), column, "left_semi")
