"""Rankings, top-k and top-per-group selections.

Orderings that must be total (top-k lists, positions) break ties by the group
value ascending in binary order with NULL last, so results are deterministic.
Dense ranks never get a tie-breaker: equal measures share a place.

The windows without ``partitionBy`` run on a single partition.  They are only
applied to aggregated inputs (one row per label), and with a rank filter
Spark inserts a partial ``WindowGroupLimit`` before the single-partition
exchange, so only the leading rows of each partition move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def descending_then_key(measure: str, *keys: str) -> list[Column]:
    """``measure`` descending, then each key ascending with NULL last."""
    return [F.col(measure).desc()] + [F.col(k).asc_nulls_last() for k in keys]


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number all rows ``1..n`` in ``order``; no number repeats."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their position ``1..k``; ties are cut."""
    return number_rows(df, order, name).where(F.col(name) <= k)


def arg_max(df: DataFrame, measure: str, key: str) -> DataFrame:
    """The single row with the largest ``measure``; ties go to the smallest key, NULL last."""
    return top_k(df, descending_then_key(measure, key), 1, "_position").drop("_position")


def dense_rank_band(
    df: DataFrame, measure: str, lo: int, hi: int, name: str = "place"
) -> DataFrame:
    """Rows whose dense rank by ``measure`` descending lies in ``[lo, hi]``.

    Equal measures share a place and the next smaller measure takes the next
    place, so ties can return more than ``hi - lo + 1`` rows.
    """
    ranked = df.withColumn(name, F.dense_rank().over(Window.orderBy(F.col(measure).desc())))
    return ranked.where((F.col(name) >= lo) & (F.col(name) <= hi))


def top_per_group_with_ties(df: DataFrame, by: str | Sequence[str], measure: str) -> DataFrame:
    """Every row whose ``measure`` equals the largest of its ``by`` group; ties kept."""
    cols = [by] if isinstance(by, str) else list(by)
    w = Window.partitionBy(*cols).orderBy(F.col(measure).desc())
    return df.withColumn("_place", F.dense_rank().over(w)).where(F.col("_place") == 1).drop("_place")
