"""Counting rows of a many-to-many join without producing the join.

Several analyses count (or sum a measure over) every pair of a person row and
a vehicle row of the same crash, or every triple of charge, person and
vehicle rows.  Producing those pairs makes one output row per pair: a crash
with ``p`` persons and ``u`` vehicles yields ``p * u`` rows, and a placeholder
crash id that collects a large share of all records turns into one enormous
join task.

Instead each side is first reduced to ``(key, group columns, weight)``, where
the weight is the side's row count (or measure sum) for that combination.
The reduced sides are joined on the key and the pair total of a group is the
sum of the products of the weights.  The result is exactly the join-then-count
answer, but a key contributes at most one row per distinct group value on
each side, so no key can skew the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keyed_weights(
    df: DataFrame,
    key: str,
    by: Sequence[str] = (),
    measure: str | Column | None = None,
    name: str = "w",
) -> DataFrame:
    """Reduce one side of a pair join to ``(key, *by, name)``.

    ``name`` holds the number of rows, or the sum of ``measure`` when given,
    per key and group.  Rows whose measure is NULL add nothing to a sum.
    """
    if measure is None:
        weight = F.count(F.lit(1))
    else:
        weight = F.sum(F.col(measure) if isinstance(measure, str) else measure)
    return df.groupBy(key, *by).agg(weight.cast("bigint").alias(name))


def pair_totals(
    sides: Sequence[DataFrame],
    key: str,
    by: Sequence[str] = (),
    name: str = "pair_count",
) -> DataFrame:
    """Sum over shared keys of the product of the sides' weights, per group.

    Each side comes from :func:`keyed_weights` with a distinct weight column
    name.  ``by`` lists the group columns kept in the output (drawn from any
    side).  Without ``by`` the result is one row, ``0`` when no key is shared.
    Sides that carry only the key should come first: they are partitioned by
    the key already, so joining them needs no extra shuffle.
    """
    if len(sides) < 2:
        raise ValueError("pair_totals needs at least two sides")
    weights = []
    joined = None
    for side in sides:
        extra = [c for c in side.columns if c != key and c not in by]
        if len(extra) != 1:
            raise ValueError(f"each side needs exactly one weight column, got {extra}")
        weights.append(extra[0])
        joined = side if joined is None else joined.join(side, key, "inner")
    product = F.col(weights[0])
    for w in weights[1:]:
        product = product * F.col(w)
    total = F.sum(product)
    if by:
        return joined.groupBy(*by).agg(total.cast("bigint").alias(name))
    return joined.agg(F.coalesce(total, F.lit(0)).cast("bigint").alias(name))


def spread_pair_totals(
    weights: DataFrame, labelled: DataFrame, key: str, by: str, name: str = "pair_count", salts: int = 16
) -> DataFrame:
    """:func:`pair_totals` of one selective side and one large side that is shuffled once, as it is.

    ``weights`` comes from :func:`keyed_weights` without group columns and has few keys, as
    after a narrow filter.  Each of its rows is repeated for every salt, and the rows of
    ``labelled`` are dealt to the salts by the task that read them, so a key that holds a
    large share of them is joined by many tasks.  NULL keys never match.
    """
    weight = next(c for c in weights.columns if c != key)
    repeated = weights.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    rows = labelled.where(F.col(key).isNotNull()).select(key, by, (F.spark_partition_id() % salts).alias("_salt"))
    return rows.join(repeated, [key, "_salt"]).groupBy(by).agg(F.sum(weight).cast("bigint").alias(name))
