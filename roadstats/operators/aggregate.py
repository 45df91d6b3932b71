"""Distinct keys and grouped counts.

The counts aggregate in two steps (a partial hash aggregate before the
shuffle, a final one after), so a key that holds a large share of the rows is
collapsed inside each map task before anything moves.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that :func:`deal_by_key` gives to a task, on average.
ROWS_PER_TASK = 1_000_000


def distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """The distinct values of ``keys``; a NULL key survives as one row."""
    return df.select(*keys).distinct()


def count_distinct_keys(df: DataFrame, key: str, name: str = "crash_count") -> DataFrame:
    """One row: the number of distinct ``key`` values, NULL counting once; 0 if empty.

    Written as DISTINCT followed by ``count(*)`` rather than
    ``count(DISTINCT key)``, which would skip a NULL key.
    """
    return distinct_keys(df, key).agg(F.count(F.lit(1)).cast("bigint").alias(name))


def group_count(df: DataFrame, by: str | list[str], name: str = "n") -> DataFrame:
    """Rows per group of ``by``; NULL is a group of its own."""
    cols = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).cast("bigint").alias(name))


def deal_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys``, over more tasks the more rows it has.

    For groupings and windows that sort whole rows: a task then needs the same
    memory however large the table is.  There are never fewer tasks than
    ``spark.sql.shuffle.partitions``.  The rows are counted first, so pass a table
    that is cheap to count, and keys that no large share of the rows has in common.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, math.ceil(df.count() / ROWS_PER_TASK)), *keys)


def latest_versions(df: DataFrame, keys: list[str], version: str = "RPT_TS") -> DataFrame:
    """One row per ``keys``: the version with the largest ``version`` value.

    Repeated rows collapse into one.  Two different rows with the same
    ``version`` are told apart by the remaining columns in table order, the
    larger value winning and NULL counting as smallest, so the choice never
    depends on row order or partitioning.  The maximum of a struct is found by
    sorting, so the rows are dealt out by key before (see :func:`deal_by_key`):
    no task sorts more of them when the table grows.
    """
    rest = [c for c in df.columns if c not in keys and c != version]
    latest = F.max(F.struct(version, *rest)).alias("_latest")
    picked = deal_by_key(df, *keys).groupBy(*keys).agg(latest)
    return picked.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [version, *rest]]).select(
        *df.columns
    )


def label_rollup(
    labelled: DataFrame,
    label: str,
    facts: DataFrame,
    key: list[str],
    sums: dict[str, Column] | None = None,
) -> DataFrame:
    """Per value of ``label``: its distinct keys and the totals of their fact rows.

    ``labelled`` gives each key (the ``key`` columns) one or more labels;
    NULL is a label of its own, and a key counts once under each distinct
    label it carries.  ``facts`` holds the rows that describe a key, such as
    charges naming a vehicle; fact rows whose key carries no label take no
    part.  Columns: ``label``, ``keys`` (keys carrying it), ``keys_with_facts``
    (those with at least one fact row), ``fact_rows`` and one column per
    entry of ``sums``, the fact rows' values of that expression summed as
    bigint (NULL adds nothing; no values give 0).

    Both tables are stacked and grouped once by key, in place of
    de-duplicating each side and joining them on the key.  That is one
    shuffle, combined map-side: each key keeps the set of its distinct labels
    and the partial totals, so a key repeated in a third of all rows costs one
    short row per map task.  The sets are bounded by the number of labels.
    """
    sums = dict(sums or {})
    label_type = labelled.select(F.struct(F.col(label).alias("v"))).schema[0].dataType
    no_label = F.lit(None).cast(label_type)
    tagged = labelled.select(
        *key,
        F.struct(F.col(label).alias("v")).alias("_label"),
        F.lit(0).alias("_rows"),
        *[F.lit(None).cast("bigint").alias(f"_{n}") for n in sums],
    )
    described = facts.select(
        *key,
        no_label.alias("_label"),
        F.lit(1).alias("_rows"),
        *[expr.cast("bigint").alias(f"_{n}") for n, expr in sums.items()],
    )
    totals = [F.sum(f"_{n}").alias(f"_{n}") for n in ["rows", *sums]]
    per_key = tagged.unionByName(described).groupBy(*key).agg(
        F.collect_set("_label").alias("_labels"), *totals
    )
    each_label = per_key.select(
        F.explode("_labels").alias("_label"), *[f"_{n}" for n in ["rows", *sums]]
    )
    return each_label.groupBy(F.col("_label.v").alias(label)).agg(
        F.count(F.lit(1)).cast("bigint").alias("keys"),
        F.count(F.when(F.col("_rows") > 0, 1)).cast("bigint").alias("keys_with_facts"),
        F.sum("_rows").cast("bigint").alias("fact_rows"),
        *[F.coalesce(F.sum(f"_{n}"), F.lit(0)).cast("bigint").alias(n) for n in sums],
    )
