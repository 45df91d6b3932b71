"""Checks of an export before it is analysed.

Every row with a finding is written out whole, with its findings, so that the
owners of the records can review it; the counts are read from what was written.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstats.operators import distinct_keys
from roadstats.plans.analyses import KEY, PERSON_KEY, UNIT_KEY
from roadstats.sources.tables import UNLINKED_CRASH_ID

#: Columns that name a record of the tables that keep several versions of one.
RECORD_KEYS = {"crash_persons": PERSON_KEY, "crash_units": UNIT_KEY}

FINDINGS = ("repeated", "unlinked", "outdated", "orphan")

#: Copies of one row that a single task writes out.
COPIES_AT_ONCE = 10_000


def _in_units(table: DataFrame, rows: DataFrame, units: DataFrame) -> DataFrame:
    """``rows`` with ``_orphan``: whether the crash, or the vehicle where one is named, has no row in ``units``."""
    vehicles = distinct_keys(units.where(F.col(KEY) != UNLINKED_CRASH_ID), *UNIT_KEY).groupBy(KEY).agg(
        F.collect_set("UNIT_NBR").alias("_vehicles"))
    known = F.col("_vehicles").isNotNull()
    if "UNIT_NBR" in table.columns:
        known = known & (F.col("UNIT_NBR").isNull() | F.array_contains("_vehicles", F.col("UNIT_NBR")))
    return rows.join(vehicles, KEY, "left").withColumn("_orphan", ~F.coalesce(known, F.lit(False))).drop("_vehicles")


def flagged_rows(name: str, table: DataFrame, units: DataFrame) -> DataFrame:
    """Every row of ``table`` that has a finding: its columns, then ``table_name`` and ``findings``.

    A row is ``repeated`` if an equal one was counted before, ``unlinked`` if it
    could not be linked to a crash, ``outdated`` if another row of its record
    has a later report time, and ``orphan`` if its vehicle, or its crash where
    it names no vehicle, is missing from ``units``.  Unlinked rows are never
    outdated or orphans.

    Equal rows are counted before anything moves and judged once.  In the end
    each copy gets a row of its own again, in blocks, so that the copies of one
    row are written by many tasks.
    """
    counted = table.groupBy(*table.columns).agg(F.count("*").alias("_copies"))
    unlinked = F.col(KEY).eqNullSafe(F.lit(UNLINKED_CRASH_ID))
    linked = counted.where(~unlinked)
    linked = linked.withColumn("_orphan", F.lit(False)) if name == "crash_units" else _in_units(table, linked, units)
    outdated: Column = F.lit(False)
    if name in RECORD_KEYS:
        latest = F.max("RPT_TS").over(Window.partitionBy(*RECORD_KEYS[name]))
        outdated = F.coalesce(F.col("RPT_TS") < latest, F.lit(False))
    judged = linked.withColumn("_outdated", outdated).withColumn("_unlinked", F.lit(False)).unionByName(
        counted.where(unlinked).select(
            "*", F.lit(False).alias("_orphan"), F.lit(False).alias("_outdated"), F.lit(True).alias("_unlinked")))

    own = F.array_compact(F.array(*[F.when(F.col(f"_{f}"), F.lit(f)) for f in FINDINGS[1:]]))
    found = judged.select(*table.columns, "_copies", own.alias("_own")).where((F.size("_own") > 0) | (F.col("_copies") > 1))
    blocks = found.withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1, F.lit(COPIES_AT_ONCE))))
    last = F.least(F.col("_block") + COPIES_AT_ONCE, F.col("_copies")) - 1
    copies = blocks.repartition(*table.columns, "_block").withColumn("_copy", F.explode(F.sequence("_block", last)))
    findings = F.when(F.col("_copy") > 0, F.concat(F.array(F.lit(FINDINGS[0])), "_own")).otherwise(F.col("_own"))
    return copies.select(*table.columns, F.lit(name).alias("table_name"), findings.alias("findings")).where(
        F.size("findings") > 0)


def crash_export_audit(tables: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Write the flagged rows of every table under ``out`` and count the findings.

    ``out`` must be new; each table's rows go to ``<out>/<table>`` as Parquet
    (see :func:`flagged_rows`).  One row per table: ``table_name``,
    ``table_rows``, ``repeated_rows``, ``unlinked_rows``, ``outdated_rows`` (NULL
    for tables whose records have no versions), ``orphan_rows`` and
    ``flagged_rows``, the rows with any finding.
    """
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name, table in tables.items():
        path = f"{out.rstrip('/')}/{name}"
        flagged_rows(name, table, tables["crash_units"]).write.mode("errorifexists").parquet(path)
        found = {f: F.count_if(F.array_contains("findings", f)) for f in FINDINGS}
        if name not in RECORD_KEYS:
            found["outdated"] = F.lit(None).cast("bigint")
        counts.append(spark.read.parquet(path).agg(
            *[found[f].alias(f"{f}_rows") for f in FINDINGS], F.count("*").alias("flagged_rows")
        ).select(F.lit(name).alias("table_name"), table.agg(F.count("*")).scalar().alias("table_rows"), "*"))
    result = counts[0]
    for count in counts[1:]:
        result = result.unionByName(count)
    return result
