"""Small hand-made crash tables for edge-case tests.

Every value here is made up for the tests.  Builders fill unspecified
columns with NULL, so a test states only the columns it is about.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadstats.sources import TABLE_COLUMNS

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
}

REPORTED = datetime(2021, 1, 1, 12, 0, 0)


def schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(c, _TYPES[t]) for c, t in TABLE_COLUMNS[table]])


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A table of ``name`` holding ``rows`` (dicts of column values)."""
    columns = [c for c, _ in TABLE_COLUMNS[name]]
    filled = []
    for r in rows:
        r = dict(r)
        if "RPT_TS" in columns:
            r.setdefault("RPT_TS", REPORTED)
        if "UNIT_NBR" in columns and name != "crash_charges":
            r.setdefault("UNIT_NBR", 1)
        if "PRSN_NBR" in columns and name == "crash_persons":
            r.setdefault("PRSN_NBR", 1)
        unknown = set(r) - set(columns)
        assert not unknown, unknown
        filled.append(tuple(r.get(c) for c in columns))
    return spark.createDataFrame(filled, schema(name))


def persons(spark, rows):
    return table(spark, "crash_persons", rows)


def units(spark, rows):
    return table(spark, "crash_units", rows)


def charges(spark, rows):
    return table(spark, "crash_charges", rows)


def damages(spark, rows):
    return table(spark, "crash_damages", rows)
