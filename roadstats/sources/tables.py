"""Schemas of the six crash tables and the Parquet loader.

There is no crash table of its own: a crash is a ``CRASH_ID`` shared by the
child tables.  No table has a unique key, and nothing here de-duplicates:
repeated rows, corrected versions and the placeholder crash all stay, because
the analyses count them as they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names and Spark types of each table, in the order the record
# system exports them.  Codes such as ZIPs and damage levels stay text.
TABLE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "crash_persons": [
        ("CRASH_ID", "bigint"),
        ("UNIT_NBR", "int"),
        ("PRSN_NBR", "int"),
        ("PRSN_TYPE_ID", "string"),
        ("PRSN_GNDR_ID", "string"),
        ("PRSN_ETHNICITY_ID", "string"),
        ("PRSN_AIRBAG_ID", "string"),
        ("DEATH_CNT", "int"),
        ("TOT_INJRY_CNT", "int"),
        ("DRVR_LIC_TYPE_ID", "string"),
        ("DRVR_LIC_STATE_ID", "string"),
        ("DRVR_ZIP", "string"),
        ("RPT_TS", "timestamp"),
    ],
    "crash_units": [
        ("CRASH_ID", "bigint"),
        ("UNIT_NBR", "int"),
        ("VEH_MAKE_ID", "string"),
        ("VEH_BODY_STYL_ID", "string"),
        ("VEH_COLOR_ID", "string"),
        ("VEH_HNR_FL", "string"),
        ("VEH_DMAG_SCL_1_ID", "string"),
        ("FIN_RESP_PROOF_ID", "string"),
        ("CONTRIB_FACTR_1_ID", "string"),
        ("CONTRIB_FACTR_2_ID", "string"),
        ("RPT_TS", "timestamp"),
    ],
    "crash_charges": [
        ("CRASH_ID", "bigint"),
        ("UNIT_NBR", "int"),
        ("PRSN_NBR", "int"),
        ("CHARGE", "string"),
        ("CITATION_NBR", "string"),
        ("RPT_TS", "timestamp"),
    ],
    "crash_damages": [
        ("CRASH_ID", "bigint"),
        ("DAMAGED_PROPERTY", "string"),
    ],
    "licence_endorsements": [
        ("CRASH_ID", "bigint"),
        ("UNIT_NBR", "int"),
        ("DRVR_LIC_ENDORS_ID", "string"),
    ],
    "licence_restrictions": [
        ("CRASH_ID", "bigint"),
        ("UNIT_NBR", "int"),
        ("DRVR_LIC_RESTRIC_ID", "string"),
    ],
}

CRASH_TABLES: tuple[str, ...] = tuple(TABLE_COLUMNS)

# Records that could not be linked to a crash are filed under this id.  They
# belong to many crashes, so their vehicle and person numbers name nobody.
UNLINKED_CRASH_ID = 99999999

# Columns that none of the ten analyses reads; an export may lack them.
_OPTIONAL_COLUMNS = {"UNIT_NBR", "PRSN_NBR", "CITATION_NBR", "RPT_TS"}
_UNANALYSED_TABLES = {"licence_endorsements", "licence_restrictions"}


def table_path(folder: str, name: str) -> str:
    """Location of one table inside a data folder (``<folder>/<name>.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_crash_tables(
    spark: SparkSession, folder: str, names: Iterable[str] = CRASH_TABLES
) -> dict[str, DataFrame]:
    """Lazily open the named Parquet tables of ``folder``.

    Nothing is scanned here.  Each analysis selects only the columns it
    needs, so the Parquet reader prunes columns and receives pushed filters.
    """
    return {name: spark.read.parquet(table_path(folder, name)) for name in names}


def tables_as_of(tables: Mapping[str, DataFrame], moment: datetime) -> dict[str, DataFrame]:
    """The tables as they stood just before ``moment``, which must have a time zone.

    Rows reported at ``moment`` or later are left out.  Rows without a report
    time, and tables that have none, count in full.
    """
    if moment.tzinfo is None:
        raise ValueError("moment needs a time zone")
    micros = (moment - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)
    known = F.coalesce(F.col("RPT_TS") < F.timestamp_micros(F.lit(micros)), F.lit(True))
    return {name: df.where(known) if "RPT_TS" in df.columns else df for name, df in tables.items()}


def _typed(column: str, spark_type: str) -> Column:
    if spark_type == "string":
        return F.col(column).cast("string").alias(column)
    # try_cast: text that is not a valid value of the type becomes NULL
    # instead of failing the job under ANSI mode.
    return F.expr(f"try_cast(`{column}` AS {spark_type})").alias(column)


def check_columns(df: DataFrame, table: str) -> None:
    """Raise an error if ``df`` lacks a column of ``table`` that one of the ten analyses reads."""
    if table in _UNANALYSED_TABLES:
        return
    missing = [c for c, _ in TABLE_COLUMNS[table] if c not in df.columns and c not in _OPTIONAL_COLUMNS]
    if missing:
        raise ValueError(f"{table}: missing columns {missing}")


def typed_by_name(df: DataFrame, table: str) -> DataFrame:
    """Give the known columns of ``table`` their types, matched by name.

    Columns are bound by header name, never by position, so files that carry
    the columns in another order, or extra columns, load correctly.  Extra
    columns are kept as they are.  A missing column is an error if one of the
    ten analyses reads it; otherwise the result lacks it too.
    """
    check_columns(df, table)
    known = dict(TABLE_COLUMNS[table])
    typed = [_typed(c, known[c]) for c in known if c in df.columns]
    extra = [F.col(f"`{c}`") for c in df.columns if c not in known]
    return df.select(*typed, *extra)


def register_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Register every table as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return dict(tables)


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column: ``table_name``, ``column_name``, ``data_type``, ``non_null_count``.

    ``data_type`` is Spark's simple type name.  Each table is scanned once,
    counting the non-NULL values of all its columns in a single aggregate.
    """
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        counts = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
        rows = ", ".join(
            f"'{f.name}', '{f.dataType.simpleString()}', c{i}" for i, f in enumerate(fields)
        )
        parts.append(
            counts.selectExpr(
                f"'{name}' AS table_name",
                f"stack({len(fields)}, {rows}) AS (column_name, data_type, non_null_count)",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", "column_name", "data_type", F.col("non_null_count").cast("bigint")
    )
