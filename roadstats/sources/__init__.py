"""Readers for the crash tables: typed Parquet, header CSV typed by name, inferred CSV."""

from roadstats.sources.tables import (
    CRASH_TABLES,
    TABLE_COLUMNS,
    column_profile,
    read_crash_tables,
    register_tables,
    tables_as_of,
    typed_by_name,
)
from roadstats.sources.csv import csv_scan_infer, read_crash_csv

__all__ = [
    "CRASH_TABLES",
    "TABLE_COLUMNS",
    "column_profile",
    "csv_scan_infer",
    "read_crash_csv",
    "read_crash_tables",
    "register_tables",
    "tables_as_of",
    "typed_by_name",
]
