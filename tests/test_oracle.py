"""Every analysis against its plain SQL statement, run by DuckDB on the same tables.

The SQL statements build every pair and triple the analyses count, so they
are a direct statement of the result; the Spark plans never build them.
Both the sf0.01 tables and the small ``odd`` set (nulls, repeated rows and
repeated keys) are checked.  Results are compared as multisets; ordered
results carry a position column, so order is compared too.
"""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from roadstats.plans import jobs
from roadstats.plans.statements import sql_statement, sql_statement_names
from roadstats.sources import CRASH_TABLES
from tests.conftest import table_folder

FOLDERS = ["sf0.01", "odd"]

#: These add up or multiply fractions, whose last digits depend on the order.
SUMS_OF_FRACTIONS = {"make_injury_ratios", "toll_forecast"}


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in CRASH_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return comparable(con.execute(sql).fetchall())


def comparable(rows) -> list[tuple]:
    """Rows as plain tuples, lists in them as tuples too."""
    return [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows]


def rounded(rows: list[tuple]) -> list[tuple]:
    return [tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in r) for r in rows]


@pytest.mark.parametrize("set_name", FOLDERS)
@pytest.mark.parametrize("name", sql_statement_names())
def test_matches_sql(spark, name, set_name):
    folder = table_folder(set_name)
    got = comparable(getattr(jobs, name)(spark, folder).collect())
    expected = duckdb_rows(folder, sql_statement(name))
    if name in SUMS_OF_FRACTIONS:
        got, expected = rounded(got), rounded(expected)
    assert Counter(got) == Counter(expected)


def test_every_statement_has_a_job():
    for name in sql_statement_names():
        assert callable(getattr(jobs, name, None)), name
