"""The export audit and the comparison of reports over time, on hand-worked rows and against SQL."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone

import duckdb
import pytest

from roadstats.plans import audit, jobs
from roadstats.plans.reports import compare_reports
from roadstats.plans.statements import sql_statement
from roadstats.sources import CRASH_TABLES, tables_as_of
from roadstats.sources.tables import UNLINKED_CRASH_ID
from tests.conftest import table_folder
from tests.rows import charges, damages, persons, table, units

EARLY, LATE = datetime(2021, 1, 1), datetime(2021, 6, 1)


def findings(df, *columns) -> Counter:
    return Counter((*[r[c] for c in columns], " ".join(r.findings)) for r in df.collect())


def test_findings_of_hand_worked_rows(spark):
    u = units(spark, [{"CRASH_ID": 1}, {"CRASH_ID": 1, "UNIT_NBR": 2}, {"CRASH_ID": UNLINKED_CRASH_ID, "UNIT_NBR": 5}])
    p = persons(spark, [
        {"CRASH_ID": 1, "RPT_TS": EARLY}, {"CRASH_ID": 1, "RPT_TS": EARLY}, {"CRASH_ID": 1, "RPT_TS": LATE},
        {"CRASH_ID": 1, "UNIT_NBR": 5, "RPT_TS": LATE},
        {"CRASH_ID": 2, "RPT_TS": EARLY}, {"CRASH_ID": 2, "RPT_TS": LATE}, {"CRASH_ID": 2, "RPT_TS": LATE},
        {"CRASH_ID": UNLINKED_CRASH_ID, "RPT_TS": EARLY}, {"CRASH_ID": UNLINKED_CRASH_ID, "RPT_TS": LATE},
        {"CRASH_ID": UNLINKED_CRASH_ID, "RPT_TS": LATE}])
    assert findings(audit.flagged_rows("crash_persons", p, u), "CRASH_ID", "UNIT_NBR", "RPT_TS") == Counter({
        (1, 1, EARLY, "outdated"): 1, (1, 1, EARLY, "repeated outdated"): 1, (1, 5, LATE, "orphan"): 1,
        (2, 1, EARLY, "outdated orphan"): 1, (2, 1, LATE, "orphan"): 1, (2, 1, LATE, "repeated orphan"): 1,
        (UNLINKED_CRASH_ID, 1, EARLY, "unlinked"): 1, (UNLINKED_CRASH_ID, 1, LATE, "unlinked"): 1,
        (UNLINKED_CRASH_ID, 1, LATE, "repeated unlinked"): 1})
    # A charge without a vehicle number needs only its crash, and so does damaged property.
    c = charges(spark, [{"CRASH_ID": 1}, {"CRASH_ID": 1, "UNIT_NBR": 3}, {"CRASH_ID": 3}])
    assert findings(audit.flagged_rows("crash_charges", c, u), "CRASH_ID", "UNIT_NBR") == {(1, 3, "orphan"): 1, (3, None, "orphan"): 1}
    d = damages(spark, [{"CRASH_ID": 1}, {"CRASH_ID": 1}, {"CRASH_ID": 3}])
    assert findings(audit.flagged_rows("crash_damages", d, u), "CRASH_ID") == {(1, "repeated"): 1, (3, "orphan"): 1}


def test_each_copy_of_a_much_repeated_row_is_written(spark, monkeypatch):
    monkeypatch.setattr(audit, "COPIES_AT_ONCE", 7)
    d = damages(spark, [{"CRASH_ID": 1}] * 50)
    assert findings(audit.flagged_rows("crash_damages", d, units(spark, [{"CRASH_ID": 1}])), "CRASH_ID") == {(1, "repeated"): 49}


def test_flagged_rows_are_written_whole(spark, out_dir):
    folder = table_folder("odd")
    tables = jobs.load_tables(spark, folder)
    counts = {r.table_name: r for r in audit.crash_export_audit(tables, f"{out_dir}/audit").collect()}
    assert set(counts) == set(CRASH_TABLES)
    for name, df in tables.items():
        written = spark.read.parquet(f"{out_dir}/audit/{name}")
        assert written.columns == [*df.columns, "table_name", "findings"]
        assert written.count() == counts[name].flagged_rows
        assert written.drop("table_name", "findings").exceptAll(df).count() == 0
    empty = {name: df.limit(0) for name, df in tables.items()}
    assert {(r.table_rows, r.flagged_rows) for r in audit.crash_export_audit(empty, f"{out_dir}/empty").collect()} == {(0, 0)}


def lines_in_duckdb(folder: str, condition: str) -> dict:
    con = duckdb.connect()
    for name in CRASH_TABLES:
        path = f"read_parquet('{folder}/{name}.parquet')"
        columns = [c[0] for c in con.execute(f"DESCRIBE SELECT * FROM {path}").fetchall()]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM {path}" + (f" WHERE {condition}" if "RPT_TS" in columns else ""))
    found: dict = {}
    for analysis, position, line in sorted(con.execute(sql_statement("crash_analysis_run")).fetchall()):
        occurrence = sum(key[:2] == (analysis, line) for key in found)
        found[analysis, line, occurrence] = position
    return found


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Auckland"])
def test_restatements_compare_both_states_of_the_tables(spark, zone):
    folder = table_folder("sf0.01")
    before = lines_in_duckdb(folder, "epoch_us(RPT_TS) < 1640995200000000")
    now = lines_in_duckdb(folder, "TRUE")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = jobs.report_restatements(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before != now
    assert Counter(map(tuple, found)) == Counter((a, line, before.get((a, line, n)), now.get((a, line, n))) for a, line, n in before | now)


def test_repeated_lines_are_matched_in_order(spark):
    def report(*lines):
        return spark.createDataFrame([(1, n, line) for n, line in enumerate(lines, 1)], "analysis int, position int, line string")

    found = compare_reports(report("a", "b", "a", "c"), report("b", "a", "d", "a", "a")).collect()
    assert Counter(map(tuple, found)) == Counter(
        [(1, "a", 1, 2), (1, "a", 3, 4), (1, "a", None, 5), (1, "b", 2, 1), (1, "c", 4, None), (1, "d", None, 3)])


def test_tables_as_of_a_moment(spark):
    tables = {"crash_units": units(spark, [{"CRASH_ID": 1, "RPT_TS": EARLY}, {"CRASH_ID": 2, "RPT_TS": LATE}, {"CRASH_ID": 3, "RPT_TS": None}]),
              "crash_damages": damages(spark, [{"CRASH_ID": 4}]),
              "licence_restrictions": table(spark, "licence_restrictions", [])}
    known = tables_as_of(tables, LATE.replace(tzinfo=timezone.utc))
    assert [r.CRASH_ID for r in known["crash_units"].collect()] == [1, 3]
    assert known["crash_damages"].count() == 1
    with pytest.raises(ValueError):
        tables_as_of(tables, LATE)
