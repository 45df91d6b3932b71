"""Incremental staging of a growing CSV export: each file once, whole results."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException

from roadstats.plans.jobs import run_crash_analyses, run_crash_analyses_incremental
from roadstats.sources import CRASH_TABLES, read_crash_csv, read_crash_tables
from roadstats.streaming import stage_csv_table
from tests.conftest import table_folder


def drop(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


# Made-up damage records, columns in the reverse of the export order.  An
# unquoted empty field is NULL, a quoted one the empty string.
FIRST_DROP = 'DAMAGED_PROPERTY,CRASH_ID\n,1\n"",2\n"FENCE, POST",3\n'
SECOND_DROP = 'DAMAGED_PROPERTY,CRASH_ID\n,1\nSIGN,x\n'


def test_each_file_is_staged_once_and_typed_by_name(spark, tmp_path):
    source, staging = str(tmp_path / "landing"), str(tmp_path / "staged")
    drop(source, "a.csv", FIRST_DROP)
    first = stage_csv_table(spark, source, "crash_damages", staging)
    assert first.columns == ["CRASH_ID", "DAMAGED_PROPERTY"]
    assert rows(first) == rows(spark.createDataFrame(
        [(1, None), (2, ""), (3, "FENCE, POST")], "CRASH_ID bigint, DAMAGED_PROPERTY string"))

    # A repeated row stays; a key that is not a number reads as NULL.
    drop(source, "b.csv", SECOND_DROP)
    second = rows(stage_csv_table(spark, source, "crash_damages", staging))
    assert second == sorted(
        [(1, None), (2, ""), (3, "FENCE, POST"), (1, None), (None, "SIGN")], key=repr
    )
    # Nothing new: nothing is added.
    assert rows(stage_csv_table(spark, source, "crash_damages", staging)) == second
    batch = read_crash_csv(spark, {"crash_damages": source})["crash_damages"]
    assert rows(batch) == second


def test_a_file_with_an_old_date_is_staged(spark, tmp_path):
    source, staging = str(tmp_path / "landing"), str(tmp_path / "staged")
    drop(source, "a.csv", FIRST_DROP)
    before = stage_csv_table(spark, source, "crash_damages", staging).count()
    drop(source, "b.csv", SECOND_DROP)
    os.utime(os.path.join(source, "b.csv"), (0, 0))
    assert stage_csv_table(spark, source, "crash_damages", staging).count() == before + 2


def test_a_file_that_changed_after_staging_is_an_error(spark, tmp_path):
    source, staging = str(tmp_path / "landing"), str(tmp_path / "staged")
    drop(source, "a.csv", FIRST_DROP)
    before = rows(stage_csv_table(spark, source, "crash_damages", staging))
    drop(source, "a.csv", FIRST_DROP + "FENCE,4\n")
    with pytest.raises(ValueError, match="a.csv"):
        stage_csv_table(spark, source, "crash_damages", staging)
    assert rows(spark.read.parquet(f"{staging}/crash_damages.parquet")) == before


def test_file_with_reordered_header_fails_and_stages_nothing(spark, tmp_path):
    source, staging = str(tmp_path / "landing"), str(tmp_path / "staged")
    drop(source, "a.csv", FIRST_DROP)
    before = rows(stage_csv_table(spark, source, "crash_damages", staging))
    drop(source, "b.csv", "CRASH_ID,DAMAGED_PROPERTY\n4,WALL\n")
    with pytest.raises(StreamingQueryException):
        stage_csv_table(spark, source, "crash_damages", staging)
    assert rows(spark.read.parquet(f"{staging}/crash_damages.parquet")) == before


def test_small_batches_give_the_same_copy(spark, tmp_path):
    source = str(tmp_path / "landing")
    for i in range(4):
        drop(source, f"part-{i}.csv", f"DAMAGED_PROPERTY,CRASH_ID\nP{i},{i}\nQ{i},{i}\n")
    whole = rows(stage_csv_table(spark, source, "crash_damages", str(tmp_path / "one")))
    batched = rows(stage_csv_table(spark, source, "crash_damages", str(tmp_path / "many"), 1))
    assert whole == batched and len(whole) == 8


def test_report_job_over_two_drops_matches_the_whole_tables(spark, tmp_path):
    from roadstats.__main__ import main

    tables = read_crash_tables(spark, table_folder("sf0.001"))
    landing = tmp_path / "landing"
    drops = {}
    for name, df in tables.items():
        # Two disjoint drops that together hold every row of the table.
        drops[name] = df.randomSplit([0.5, 0.5], seed=11)
        drops[name][0].write.options(header="true", escape='"').csv(str(landing / name))
    paths = {name: str(landing / name) for name in CRASH_TABLES}
    staging = str(tmp_path / "staged")
    run_crash_analyses_incremental(spark, paths, staging, str(tmp_path / "reports")).count()
    for name in CRASH_TABLES:
        drops[name][1].write.mode("append").options(header="true", escape='"').csv(str(landing / name))
    assert main(["--csv", str(landing), "--staging", staging, "--out", str(tmp_path / "cli")]) == 0
    latest = run_crash_analyses_incremental(spark, paths, staging, str(tmp_path / "reports"))
    direct = run_crash_analyses(tables, str(tmp_path / "direct"))
    assert rows(latest) == rows(direct)
    staged = read_crash_tables(spark, staging)
    assert {n: staged[n].count() for n in CRASH_TABLES} == {n: tables[n].count() for n in CRASH_TABLES}
