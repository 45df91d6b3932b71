"""CSV exports with damaged records: good rows load as they are, the others are set aside as they were read."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql.types import IntegerType

from roadstats.plans import jobs
from roadstats.sources.damaged import judge_records
from tests.test_plans import plan

#: Made-up charge records, some of them damaged on purpose.
RECORDS = [
    '1,1,1,"SPEEDING, ""FAST""",C1,2021-01-01T00:00:00Z',
    '2,,,"TWO\nLINES",,',
    '3,"", 4,QUOTED EMPTY NUMBER AND A BLANK,"",',
    '4,1,1,"A, B",C4,2021-01-01T00:00:00Z,X',
    '5,1,1,"A\nB",C5',
    'X6,1,1,A,C6,2021-01-01T00:00:00Z',
    '7,1,1,A,C7,yesterday',
    'X8,1,1,A',
]


def load(spark, out_dir, records):
    folder = Path(out_dir, "export")
    folder.mkdir()
    header = "CRASH_ID,UNIT_NBR,PRSN_NBR,CHARGE,CITATION_NBR,RPT_TS"
    for i in range(2):
        Path(folder, f"{i}.csv").write_text("\n".join([header, *records[i::2]]) + "\n")
    return jobs.load_damaged_export(spark, {"crash_charges": str(folder)}, f"{out_dir}/sorted", multiline=True).collect()


def test_damaged_records_are_set_aside(spark, out_dir):
    assert [tuple(r) for r in load(spark, out_dir, RECORDS)] == [("crash_charges", 3, 1, 2, 2)]
    good = spark.table("crash_charges").select("CRASH_ID", "UNIT_NBR", "PRSN_NBR", "CHARGE", "CITATION_NBR").collect()
    assert sorted(tuple(r) for r in good) == [
        (1, 1, 1, 'SPEEDING, "FAST"', "C1"), (2, None, None, "TWO\nLINES", None),
        (3, None, 4, "QUOTED EMPTY NUMBER AND A BLANK", "")]
    assert dict(spark.table("crash_charges").dtypes)["RPT_TS"] == "timestamp"
    aside = spark.read.parquet(f"{out_dir}/sorted/damaged_records").collect()
    assert {r["record"]: (r["table_name"], r["damage"]) for r in aside} == {
        RECORDS[3]: ("crash_charges", "surplus_field"), RECORDS[4]: ("crash_charges", "missing_field"),
        RECORDS[5]: ("crash_charges", "unreadable_value"), RECORDS[6]: ("crash_charges", "unreadable_value"),
        RECORDS[7]: ("crash_charges", "missing_field")}


def test_an_export_without_records_loads(spark, out_dir):
    assert [tuple(r) for r in load(spark, out_dir, [])] == [("crash_charges", 0, 0, 0, 0)]
    assert spark.table("crash_charges").count() == 0


def test_doubted_records_are_searched_once(spark):
    read = spark.range(3).selectExpr("int(id) AS A", "int(id) AS B", "concat(id, ',X') AS _record")
    judged = judge_records(read, {"A": IntegerType(), "B": IntegerType()})
    assert plan(judged).count("regexp_replace(") == 1
    assert {tuple(r) for r in judged.collect()} == {(n, None, "unreadable_value", f"{n},X") for n in range(3)}
