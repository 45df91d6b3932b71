"""CSV sources: binding by header, typing by name, NULL versus empty text."""

from __future__ import annotations

import glob
import os

from roadstats.sources import csv_scan_infer, read_crash_csv, register_tables


def write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    return path


def rows(df):
    return [tuple(r) for r in df.collect()]


# Made-up records.  Columns come in another order than the export lists
# them, a quoted empty field is the empty string, an unquoted one is NULL,
# labels hold commas, double blanks and quotes.
PERSONS_CSV = (
    "DRVR_ZIP,RPT_TS,CRASH_ID,PRSN_NBR,UNIT_NBR,PRSN_TYPE_ID,PRSN_GNDR_ID,PRSN_ETHNICITY_ID,"
    "PRSN_AIRBAG_ID,DEATH_CNT,TOT_INJRY_CNT,DRVR_LIC_TYPE_ID,DRVR_LIC_STATE_ID,EXTRA\n"
    '07001,2020-01-11T09:12:37.046312Z,10,1,1,DRIVER,MALE,WHITE,"DEPLOYED, FRONT",1,x,NA,Texas,e\n'
    '"",2020-01-12T00:00:00.000000+00:00,11,1,2,"DRIVER ""A""",,NA,NOT DEPLOYED,,2, ,Ohio,\n'
)


def test_read_crash_csv_binds_by_header_and_types_by_name(spark, tmp_path):
    path = write(str(tmp_path), "persons", PERSONS_CSV)
    df = read_crash_csv(spark, {"crash_persons": path})["crash_persons"]
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    assert types["CRASH_ID"] == "bigint" and types["UNIT_NBR"] == "int"
    assert types["DRVR_ZIP"] == "string" and types["RPT_TS"] == "timestamp"
    got = {r["CRASH_ID"]: r for r in df.collect()}
    first, second = got[10], got[11]
    assert first["DRVR_ZIP"] == "07001"
    assert first["PRSN_AIRBAG_ID"] == "DEPLOYED, FRONT"
    assert first["DEATH_CNT"] == 1 and first["TOT_INJRY_CNT"] is None
    assert first["DRVR_LIC_TYPE_ID"] == "NA" and first["EXTRA"] == "e"
    assert first["RPT_TS"] is not None
    assert second["DRVR_ZIP"] == "" and second["PRSN_GNDR_ID"] is None
    assert second["PRSN_TYPE_ID"] == 'DRIVER "A"'
    assert second["DEATH_CNT"] is None and second["TOT_INJRY_CNT"] == 2
    assert second["DRVR_LIC_TYPE_ID"] == " " and second["EXTRA"] is None
    assert second["UNIT_NBR"] == 2 and second["PRSN_NBR"] == 1


def test_registered_tables_answer_sql(spark, tmp_path):
    path = write(str(tmp_path), "persons", PERSONS_CSV)
    register_tables(read_crash_csv(spark, {"crash_persons": path}))
    assert rows(spark.sql("SELECT count(*) FROM crash_persons WHERE DRVR_LIC_STATE_ID = 'Ohio'")) == [(1,)]


def test_missing_column_is_an_error(spark, tmp_path):
    path = write(str(tmp_path), "damages", "CRASH_ID\n1\n")
    try:
        read_crash_csv(spark, {"crash_damages": path})
    except ValueError as e:
        assert "DAMAGED_PROPERTY" in str(e)
    else:
        raise AssertionError("a missing column must fail")


def test_columns_that_no_analysis_reads_may_be_missing(spark, tmp_path):
    from roadstats.plans.jobs import run_crash_analyses, run_crash_analyses_from_csv
    from roadstats.sources import read_crash_tables
    from tests.conftest import table_folder

    tables = read_crash_tables(spark, table_folder("sf0.001"))
    paths = {}
    for name, df in tables.items():
        paths[name] = str(tmp_path / "csv" / name)
        unused = ["UNIT_NBR", "PRSN_NBR", "CITATION_NBR", "RPT_TS", *["CRASH_ID"] * name.startswith("licence")]
        df.drop(*unused).write.options(header="true", escape='"').csv(paths[name])
    narrow = run_crash_analyses_from_csv(spark, paths, str(tmp_path / "narrow"))
    assert sorted(rows(narrow)) == sorted(rows(run_crash_analyses(tables, str(tmp_path / "whole"))))


def test_csv_scan_infer_types_from_data(spark, tmp_path):
    path = write(str(tmp_path), "damages",
                 'CRASH_ID,DAMAGED_PROPERTY\n1,FENCE\n2,\n2,"GATE, AT 5549 CR 4165 "\n')
    df = csv_scan_infer(spark, path)
    assert dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)["CRASH_ID"] == "int"
    assert sorted(rows(df), key=str) == sorted([(1, "FENCE"), (2, None), (2, "GATE, AT 5549 CR 4165 ")], key=str)


def test_column_profile_counts_non_null_values(spark, tmp_path):
    from roadstats.sources import column_profile

    path = write(str(tmp_path), "persons", PERSONS_CSV)
    profile = {(r.table_name, r.column_name): (r.data_type, r.non_null_count)
               for r in column_profile(read_crash_csv(spark, {"crash_persons": path})).collect()}
    assert profile[("crash_persons", "CRASH_ID")] == ("bigint", 2)
    assert profile[("crash_persons", "PRSN_GNDR_ID")] == ("string", 1)
    assert profile[("crash_persons", "DEATH_CNT")] == ("int", 1)
    assert profile[("crash_persons", "DRVR_ZIP")] == ("string", 2)
    assert profile[("crash_persons", "RPT_TS")] == ("timestamp", 2)
    assert profile[("crash_persons", "EXTRA")] == ("string", 1)


def test_whole_run_from_csv_stages_once_and_matches_parquet(spark, tmp_path):
    from roadstats.plans.jobs import crash_analysis_run, run_crash_analyses, run_crash_analyses_from_csv
    from roadstats.sources import CRASH_TABLES, read_crash_tables
    from tests.conftest import table_folder

    tables = read_crash_tables(spark, table_folder("sf0.001"))
    paths = {}
    for name, df in tables.items():
        paths[name] = str(tmp_path / "csv" / name)
        df.write.options(header="true", escape='"').csv(paths[name])
    out = str(tmp_path / "reports")
    from_csv = sorted(rows(run_crash_analyses_from_csv(spark, paths, out)))
    copies = glob.glob(f"{out}/_staged/*/run=*")
    assert len(copies) == 1
    assert sorted(os.listdir(copies[0])) == ["complete", *sorted(f"{name}.parquet" for name in CRASH_TABLES)]
    # The same files aren't copied again, and the copy is a folder of tables like any other.
    assert sorted(rows(run_crash_analyses_from_csv(spark, paths, out))) == from_csv
    assert glob.glob(f"{out}/_staged/*/run=*") == copies
    assert sorted(rows(crash_analysis_run(spark, copies[0]))) == from_csv
    unstaged = sorted(rows(run_crash_analyses_from_csv(spark, paths, out, stage=False)))
    assert from_csv == unstaged == sorted(rows(run_crash_analyses(tables, str(tmp_path / "direct"))))


def test_a_changed_or_unfinished_copy_is_not_used(spark, tmp_path):
    from roadstats.plans.jobs import staged_export

    path, staging = write(str(tmp_path), "persons", PERSONS_CSV), str(tmp_path / "staged")
    first = staged_export(spark, {"crash_persons": path}, staging)
    assert staged_export(spark, {"crash_persons": path}, staging) == first
    os.rename(f"{first}/complete", f"{first}/incomplete")
    second = staged_export(spark, {"crash_persons": path}, staging)
    assert second != first
    with open(path if os.path.isfile(path) else glob.glob(f"{path}/*")[0], "a") as file:
        file.write(PERSONS_CSV.splitlines()[1] + "\n")
    third = staged_export(spark, {"crash_persons": path}, staging)
    counts = [spark.read.parquet(f"{folder}/crash_persons.parquet").count() for folder in (second, third)]
    assert counts[1] == counts[0] + 1
