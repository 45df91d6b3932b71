"""Text reports of the analyses, written and read back by Spark.

A report is a folder holding one text file: a heading line, then one line per
result row in result order.  Lines are rendered inside Spark and written by a
Spark job, so no result row passes through the Python driver.

Report folders are append-only.  Every write goes to a new run folder::

    <out>/run=<run id>/analysis=<n>/part-....txt

and nothing is ever deleted.  A newer run replaces an older one for every
reader: :func:`latest_reports` returns, for each analysis, the report of the
newest run that holds it.  Run ids start with the UTC time of the write, so
they sort by age.  A run that fails leaves no report behind (Spark publishes
the files only when the job commits), so readers keep seeing the last
complete report, and a rerun after a stop gives the same reports.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstats.functions import format_line, printable
from roadstats.plans import analyses as A

LINES_SCHEMA = T.StructType(
    [T.StructField("position", T.IntegerType()), T.StructField("line", T.StringType())]
)

# Report headings of analyses 1 to 10.
HEADINGS: dict[int, str] = {
    1: "Analysis 1: Crashes with a male person row of more than two deaths:",
    2: "Analysis 2: Count of two-wheelers booked for crashes:",
    3: "Analysis 3: Five makes with the most pairs of a vehicle and a dead driver whose airbag stayed shut:",
    4: "Analysis 4: Crashes with a hit-and-run vehicle and a driver who has a licence type:",
    5: "Analysis 5: Licensing state with the most pairs of a person not recorded as female and a vehicle:",
    6: "Analysis 6: Makes in third to fifth place by injuries, deaths not included:",
    7: "Analysis 7: Commonest ethnicity among the people in crashes of each body style:",
    8: "Analysis 8: Five driver postal codes most often paired with a vehicle where alcohol was a factor:",
    9: "Analysis 9: Crashes with an insured vehicle damaged above level 4 and a damage row that names no property:",
    10: "Analysis 10: Top 5 Vehicle Makes where drivers are charged with speeding related offences, have licensed Drivers, use top 10 vehicle colors, and are licensed in the Top 25 states with highest number of offences:",
}

ANALYSES: tuple[int, ...] = tuple(HEADINGS)


def _single(df: DataFrame, column: str) -> DataFrame:
    return df.select(F.lit(1).alias("position"), printable(column).alias("line"))


def _numbered(df: DataFrame, order: list, line) -> DataFrame:
    w = Window.orderBy(*order)
    return df.select(F.row_number().over(w).alias("position"), line.alias("line"))


def _make_lines(df: DataFrame, template: str, *cols: str) -> DataFrame:
    return df.select(F.col("position").cast("int"), format_line(template, *cols).alias("line"))


def analysis_result(n: int, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The result of analysis ``n`` (1 to 10) on its own, from the named tables."""
    p, u = tables["crash_persons"], tables["crash_units"]
    if n == 1:
        return A.male_fatality_crashes(p)
    if n == 2:
        return A.motorcycle_crashes(u)
    if n == 3:
        return A.top_makes_fatal_no_airbag(u, p)
    if n == 4:
        return A.licensed_hit_and_run_crashes(p, u)
    if n == 5:
        return A.top_state_non_female(p, u)
    if n == 6:
        return A.makes_injury_rank_band(p, u)
    if n == 7:
        return A.top_ethnicity_per_body_style(p, u)
    if n == 8:
        return A.top_zips_alcohol(p, u)
    if n == 9:
        return A.insured_high_damage_crashes(u, tables["crash_damages"])
    if n == 10:
        return A.top_makes_speeding(tables["crash_charges"], p, u)
    raise ValueError(f"no analysis numbered {n}")


def result_lines(n: int, result: DataFrame) -> DataFrame:
    """Report lines of the result of analysis ``n``: ``position`` from 1 and ``line``.

    Counts print in decimal, NULL prints as ``None``.  Analysis 6 is ordered
    by injury count descending then make, analysis 7 by body style then
    ethnicity (NULL last).  An analysis without result rows gives no lines.
    """
    if n in (1, 2, 4, 9):
        return _single(result, "crash_count")
    if n == 3:
        return _make_lines(result, "Vehicle Make ID: %s", "VEH_MAKE_ID")
    if n == 5:
        return _single(result, "DRVR_LIC_STATE_ID")
    if n == 6:
        return _numbered(
            result,
            [F.col("injury_count").desc(), F.col("VEH_MAKE_ID").asc_nulls_last()],
            format_line("Vehicle Make ID: %s, Injury Count: %s", "VEH_MAKE_ID", "injury_count"),
        )
    if n == 7:
        return _numbered(
            result,
            [F.col("VEH_BODY_STYL_ID").asc_nulls_last(), F.col("PRSN_ETHNICITY_ID").asc_nulls_last()],
            format_line("Body Style ID: %s, Ethnicity ID: %s", "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"),
        )
    if n == 8:
        return _make_lines(result, "Zip Code: %s", "DRVR_ZIP")
    if n == 10:
        return _make_lines(result, "Vehicle Make ID: %s, Count: %s", "VEH_MAKE_ID", "make_count")
    raise ValueError(f"no analysis numbered {n}")


def analysis_lines(n: int, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Result lines of analysis ``n`` run on its own: ``position`` from 1 and ``line``."""
    return result_lines(n, analysis_result(n, tables))


def new_run_id() -> str:
    """A fresh run id: the UTC time of the call, then a random suffix."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_path(out: str, run_id: str) -> str:
    """Folder of one run inside the report folder ``out``."""
    return f"{out.rstrip('/')}/run={run_id}"


def report_path(out: str, run_id: str, n: int) -> str:
    """Folder of report ``n`` of run ``run_id`` inside the report folder ``out``."""
    return f"{run_path(out, run_id)}/analysis={n}"


def all_report_lines(tables: Mapping[str, DataFrame], analyses: Iterable[int] = ANALYSES) -> DataFrame:
    """Heading and result lines of several analyses as one lazy DataFrame.

    Columns ``analysis``, ``position`` (0 for the heading) and ``line``.  All
    analyses sit in one plan, so Spark schedules their independent stages
    side by side.  Each keeps its own plan: its filters run before its first
    shuffle and its scan reads only its own columns.
    """
    numbers = list(analyses)
    unknown = [n for n in numbers if n not in HEADINGS]
    if unknown:
        raise ValueError(f"no analysis numbered {unknown}")
    spark = next(iter(tables.values())).sparkSession
    headings = spark.createDataFrame(
        [(n, 0, HEADINGS[n]) for n in numbers], "analysis int, position int, line string"
    )
    parts = [headings]
    for n in numbers:
        lines = analysis_lines(n, tables)
        parts.append(lines.select(F.lit(n).alias("analysis"), F.col("position").cast("int"), "line"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_reports(
    lines: DataFrame, out: str, reports: int = len(HEADINGS), run_id: str | None = None
) -> str:
    """Write ``lines`` (``analysis``, ``position``, ``line``) as one text file per analysis.

    One Spark job writes every report of a new run under ``out`` and the run
    folder is returned.  Rows are hash-partitioned by analysis, so each
    report is written by a single task as a single file, in position order,
    under ``<run>/analysis=<n>``.  ``reports`` is the number of analyses in
    ``lines`` and sets the number of write tasks; ``run_id`` defaults to a
    new one.  A failure in any analysis fails the job, and the run then holds
    no report.
    """
    run = run_path(out, run_id or new_run_id())
    (
        lines.repartition(max(1, reports), "analysis")
        .sortWithinPartitions("analysis", "position")
        .select("analysis", "line")
        .write.mode("errorifexists")
        .partitionBy("analysis")
        .text(run)
    )
    return run


def write_report(lines: DataFrame, heading: str, out: str, n: int) -> str:
    """Write ``heading`` and then ``lines`` (``position``, ``line``) as report ``n`` of a new run.

    Lines are sorted by position inside the single output partition, so the
    file holds them in result order.  Returns the report folder.
    """
    spark = lines.sparkSession
    head = spark.createDataFrame([(0, heading)], LINES_SCHEMA)
    body = head.unionByName(lines.select(F.col("position").cast("int"), "line"))
    path = report_path(out, new_run_id(), n)
    (
        body.coalesce(1)
        .sortWithinPartitions("position")
        .select("line")
        .write.mode("errorifexists")
        .text(path)
    )
    return path


def write_scalar_report(df: DataFrame, column: str, label: str, out: str, n: int) -> str:
    """Write one line ``'<label> <value>'`` for the single row of ``df`` as report ``n`` of a new run.

    Returns the report folder.
    """
    line = F.format_string("%s %s", F.lit(label), printable(column)).alias("line")
    path = report_path(out, new_run_id(), n)
    df.select(line).coalesce(1).write.mode("errorifexists").text(path)
    return path


def _report_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    # Each file is read whole, so line order is exactly the file's order.
    files = spark.read.text(paths, wholetext=True)
    where = F.col("_metadata.file_path")
    parts = F.split(F.col("value"), "\n")
    # Every written line ends with a newline, so the last split element is empty.
    lines = F.slice(parts, 1, F.size(parts) - 1)
    return files.select(
        F.regexp_extract(where, r"run=([^/]+)/", 1).alias("run"),
        F.regexp_extract(where, r"analysis=(-?\d+)/", 1).cast("int").alias("analysis"),
        F.posexplode(lines).alias("position", "line"),
    ).select("run", "analysis", F.col("position").cast("int"), "line")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read one report folder back as ``position`` (0 for the heading) and ``line``."""
    return _report_files(spark, path).select("position", "line")


def read_run(spark: SparkSession, run: str) -> DataFrame:
    """Read all reports of one run folder: ``analysis``, ``position``, ``line``."""
    return _report_files(spark, run).select("analysis", "position", "line")


def latest_reports(spark: SparkSession, out: str) -> DataFrame:
    """The current reports of the report folder ``out``: ``analysis``, ``position``, ``line``.

    For each analysis, the lines of the newest run that holds a report for it;
    no rows when ``out`` holds no report yet.  The runs are told apart by their
    file names, and only the newest reports are read.
    """
    try:
        # The content column isn't selected, so Spark lists these files without opening them.
        files = spark.read.format("binaryFile").load(f"{out.rstrip('/')}/run=*/analysis=*").select("path")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # Spark checks the paths when the read is declared: nothing written yet.
        return spark.createDataFrame([], "analysis int, position int, line string")
    newest = files.select(
        F.regexp_extract("path", r"run=([^/]+)/", 1).alias("run"),
        F.regexp_extract("path", r"analysis=(-?\d+)/", 1).cast("int").alias("analysis"),
    ).groupBy("analysis").agg(F.max("run").alias("run"))
    paths = [report_path(out, r["run"], r["analysis"]) for r in newest.collect()]
    return _report_files(spark, paths).select("analysis", "position", "line")


def compare_reports(published: DataFrame, present: DataFrame) -> DataFrame:
    """Where each line of two sets of reports stood before and where it stands now.

    Both sides have ``analysis``, ``position`` and ``line``.  One row per
    analysis and line of either side: ``published_position`` and
    ``present_position``, NULL where that side lacks the line.  A line that a
    report repeats is matched in order, the first with the first.
    """
    same = Window.partitionBy("analysis", "line").orderBy("position")

    def numbered(lines: DataFrame, name: str) -> DataFrame:
        return lines.select("analysis", "line", F.col("position").alias(name), F.row_number().over(same).alias("occurrence"))

    return numbered(published, "published_position").join(
        numbered(present, "present_position"), ["analysis", "line", "occurrence"], "full").drop("occurrence")
