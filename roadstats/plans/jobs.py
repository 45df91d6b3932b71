"""Runnable jobs: each takes a ``SparkSession`` and the folder of the tables.

These are the entry points a scheduler calls.  They open the Parquet tables
of ``folder`` (``<folder>/<table>.parquet``), run one analysis or the whole
report job, and return a lazy DataFrame.

Report jobs write under the session's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach; a job never falls
back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.plans import analyses as A
from roadstats.plans import audit, forecast, risk
from roadstats.plans.reports import (
    ANALYSES,
    HEADINGS,
    LINES_SCHEMA,
    all_report_lines,
    analysis_lines,
    compare_reports,
    latest_reports,
    new_run_id,
    write_report,
    write_reports,
    write_scalar_report,
)
from roadstats.sources import (
    CRASH_TABLES,
    read_crash_csv,
    read_crash_tables,
    register_tables,
    tables_as_of,
)
from roadstats.sources.damaged import damage_counts, damaged_records, good_rows, sort_out_csv
from roadstats.sources.tables import check_columns, table_path
from roadstats.streaming import stage_csv_export


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the session's ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return "/".join([base.rstrip("/"), "roadstats", *parts])


def report_folder(spark: SparkSession, folder: str) -> str:
    """The report folder for the tables of ``folder``; each run adds a run folder to it."""
    digest = hashlib.sha1(folder.encode("utf-8")).hexdigest()[:16]
    return shared_folder(spark, "reports", digest)


def load_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Open all six crash tables and check that each has the columns the analyses read.

    The two licence tables are loaded with the rest although no analysis reads them.
    """
    tables = read_crash_tables(spark, folder, CRASH_TABLES)
    for name, df in tables.items():
        check_columns(df, name)
    return tables


# --- whole report job -------------------------------------------------------
def run_crash_analyses(
    tables: Mapping[str, DataFrame], out: str, analyses: Iterable[int] = ANALYSES
) -> DataFrame:
    """Run the analyses and write one report each as a new run under ``out``.

    One Spark job computes every analysis and writes all reports (see
    :func:`write_reports`).  From then on :func:`latest_reports` returns them
    in place of earlier ones.  An analysis that fails stops the run.  Returns
    the result lines of the current reports, read back in one scan and
    without headings: ``analysis``, ``position`` (from 1), ``line``.
    """
    numbers = list(analyses)
    write_reports(all_report_lines(tables, numbers), out, len(numbers))
    spark = next(iter(tables.values())).sparkSession
    return latest_reports(spark, out).where((F.col("position") >= 1) & F.col("analysis").isin(numbers))


def run_analysis(tables: Mapping[str, DataFrame], n: int, out: str) -> DataFrame:
    """Run analysis ``n`` alone and write its report as a new run under ``out``.

    Only report ``n`` changes for readers of ``out``.  An unknown number
    does nothing and gives no rows.  Returns ``position`` (from 1) and
    ``line`` of the written report.
    """
    spark = next(iter(tables.values())).sparkSession
    if n not in HEADINGS:
        return spark.createDataFrame([], LINES_SCHEMA)
    write_report(analysis_lines(n, tables), HEADINGS[n], out, n)
    return _current_report(spark, out, n).where(F.col("position") >= 1)


def _current_report(spark: SparkSession, out: str, n: int) -> DataFrame:
    return latest_reports(spark, out).where(F.col("analysis") == n).select("position", "line")


def crash_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load the six tables once, run all ten analyses and write their reports."""
    return run_crash_analyses(load_tables(spark, folder), report_folder(spark, folder))


def run_one_analysis(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Run analysis ``n`` (default 10) on the tables of ``folder`` and write its report."""
    return run_analysis(load_tables(spark, folder), n, report_folder(spark, folder))


def current_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The current report lines for the tables of ``folder``, headings included."""
    return latest_reports(spark, report_folder(spark, folder))


def motorcycle_crash_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write analysis 2 as a one-line labelled report and read it back (``line``)."""
    units = read_crash_tables(spark, folder, ["crash_units"])["crash_units"]
    out = shared_folder(spark, "labelled", hashlib.sha1(folder.encode("utf-8")).hexdigest()[:16])
    write_scalar_report(A.motorcycle_crashes(units), "crash_count", HEADINGS[2], out, 2)
    return _current_report(spark, out, 2).select("line")


def speeding_makes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write analysis 10 with its heading and read it back (``position`` 0 is the heading)."""
    tables = read_crash_tables(spark, folder, ["crash_charges", "crash_persons", "crash_units"])
    write_report(analysis_lines(10, tables), HEADINGS[10], report_folder(spark, folder), 10)
    return _current_report(spark, report_folder(spark, folder), 10)


# --- single analyses on the tables of a folder ------------------------------
def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    tables = read_crash_tables(spark, folder, names)
    return [tables[n] for n in names]


def male_fatality_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return A.male_fatality_crashes(*_t(spark, folder, "crash_persons"))


def motorcycle_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return A.motorcycle_crashes(*_t(spark, folder, "crash_units"))


def top_makes_fatal_no_airbag(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_makes_fatal_no_airbag(*_t(spark, folder, "crash_units", "crash_persons"))


def licensed_hit_and_run_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return A.licensed_hit_and_run_crashes(*_t(spark, folder, "crash_persons", "crash_units"))


def top_state_non_female(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_state_non_female(*_t(spark, folder, "crash_persons", "crash_units"))


def makes_injury_rank_band(spark: SparkSession, folder: str) -> DataFrame:
    return A.makes_injury_rank_band(*_t(spark, folder, "crash_persons", "crash_units"))


def make_injury_totals(spark: SparkSession, folder: str) -> DataFrame:
    return A.make_injury_totals(*_t(spark, folder, "crash_persons", "crash_units"))


def top_ethnicity_per_body_style(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_ethnicity_per_body_style(*_t(spark, folder, "crash_persons", "crash_units"))


def body_style_ethnicity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return A.body_style_ethnicity_pairs(*_t(spark, folder, "crash_persons", "crash_units"))


def top_zips_alcohol(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_zips_alcohol(*_t(spark, folder, "crash_persons", "crash_units"))


def insured_high_damage_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return A.insured_high_damage_crashes(*_t(spark, folder, "crash_units", "crash_damages"))


def insured_high_damage_crash_ids(spark: SparkSession, folder: str) -> DataFrame:
    return A.insured_high_damage_crash_ids(*_t(spark, folder, "crash_units", "crash_damages"))


def high_damage_units(spark: SparkSession, folder: str) -> DataFrame:
    return A.high_damage_units(*_t(spark, folder, "crash_units"))


def top_makes_speeding(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_makes_speeding(*_t(spark, folder, "crash_charges", "crash_persons", "crash_units"))


def speeding_triple_count(spark: SparkSession, folder: str) -> DataFrame:
    return A.speeding_triple_count(*_t(spark, folder, "crash_charges", "crash_persons", "crash_units"))


def colour_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.colour_row_counts(*_t(spark, folder, "crash_units"))


def commonest_vehicle_colour(spark: SparkSession, folder: str) -> DataFrame:
    return A.commonest_vehicle_colour(*_t(spark, folder, "crash_units"))


def units_in_top_colours(spark: SparkSession, folder: str) -> DataFrame:
    return A.units_in_top_colours(*_t(spark, folder, "crash_units"))


def licence_state_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return A.licence_state_ranking(*_t(spark, folder, "crash_persons"))


def top_charge_texts(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_charge_texts(*_t(spark, folder, "crash_charges"))


def distinct_charged_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return A.distinct_charged_vehicles(*_t(spark, folder, "crash_charges"))


def distinct_citation_count(spark: SparkSession, folder: str) -> DataFrame:
    return A.distinct_citation_count(*_t(spark, folder, "crash_charges"))


def make_row_rank_band(spark: SparkSession, folder: str) -> DataFrame:
    return A.make_row_rank_band(*_t(spark, folder, "crash_units"))


def top_factor_per_body_style(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_factor_per_body_style(*_t(spark, folder, "crash_units"))


def current_person_records(spark: SparkSession, folder: str) -> DataFrame:
    return A.current_person_records(*_t(spark, folder, "crash_persons"))


def current_unit_records(spark: SparkSession, folder: str) -> DataFrame:
    return A.current_unit_records(*_t(spark, folder, "crash_units"))


def record_revision_profile(spark: SparkSession, folder: str) -> DataFrame:
    return A.record_revision_profile(*_t(spark, folder, "crash_persons", "crash_units"))


def crash_toll_history(spark: SparkSession, folder: str) -> DataFrame:
    return A.crash_toll_history(*_t(spark, folder, "crash_persons"))


def crashes_without_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return A.crashes_without_vehicles(*_t(spark, folder, "crash_persons", "crash_units"))


def charge_text_variants(spark: SparkSession, folder: str) -> DataFrame:
    return A.charge_text_variants(*_t(spark, folder, "crash_charges"))


def restriction_charge_rates(spark: SparkSession, folder: str) -> DataFrame:
    return A.restriction_charge_rates(*_t(spark, folder, "licence_restrictions", "crash_charges"))


def endorsement_charge_rates(spark: SparkSession, folder: str) -> DataFrame:
    return A.endorsement_charge_rates(*_t(spark, folder, "licence_endorsements", "crash_charges"))


def casualties_by_body_style(spark: SparkSession, folder: str) -> DataFrame:
    return A.casualties_by_body_style(*_t(spark, folder, "crash_persons", "crash_units"))


def crash_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return A.crash_summaries(
        *_t(spark, folder, "crash_persons", "crash_units", "crash_charges", "crash_damages")
    )


def charges_per_person_type(spark: SparkSession, folder: str) -> DataFrame:
    return A.charges_per_person_type(*_t(spark, folder, "crash_persons", "crash_charges"))


def citations_in_several_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return A.citations_in_several_crashes(*_t(spark, folder, "crash_charges"))


def collision_partner_casualties(spark: SparkSession, folder: str) -> DataFrame:
    return risk.collision_partner_casualties(*_t(spark, folder, "crash_persons", "crash_units"))


def make_injury_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return risk.make_injury_ratios(*_t(spark, folder, "crash_persons", "crash_units"))


def deadly_factor_combinations(spark: SparkSession, folder: str) -> DataFrame:
    return risk.deadly_factor_combinations(*_t(spark, folder, "crash_persons", "crash_units"))


def injury_odds_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return risk.injury_odds_ratios(*_t(spark, folder, "crash_persons", "crash_units"))


def speed_excess_casualties(spark: SparkSession, folder: str) -> DataFrame:
    return risk.speed_excess_casualties(*_t(spark, folder, "crash_charges", "crash_persons"))


def public_casualty_release(spark: SparkSession, folder: str) -> DataFrame:
    return risk.public_casualty_release(*_t(spark, folder, "crash_persons"))


def toll_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's final toll as expected when the reports were published, and as known today."""
    return forecast.toll_forecast(*_t(spark, folder, "crash_persons"), PUBLISHED.date())


def top_five_stability(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.top_five_stability(*_t(spark, folder, "crash_persons", "crash_units", "crash_charges"))


def crash_export_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the doubtful rows of each table and write them out for review, as a new run."""
    out = shared_folder(spark, "audits", hashlib.sha1(folder.encode("utf-8")).hexdigest()[:16], f"run={new_run_id()}")
    return audit.crash_export_audit(load_tables(spark, folder), out)


#: The reports were published from what had been reported before this moment.
PUBLISHED = datetime(2022, 1, 1, tzinfo=timezone.utc)


def report_restatements(spark: SparkSession, folder: str, published: datetime = PUBLISHED) -> DataFrame:
    """How the lines of the ten reports changed since ``published`` through late and corrected records.

    Columns as in :func:`compare_reports`.
    """
    tables = load_tables(spark, folder)
    before, now = (all_report_lines(t).where(F.col("position") >= 1) for t in (tables_as_of(tables, published), tables))
    return compare_reports(before, now)


def stage_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each table as Parquet to ``<folder>/<table>.parquet`` and open the written copies.

    ``folder`` must be new; nothing is replaced.  Later reads of the copies take
    only the columns they need, and the jobs that open a folder of tables can
    open this one.
    """
    spark = next(iter(tables.values())).sparkSession
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(table_path(folder, name))
    return read_crash_tables(spark, folder, tables)


def _export_version(spark: SparkSession, paths: Mapping[str, str]) -> str:
    """A digest of an export's files: which table they hold, their names, sizes and dates."""
    digest = hashlib.sha1()
    for name in sorted(paths):
        # The content column isn't selected, so Spark lists these files without opening them.
        files = spark.read.format("binaryFile").load(paths[name])
        digest.update(repr((name, *files.agg(
            F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())).encode("utf-8"))
    return digest.hexdigest()[:16]


def staged_export(spark: SparkSession, paths: Mapping[str, str], staging: str, multiline: bool = False) -> str:
    """The folder of a typed Parquet copy of a CSV export, written now unless the same files have one.

    Copies are told apart by the export's files (names, sizes and dates).  A
    note is written after the last table, so a copy that was cut short is never
    taken for a whole one.
    """
    base = f"{staging.rstrip('/')}/export={_export_version(spark, paths)}-{'multiline' if multiline else 'lines'}"
    try:
        notes = spark.read.format("binaryFile").load(f"{base}/run=*/complete")
        run = notes.select(F.max(F.regexp_extract("path", r"/run=([^/]+)/complete/", 1))).first()[0]
        return f"{base}/run={run}"
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    folder = f"{base}/run={new_run_id()}"
    stage_tables(read_crash_csv(spark, paths, multiline), folder)
    spark.range(1).write.parquet(f"{folder}/complete")
    return folder


def load_damaged_export(
    spark: SparkSession, paths: Mapping[str, str], out: str, multiline: bool = False
) -> DataFrame:
    """Load a CSV export with damaged records: good rows as tables, the others set aside for repair.

    ``paths`` maps table names to CSV folders and ``out`` must be new.  The good
    rows are registered as views under the tables' names, and every damaged
    record is written to ``<out>/damaged_records`` as it was read, with its table
    and what is wrong with it.  Returns the counts of both (see
    :func:`damage_counts`).
    """
    base = out.rstrip("/")
    sorted_out = {name: sort_out_csv(spark, path, name, f"{base}/{name}", multiline) for name, path in paths.items()}
    damaged_records(sorted_out).write.mode("errorifexists").parquet(f"{base}/damaged_records")
    register_tables({name: good_rows(df) for name, df in sorted_out.items()})
    return damage_counts(sorted_out)


def run_crash_analyses_from_csv(
    spark: SparkSession,
    paths: Mapping[str, str],
    out: str,
    multiline: bool = False,
    stage: bool = True,
) -> DataFrame:
    """The whole job over header CSV exports: type by name, run all ten, write reports.

    ``paths`` maps each of the six table names to its CSV file or folder.
    The ten analyses scan the person table nine times and the vehicle table
    ten times; over CSV each scan would parse the whole text again.  With
    ``stage`` (the default) each table is parsed once and written as typed
    Parquet under ``<out>/_staged``, and the analyses read that copy.  It is
    kept: another run over the same files reads it again, and so can
    :func:`crash_analysis_run`, given its folder (see :func:`staged_export`).
    """
    missing = [n for n in CRASH_TABLES if n not in paths]
    if missing:
        raise ValueError(f"no CSV path for {missing}")
    if stage:
        tables = load_tables(spark, staged_export(spark, paths, f"{out.rstrip('/')}/_staged", multiline))
    else:
        tables = read_crash_csv(spark, paths, multiline)
    return run_crash_analyses(tables, out)


def run_crash_analyses_incremental(
    spark: SparkSession,
    paths: Mapping[str, str],
    staging: str,
    out: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """The whole job over a growing CSV export, parsing each export file once.

    ``paths`` maps each of the six table names to the folder its CSV files
    are dropped into.  Files not yet in the Parquet copy under ``staging``
    are typed and appended to it (see ``roadstats.streaming``), then the ten
    reports are written from the whole copy as a new run under ``out``.
    Unlike :func:`run_crash_analyses_from_csv`, a file already staged is
    never parsed again, so a daily drop costs one parse of that drop.
    """
    missing = [n for n in CRASH_TABLES if n not in paths]
    if missing:
        raise ValueError(f"no CSV path for {missing}")
    tables = stage_csv_export(spark, {n: paths[n] for n in CRASH_TABLES}, staging, files_per_batch)
    return run_crash_analyses(tables, out)
