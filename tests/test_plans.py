"""Plan shape: no Python in the hot path, no Cartesian products, semi-joins
where only existence matters, and scans that prune columns and push filters."""

from __future__ import annotations

import contextlib
import io

import pytest

from roadstats.operators import aggregate, latest_versions
from roadstats.plans import analyses as A
from roadstats.plans import jobs
from tests.conftest import table_folder
from tests.rows import persons

LAZY_JOBS = [
    "male_fatality_crashes", "motorcycle_crashes", "top_makes_fatal_no_airbag",
    "licensed_hit_and_run_crashes", "top_state_non_female", "makes_injury_rank_band",
    "top_ethnicity_per_body_style", "top_zips_alcohol", "insured_high_damage_crashes",
    "top_makes_speeding", "colour_row_counts", "commonest_vehicle_colour", "units_in_top_colours",
    "licence_state_ranking", "top_charge_texts", "distinct_charged_vehicles",
    "distinct_citation_count", "make_row_rank_band", "top_factor_per_body_style",
    "body_style_ethnicity_pairs", "make_injury_totals", "insured_high_damage_crash_ids",
    "high_damage_units", "speeding_triple_count", "current_person_records", "current_unit_records",
    "record_revision_profile", "crashes_without_vehicles", "charge_text_variants",
    "restriction_charge_rates", "endorsement_charge_rates", "casualties_by_body_style",
    "crash_summaries", "charges_per_person_type", "crash_toll_history", "citations_in_several_crashes",
    "collision_partner_casualties", "make_injury_ratios", "report_restatements",
    "speed_excess_casualties", "public_casualty_release", "top_five_stability",
]


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_or_cartesian(spark, name):
    text = plan(getattr(jobs, name)(spark, table_folder("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


@pytest.mark.parametrize("name", ["licensed_hit_and_run_crashes", "insured_high_damage_crashes", "top_makes_speeding"])
def test_existence_tests_are_semi_joins(spark, name):
    assert "LeftSemi" in plan(getattr(jobs, name)(spark, table_folder("sf0.001")))


def test_scan_prunes_columns_and_pushes_filters(spark):
    text = plan(jobs.male_fatality_crashes(spark, table_folder("sf0.001")))
    assert "ReadSchema: struct<CRASH_ID:bigint,PRSN_GNDR_ID:string,DEATH_CNT:int>" in text
    assert "EqualTo(PRSN_GNDR_ID,MALE)" in text and "GreaterThan(DEATH_CNT,2)" in text


def test_top_lists_are_broadcast(spark):
    text = plan(jobs.top_makes_speeding(spark, table_folder("sf0.001")))
    assert "BroadcastExchange" in text


@pytest.mark.parametrize("name", ["top_makes_fatal_no_airbag", "top_zips_alcohol", "body_style_ethnicity_pairs"])
def test_large_inputs_join_reduced_sides_by_shuffle(spark, name):
    # With broadcasting off, as when the reduced sides outgrow the threshold,
    # at least one side of the pair join is a final aggregate (one row per crash
    # or per crash and label) feeding a sort-merge join.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = getattr(jobs, name)(spark, table_folder("sf0.001"))
        df.collect()
        executed = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in executed
    assert "BroadcastHashJoin Inner" not in executed
    join = executed[executed.index("SortMergeJoin"):]
    assert join.count("HashAggregate") >= 2


@pytest.mark.parametrize(
    "name",
    ["restriction_charge_rates", "endorsement_charge_rates", "charges_per_person_type"],
)
def test_two_table_rollups_shuffle_once_by_key(spark, name):
    # The two tables are stacked and grouped once by vehicle (or person); the
    # other exchanges carry partial counts per label.
    text = plan(getattr(jobs, name)(spark, table_folder("sf0.001")))
    exchanges = [line for line in text.splitlines() if line.startswith("Arguments: hashpartitioning(")]
    by_key = [e for e in exchanges if "CRASH_ID" in e]
    assert len(by_key) == 1 and "UNIT_NBR" in by_key[0], exchanges
    assert "Join" not in text and "Union" in text


def test_crash_summaries_sum_all_tables_in_one_grouping(spark):
    # Besides the groupings that pick the latest records, one exchange by crash.
    text = plan(jobs.crash_summaries(spark, table_folder("sf0.001")))
    exchanges = [line for line in text.splitlines() if line.startswith("Arguments: hashpartitioning(")]
    assert len([e for e in exchanges if "UNIT_NBR" not in e]) == 1, exchanges
    assert "Join" not in text


def test_revision_profile_groups_each_table_once_by_record(spark):
    text = plan(jobs.record_revision_profile(spark, table_folder("sf0.001")))
    exchanges = [line for line in text.splitlines() if line.startswith("Arguments: hashpartitioning(")]
    assert len([e for e in exchanges if "UNIT_NBR" in e]) == 2, exchanges


@pytest.mark.parametrize("name", ["collision_partner_casualties", "make_injury_ratios"])
def test_vehicle_casualties_shuffle_records_once_by_crash(spark, name):
    # Versions, persons and vehicles are grouped where the one exchange by crash left them.
    text = plan(getattr(jobs, name)(spark, table_folder("sf0.001")))
    exchanges = [line for line in text.splitlines() if line.startswith("Arguments: hashpartitioning(")]
    assert len([e for e in exchanges if "CRASH_ID" in e]) == 1, exchanges
    assert "Join" not in text


@pytest.mark.parametrize("name, exchanges_by_crash", [
    # The selective side is counted by crash and repeated over the salts; the labelled side moves once.
    ("top_makes_fatal_no_airbag", 3), ("top_zips_alcohol", 3),
    ("crash_toll_history", 1),
])
def test_large_tables_are_shuffled_once(spark, name, exchanges_by_crash):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(getattr(jobs, name)(spark, table_folder("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = [line for line in text.splitlines() if line.startswith("Arguments: hashpartitioning(CRASH_ID")]
    assert len(exchanges) == exchanges_by_crash, exchanges


def test_latest_versions_sort_no_more_rows_per_task_in_a_larger_table(spark, monkeypatch):
    monkeypatch.setattr(aggregate, "ROWS_PER_TASK", 50)
    for rows, tasks in [(400, 8), (2000, 40)]:
        table = spark.range(rows).selectExpr("id AS k", "id % 7 AS v", "id AS RPT_TS")
        found = latest_versions(table, ["k"])
        assert found.rdd.getNumPartitions() == tasks
        assert found.count() == rows


def test_toll_history_sorts_no_more_rows_per_task_in_a_larger_table(spark, monkeypatch):
    monkeypatch.setattr(aggregate, "ROWS_PER_TASK", 50)
    for rows, tasks in [(400, 8), (2000, 40)]:
        reports = persons(spark, [{"CRASH_ID": n} for n in range(rows)])
        assert A.crash_toll_history(reports).rdd.getNumPartitions() == tasks


def test_resamples_are_summed_several_at_once(spark):
    # A crash's pairs become a row for each block of resamples, not for each resample.
    text = plan(jobs.top_five_stability(spark, table_folder("sf0.001")))
    keys = [line for line in text.splitlines() if line.startswith("Keys") and "label" in line and "analysis" in line]
    assert any("block" in k for k in keys) and len([k for k in keys if "resample" in k]) == 0, keys
