"""Hand-worked cases for each analysis: exact labels, NULLs, ties, fan-out, empty input."""

from __future__ import annotations

from roadstats.plans import analyses as A
from roadstats.sources.tables import UNLINKED_CRASH_ID
from tests.rows import charges, damages, persons, table, units


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_male_fatality_tests_each_row_and_exact_label(spark):
    p = persons(spark, [
        {"CRASH_ID": 1, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": 3},
        {"CRASH_ID": 1, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": 5, "PRSN_NBR": 2},
        # three rows of one death each never add up
        {"CRASH_ID": 2, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": 1},
        {"CRASH_ID": 2, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": 1, "PRSN_NBR": 2},
        {"CRASH_ID": 2, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": 1, "PRSN_NBR": 3},
        {"CRASH_ID": 3, "PRSN_GNDR_ID": "male", "DEATH_CNT": 3},
        {"CRASH_ID": 4, "PRSN_GNDR_ID": "MALE ", "DEATH_CNT": 3},
        {"CRASH_ID": 5, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": None},
        {"CRASH_ID": 6, "PRSN_GNDR_ID": "FEMALE", "DEATH_CNT": 4},
    ])
    assert rows(A.male_fatality_crashes(p)) == [(1,)]
    assert rows(A.male_fatality_crashes(p.limit(0))) == [(0,)]


def test_motorcycle_crashes_counts_crashes_once(spark):
    u = units(spark, [
        {"CRASH_ID": 1, "VEH_BODY_STYL_ID": "MOTORCYCLE"},
        {"CRASH_ID": 1, "VEH_BODY_STYL_ID": "MOTORCYCLE", "UNIT_NBR": 2},
        {"CRASH_ID": 2, "VEH_BODY_STYL_ID": "POLICE MOTORCYCLE"},
        {"CRASH_ID": 3, "VEH_BODY_STYL_ID": "motorcycle"},
        {"CRASH_ID": 4, "VEH_BODY_STYL_ID": None},
    ])
    assert rows(A.motorcycle_crashes(u)) == [(2,)]


def test_top_makes_fatal_no_airbag_counts_pairs_and_breaks_ties_by_make(spark):
    dead = {"PRSN_TYPE_ID": "DRIVER", "DEATH_CNT": 1, "PRSN_AIRBAG_ID": "NOT DEPLOYED"}
    p = persons(spark, [
        {"CRASH_ID": 1, **dead}, {"CRASH_ID": 1, **dead, "UNIT_NBR": 2},
        {"CRASH_ID": 2, **dead},
        {"CRASH_ID": 3, **dead, "DEATH_CNT": 0},
        {"CRASH_ID": 4, **dead, "PRSN_AIRBAG_ID": "DEPLOYED, FRONT"},
        {"CRASH_ID": 5, **dead, "PRSN_TYPE_ID": "DRIVER OF MOTORCYCLE TYPE VEHICLE"},
        {"CRASH_ID": 6, **dead},
    ])
    u = units(spark, [
        {"CRASH_ID": 1, "VEH_MAKE_ID": "FORD"}, {"CRASH_ID": 1, "VEH_MAKE_ID": "FORD", "UNIT_NBR": 2},
        {"CRASH_ID": 1, "VEH_MAKE_ID": "NA", "UNIT_NBR": 3}, {"CRASH_ID": 1, "VEH_MAKE_ID": None, "UNIT_NBR": 4},
        {"CRASH_ID": 2, "VEH_MAKE_ID": "TOYOTA"}, {"CRASH_ID": 2, "VEH_MAKE_ID": "FORD", "UNIT_NBR": 2},
        {"CRASH_ID": 3, "VEH_MAKE_ID": "DODGE"},
        {"CRASH_ID": 4, "VEH_MAKE_ID": "DODGE"},
        {"CRASH_ID": 5, "VEH_MAKE_ID": "DODGE"},
        {"CRASH_ID": 6, "VEH_MAKE_ID": "AUDI"},
    ])
    assert rows(A.top_makes_fatal_no_airbag(u, p)) == [(1, "FORD", 5), (2, "AUDI", 1), (3, "TOYOTA", 1)]
    assert rows(A.top_makes_fatal_no_airbag(u, p, k=1)) == [(1, "FORD", 5)]


def test_licensed_hit_and_run_any_licence_any_vehicle(spark):
    p = persons(spark, [
        {"CRASH_ID": 1, "PRSN_TYPE_ID": "DRIVER", "DRVR_LIC_TYPE_ID": "NA"},
        {"CRASH_ID": 2, "PRSN_TYPE_ID": "DRIVER", "DRVR_LIC_TYPE_ID": None},
        {"CRASH_ID": 3, "PRSN_TYPE_ID": "PASSENGER", "DRVR_LIC_TYPE_ID": "CLASS C"},
        {"CRASH_ID": 4, "PRSN_TYPE_ID": "DRIVER", "DRVR_LIC_TYPE_ID": "CLASS C"},
        {"CRASH_ID": 5, "PRSN_TYPE_ID": "DRIVER", "DRVR_LIC_TYPE_ID": "UNLICENSED"},
        {"CRASH_ID": 5, "PRSN_TYPE_ID": "DRIVER", "DRVR_LIC_TYPE_ID": "UNLICENSED", "UNIT_NBR": 2},
    ])
    u = units(spark, [
        {"CRASH_ID": 1, "VEH_HNR_FL": "Y"},
        {"CRASH_ID": 2, "VEH_HNR_FL": "Y"},
        {"CRASH_ID": 3, "VEH_HNR_FL": "Y"},
        {"CRASH_ID": 4, "VEH_HNR_FL": "y"},
        {"CRASH_ID": 5, "VEH_HNR_FL": "N"},
        {"CRASH_ID": 5, "VEH_HNR_FL": "Y", "UNIT_NBR": 2},
        {"CRASH_ID": 5, "VEH_HNR_FL": "Y", "UNIT_NBR": 2},
    ])
    assert rows(A.licensed_hit_and_run_crashes(p, u)) == [(2,)]


def test_top_state_non_female_drops_rows_not_crashes(spark):
    p = persons(spark, [
        {"CRASH_ID": 1, "PRSN_GNDR_ID": "MALE", "DRVR_LIC_STATE_ID": "Texas"},
        {"CRASH_ID": 1, "PRSN_GNDR_ID": "FEMALE", "DRVR_LIC_STATE_ID": "Ohio", "PRSN_NBR": 2},
        {"CRASH_ID": 1, "PRSN_GNDR_ID": None, "DRVR_LIC_STATE_ID": "Ohio", "PRSN_NBR": 3},
        {"CRASH_ID": 1, "PRSN_GNDR_ID": "UNKNOWN", "DRVR_LIC_STATE_ID": "Ohio", "PRSN_NBR": 4},
        {"CRASH_ID": 2, "PRSN_GNDR_ID": "MALE", "DRVR_LIC_STATE_ID": None},
    ])
    u = units(spark, [
        {"CRASH_ID": 1}, {"CRASH_ID": 1, "UNIT_NBR": 2}, {"CRASH_ID": 2},
    ])
    # Texas and Ohio tie at two pairs; the smaller state wins.
    assert rows(A.top_state_non_female(p, u)) == [("Ohio", 2)]
    assert rows(A.top_state_non_female(p, u.limit(0))) == []


def test_makes_injury_rank_band_keeps_ties(spark):
    injuries = [("A", 5), ("B", 8), ("C", 8), ("D", 6), ("H", 6), ("E", 5), ("F", 4), ("G", 3)]
    p_rows, u_rows = [], []
    for crash, (make, n) in enumerate(injuries, start=1):
        p_rows.append({"CRASH_ID": crash, "TOT_INJRY_CNT": n})
        u_rows.append({"CRASH_ID": crash, "VEH_MAKE_ID": make})
    # Crash 1 has a second vehicle of make A: the injuries count once per vehicle.
    u_rows.append({"CRASH_ID": 1, "VEH_MAKE_ID": "A", "UNIT_NBR": 2})
    p_rows += [{"CRASH_ID": 20, "TOT_INJRY_CNT": 0}, {"CRASH_ID": 20, "TOT_INJRY_CNT": None, "PRSN_NBR": 2}]
    u_rows.append({"CRASH_ID": 20, "VEH_MAKE_ID": "Z"})
    p, u = persons(spark, p_rows), units(spark, u_rows)
    totals = dict(rows(A.make_injury_totals(p, u)))
    assert totals == {"A": 10, "B": 8, "C": 8, "D": 6, "H": 6, "E": 5, "F": 4, "G": 3}
    band = sorted(rows(A.makes_injury_rank_band(p, u)))
    assert band == [("D", 6, 3), ("E", 5, 4), ("F", 4, 5), ("H", 6, 3)]


def test_top_ethnicity_per_body_style_keeps_ties_and_null_ethnicity(spark):
    p = persons(spark, [
        {"CRASH_ID": 1, "PRSN_ETHNICITY_ID": "WHITE"},
        {"CRASH_ID": 1, "PRSN_ETHNICITY_ID": "WHITE", "PRSN_NBR": 2},
        {"CRASH_ID": 1, "PRSN_ETHNICITY_ID": "HISPANIC", "PRSN_NBR": 3},
        {"CRASH_ID": 2, "PRSN_ETHNICITY_ID": "BLACK"},
        {"CRASH_ID": 3, "PRSN_ETHNICITY_ID": "HISPANIC"},
        {"CRASH_ID": 3, "PRSN_ETHNICITY_ID": None, "PRSN_NBR": 2},
        {"CRASH_ID": 4, "PRSN_ETHNICITY_ID": "ASIAN"},
    ])
    u = units(spark, [
        {"CRASH_ID": 1, "VEH_BODY_STYL_ID": "SUV"},
        {"CRASH_ID": 2, "VEH_BODY_STYL_ID": "SUV"},
        {"CRASH_ID": 2, "VEH_BODY_STYL_ID": "NA", "UNIT_NBR": 2},
        {"CRASH_ID": 3, "VEH_BODY_STYL_ID": "BUS"},
        {"CRASH_ID": 4, "VEH_BODY_STYL_ID": None},
    ])
    got = sorted(rows(A.top_ethnicity_per_body_style(p, u)), key=str)
    assert got == sorted([("SUV", "WHITE", 2), ("BUS", "HISPANIC", 1), ("BUS", None, 1)], key=str)


def test_top_zips_alcohol_either_factor(spark):
    p = persons(spark, [
        {"CRASH_ID": 1, "DRVR_ZIP": "07001"},
        {"CRASH_ID": 1, "DRVR_ZIP": "07001", "PRSN_NBR": 2},
        {"CRASH_ID": 1, "DRVR_ZIP": None, "PRSN_NBR": 3},
        {"CRASH_ID": 2, "DRVR_ZIP": "75067"},
        {"CRASH_ID": 3, "DRVR_ZIP": "99999"},
    ])
    u = units(spark, [
        {"CRASH_ID": 1, "CONTRIB_FACTR_1_ID": "UNDER INFLUENCE - ALCOHOL", "CONTRIB_FACTR_2_ID": None},
        {"CRASH_ID": 2, "CONTRIB_FACTR_1_ID": "NA", "CONTRIB_FACTR_2_ID": "HAD BEEN DRINKING - ALCOHOL"},
        {"CRASH_ID": 2, "CONTRIB_FACTR_1_ID": None, "CONTRIB_FACTR_2_ID": "UNDER INFLUENCE - ALCOHOL", "UNIT_NBR": 2},
        {"CRASH_ID": 3, "CONTRIB_FACTR_1_ID": "alcohol", "CONTRIB_FACTR_2_ID": "NA"},
    ])
    assert rows(A.top_zips_alcohol(p, u)) == [(1, "07001", 2), (2, "75067", 2)]


def test_insured_high_damage_reads_whole_numbers_only(spark):
    u = units(spark, [
        {"CRASH_ID": 1, "FIN_RESP_PROOF_ID": "Y", "VEH_DMAG_SCL_1_ID": "5"},
        {"CRASH_ID": 2, "FIN_RESP_PROOF_ID": "Y", "VEH_DMAG_SCL_1_ID": "+5"},
        {"CRASH_ID": 3, "FIN_RESP_PROOF_ID": "Y", "VEH_DMAG_SCL_1_ID": "6.0"},
        {"CRASH_ID": 4, "FIN_RESP_PROOF_ID": "Y", "VEH_DMAG_SCL_1_ID": "DAMAGED 5"},
        {"CRASH_ID": 5, "FIN_RESP_PROOF_ID": "N", "VEH_DMAG_SCL_1_ID": "7"},
        {"CRASH_ID": 6, "FIN_RESP_PROOF_ID": "Y", "VEH_DMAG_SCL_1_ID": "7"},
        {"CRASH_ID": 7, "FIN_RESP_PROOF_ID": "Y", "VEH_DMAG_SCL_1_ID": "4"},
        {"CRASH_ID": 8, "FIN_RESP_PROOF_ID": "Y", "VEH_DMAG_SCL_1_ID": " 7 "},
        {"CRASH_ID": 9, "FIN_RESP_PROOF_ID": "Y", "VEH_DMAG_SCL_1_ID": "99999999999999999999"},
    ])
    d = damages(spark, [
        {"CRASH_ID": 1, "DAMAGED_PROPERTY": None},
        {"CRASH_ID": 2, "DAMAGED_PROPERTY": "FENCE"},
        {"CRASH_ID": 2, "DAMAGED_PROPERTY": None},
        {"CRASH_ID": 3, "DAMAGED_PROPERTY": None},
        {"CRASH_ID": 4, "DAMAGED_PROPERTY": None},
        {"CRASH_ID": 5, "DAMAGED_PROPERTY": None},
        {"CRASH_ID": 7, "DAMAGED_PROPERTY": None},
        {"CRASH_ID": 8, "DAMAGED_PROPERTY": ""},
        {"CRASH_ID": 9, "DAMAGED_PROPERTY": None},
    ])
    assert sorted(rows(A.insured_high_damage_crash_ids(u, d))) == [(1,), (2,), (9,)]
    assert rows(A.insured_high_damage_crashes(u, d)) == [(3,)]
    high = sorted(rows(A.high_damage_units(u)))
    assert high == [(1, 1, "5", 5), (2, 1, "+5", 5), (5, 1, "7", 7), (6, 1, "7", 7), (8, 1, " 7 ", 7), (9, 1, "99999999999999999999", None)]


def _speeding_tables(spark):
    c = charges(spark, [
        {"CRASH_ID": 1, "CHARGE": "SPEEDING - 12 MPH OVER IN A 55 ZONE"},
        {"CRASH_ID": 1, "CHARGE": "SPEEDING"},
        {"CRASH_ID": 2, "CHARGE": "speeding"},
        {"CRASH_ID": 3, "CHARGE": "SPEEDING"},
        {"CRASH_ID": 4, "CHARGE": "SPEEDING"},
        {"CRASH_ID": 5, "CHARGE": "SPEEDING"},
    ])
    lic = {"DRVR_LIC_TYPE_ID": "CLASS C"}
    p = persons(spark, [
        {"CRASH_ID": 1, "DRVR_LIC_STATE_ID": "Texas", **lic},
        {"CRASH_ID": 3, "DRVR_LIC_STATE_ID": "Texas", "DRVR_LIC_TYPE_ID": None},
        {"CRASH_ID": 4, "DRVR_LIC_STATE_ID": "Ohio", **lic},
        {"CRASH_ID": 5, "DRVR_LIC_STATE_ID": "Texas", **lic},
    ])
    u = units(spark, [
        {"CRASH_ID": 1, "VEH_MAKE_ID": "FORD", "VEH_COLOR_ID": "BLK"},
        {"CRASH_ID": 1, "VEH_MAKE_ID": "TOYOTA", "VEH_COLOR_ID": "WHI", "UNIT_NBR": 2},
        {"CRASH_ID": 2, "VEH_MAKE_ID": "HONDA", "VEH_COLOR_ID": "BLK"},
        {"CRASH_ID": 5, "VEH_MAKE_ID": "CHEVROLET", "VEH_COLOR_ID": None},
        {"CRASH_ID": 5, "VEH_MAKE_ID": None, "VEH_COLOR_ID": "BLK", "UNIT_NBR": 2},
        {"CRASH_ID": 9, "VEH_COLOR_ID": None},
        {"CRASH_ID": 9, "VEH_COLOR_ID": None, "UNIT_NBR": 2},
        {"CRASH_ID": 9, "VEH_COLOR_ID": "WHI", "UNIT_NBR": 3},
    ])
    return c, p, u


def test_top_makes_speeding_null_colour_takes_a_slot(spark):
    c, p, u = _speeding_tables(spark)
    # Colours by rows: BLK 3, NULL 3, WHI 2.  The two commonest are BLK and
    # NULL, and NULL matches no vehicle, so WHI vehicles are left out.
    narrow = rows(A.top_makes_speeding(c, p, u, colours=2, states=1))
    assert narrow == [(1, "FORD", 2), (2, None, 1)]
    wide = rows(A.top_makes_speeding(c, p, u))
    assert wide == [(1, "FORD", 2), (2, "TOYOTA", 2), (3, None, 1)]


def test_speeding_triple_count(spark):
    c, p, u = _speeding_tables(spark)
    assert rows(A.speeding_triple_count(c, p, u)) == [(6,)]
    assert rows(A.speeding_triple_count(c.limit(0), p, u)) == [(0,)]


def test_distinct_citation_count_counts_null_once(spark):
    c = charges(spark, [
        {"CRASH_ID": 1, "CITATION_NBR": "A"}, {"CRASH_ID": 1, "CITATION_NBR": "A"},
        {"CRASH_ID": 2, "CITATION_NBR": None}, {"CRASH_ID": 3, "CITATION_NBR": None},
        {"CRASH_ID": 4, "CITATION_NBR": "B"},
    ])
    assert rows(A.distinct_citation_count(c)) == [(3,)]
    assert rows(A.distinct_citation_count(c.limit(0))) == [(0,)]
    charged = sorted(rows(A.distinct_charged_vehicles(c)), key=str)
    assert charged == [(1, None), (2, None), (3, None), (4, None)]


def test_rankings_order_null_last(spark):
    p = persons(spark, [
        {"CRASH_ID": 1, "DRVR_LIC_STATE_ID": None},
        {"CRASH_ID": 2, "DRVR_LIC_STATE_ID": None},
        {"CRASH_ID": 3, "DRVR_LIC_STATE_ID": "Texas"},
        {"CRASH_ID": 4, "DRVR_LIC_STATE_ID": "Texas"},
        {"CRASH_ID": 5, "DRVR_LIC_STATE_ID": "Ohio"},
    ])
    assert rows(A.licence_state_ranking(p)) == [(1, "Texas", 2), (2, None, 2), (3, "Ohio", 1)]
    u = units(spark, [{"CRASH_ID": i, "VEH_COLOR_ID": col} for i, col in
                      enumerate([None, None, "RED", "RED", "BLU"])])
    assert rows(A.commonest_vehicle_colour(u)) == [("RED", 2)]
    assert sorted(rows(A.colour_row_counts(u)), key=str) == sorted([(None, 2), ("RED", 2), ("BLU", 1)], key=str)


def test_top_factor_per_body_style_keeps_null_style(spark):
    u = units(spark, [
        {"CRASH_ID": 1, "VEH_BODY_STYL_ID": None, "CONTRIB_FACTR_1_ID": "SPEEDING"},
        {"CRASH_ID": 2, "VEH_BODY_STYL_ID": None, "CONTRIB_FACTR_1_ID": "NA"},
        {"CRASH_ID": 3, "VEH_BODY_STYL_ID": "NA", "CONTRIB_FACTR_1_ID": "NA"},
        {"CRASH_ID": 4, "VEH_BODY_STYL_ID": "NA", "CONTRIB_FACTR_1_ID": "NA"},
        {"CRASH_ID": 5, "VEH_BODY_STYL_ID": "NA", "CONTRIB_FACTR_1_ID": "SPEEDING"},
    ])
    got = sorted(rows(A.top_factor_per_body_style(u)), key=str)
    assert got == sorted([(None, "SPEEDING", 1), (None, "NA", 1), ("NA", "NA", 2)], key=str)


def test_make_row_rank_band(spark):
    makes = ["A"] * 4 + ["B"] * 3 + ["C"] * 3 + ["D"] * 2 + ["E"] + [None]
    u = units(spark, [{"CRASH_ID": i, "VEH_MAKE_ID": m} for i, m in enumerate(makes)])
    got = sorted(rows(A.make_row_rank_band(u)), key=str)
    assert got == sorted([("B", 3, 2), ("C", 3, 2), ("D", 2, 3), ("E", 1, 4), (None, 1, 4)], key=str)


def test_results_do_not_depend_on_ansi_mode(spark):
    u = units(spark, [
        {"CRASH_ID": 1, "FIN_RESP_PROOF_ID": "Y", "VEH_DMAG_SCL_1_ID": "DAMAGED 5"},
        {"CRASH_ID": 2, "FIN_RESP_PROOF_ID": "Y", "VEH_DMAG_SCL_1_ID": "6"},
        {"CRASH_ID": 3, "FIN_RESP_PROOF_ID": "Y", "VEH_DMAG_SCL_1_ID": "6.0"},
    ])
    d = damages(spark, [{"CRASH_ID": c, "DAMAGED_PROPERTY": None} for c in (1, 2, 3)])
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = []
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results.append((rows(A.insured_high_damage_crashes(u, d)), sorted(rows(A.high_damage_units(u)))))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert results[0] == results[1] == ([(1,)], [(2, 1, "6", 6)])


def test_current_records_take_the_latest_version(spark):
    from datetime import datetime

    early, late = datetime(2020, 1, 1), datetime(2020, 3, 1)
    p = persons(spark, [
        # a re-sent copy and a later correction of the same record
        {"CRASH_ID": 1, "TOT_INJRY_CNT": 1, "RPT_TS": early},
        {"CRASH_ID": 1, "TOT_INJRY_CNT": 1, "RPT_TS": early},
        {"CRASH_ID": 1, "TOT_INJRY_CNT": 3, "RPT_TS": late},
        # two different rows reported at the same time: the larger value wins, NULL is smallest
        {"CRASH_ID": 2, "DRVR_ZIP": None, "RPT_TS": early},
        {"CRASH_ID": 2, "DRVR_ZIP": "75001", "RPT_TS": early},
        {"CRASH_ID": 2, "DRVR_ZIP": "07001", "RPT_TS": early},
        {"CRASH_ID": 2, "PRSN_NBR": 2, "DRVR_ZIP": None, "RPT_TS": early},
    ])
    current = {(r.CRASH_ID, r.PRSN_NBR): r for r in A.current_person_records(p).collect()}
    assert len(current) == 3
    assert current[(1, 1)].TOT_INJRY_CNT == 3 and current[(1, 1)].RPT_TS == late
    assert current[(2, 1)].DRVR_ZIP == "75001"
    assert current[(2, 2)].DRVR_ZIP is None
    assert A.current_person_records(p).columns == p.columns


def test_current_records_keep_every_unlinked_person(spark):
    # Two people who share numbers under the id of unlinked records, one of them sent twice.
    p = persons(spark, [
        {"CRASH_ID": UNLINKED_CRASH_ID, "PRSN_GNDR_ID": "MALE"},
        {"CRASH_ID": UNLINKED_CRASH_ID, "PRSN_GNDR_ID": "MALE"},
        {"CRASH_ID": UNLINKED_CRASH_ID, "PRSN_GNDR_ID": "FEMALE"},
    ])
    assert sorted(r.PRSN_GNDR_ID for r in A.current_person_records(p).collect()) == ["FEMALE", "MALE"]
    u = units(spark, [{"CRASH_ID": UNLINKED_CRASH_ID, "VEH_MAKE_ID": m} for m in ("FORD", "FORD", "KIA")])
    assert sorted(r.VEH_MAKE_ID for r in A.current_unit_records(u).collect()) == ["FORD", "KIA"]


def test_current_unit_records_take_the_latest_version(spark):
    from datetime import datetime

    u = units(spark, [
        {"CRASH_ID": 1, "VEH_DMAG_SCL_1_ID": "7", "RPT_TS": datetime(2020, 1, 1)},
        {"CRASH_ID": 1, "VEH_DMAG_SCL_1_ID": "2", "RPT_TS": datetime(2020, 2, 1)},
        {"CRASH_ID": 1, "UNIT_NBR": 2, "VEH_DMAG_SCL_1_ID": "3", "RPT_TS": datetime(2020, 1, 1)},
    ])
    got = sorted((r.UNIT_NBR, r.VEH_DMAG_SCL_1_ID) for r in A.current_unit_records(u).collect())
    assert got == [(1, "2"), (2, "3")]


def test_crash_toll_history(spark):
    from datetime import datetime

    first, second, third, fourth = (datetime(2020, month, 1) for month in range(1, 5))
    p = persons(spark, [
        {"CRASH_ID": 1, "TOT_INJRY_CNT": 1, "RPT_TS": first},
        {"CRASH_ID": 1, "TOT_INJRY_CNT": 1, "RPT_TS": first},
        # Nobody is hurt more or less by this report, so the period goes on.
        {"CRASH_ID": 1, "PRSN_NBR": 2, "RPT_TS": second},
        {"CRASH_ID": 1, "DEATH_CNT": 1, "RPT_TS": third},
        # The death is taken back and the first toll returns.
        {"CRASH_ID": 1, "TOT_INJRY_CNT": 2, "RPT_TS": fourth},
        {"CRASH_ID": 2, "RPT_TS": second},
        {"CRASH_ID": UNLINKED_CRASH_ID, "DEATH_CNT": 1, "RPT_TS": first},
    ])
    assert sorted(rows(A.crash_toll_history(p)), key=lambda r: r[:2]) == [
        (1, first, third, 0, 1), (1, third, fourth, 1, 1), (1, fourth, None, 0, 1), (2, second, None, 0, 0),
    ]


def test_record_revision_profile(spark):
    from datetime import date, datetime

    p = persons(spark, [
        {"CRASH_ID": 1, "RPT_TS": datetime(2020, 1, 31, 23, 0)},
        {"CRASH_ID": 1, "RPT_TS": datetime(2020, 1, 31, 23, 0)},
        {"CRASH_ID": 1, "RPT_TS": datetime(2020, 3, 2, 22, 59)},
        {"CRASH_ID": 2, "RPT_TS": datetime(2020, 1, 5)},
        {"CRASH_ID": 3, "RPT_TS": datetime(2020, 2, 1)},
        # Different people under one number: no revision.
        {"CRASH_ID": UNLINKED_CRASH_ID, "RPT_TS": datetime(2020, 2, 3)},
        {"CRASH_ID": UNLINKED_CRASH_ID, "RPT_TS": datetime(2020, 4, 3)},
    ])
    u = units(spark, [{"CRASH_ID": 1, "RPT_TS": datetime(2020, 2, 10)}])
    got = sorted(rows(A.record_revision_profile(p, u)))
    assert got == [
        ("crash_persons", date(2020, 1, 1), 2, 4, 1, 30, 0),
        ("crash_persons", date(2020, 2, 1), 1, 1, 0, 0, 1),
        ("crash_persons", date(2020, 4, 1), 0, 0, 0, None, 1),
        ("crash_units", date(2020, 2, 1), 1, 1, 0, 0, 0),
    ]


def test_crashes_without_vehicles(spark):
    p = persons(spark, [
        {"CRASH_ID": 1}, {"CRASH_ID": 1, "PRSN_NBR": 2},
        {"CRASH_ID": 2},
        {"CRASH_ID": 3}, {"CRASH_ID": 3},
    ])
    u = units(spark, [{"CRASH_ID": 2}, {"CRASH_ID": 4}])
    assert sorted(rows(A.crashes_without_vehicles(p, u))) == [(1, 2), (3, 2)]


def test_charge_text_variants(spark):
    # Made-up charge texts: case, blank and look-alike variants of one offence.
    c = charges(spark, [
        {"CRASH_ID": 1, "CHARGE": "SPEEDING"},
        {"CRASH_ID": 2, "CHARGE": "SPEEDING"},
        {"CRASH_ID": 3, "CHARGE": "speeding"},
        {"CRASH_ID": 4, "CHARGE": " Speeding  "},
        {"CRASH_ID": 5, "CHARGE": "SPEEDİNG"},
        {"CRASH_ID": 6, "CHARGE": "FAIL TO  YIELD"},
        {"CRASH_ID": 7, "CHARGE": "FAIL TO YIELD"},
        {"CRASH_ID": 8, "CHARGE": "DWI"},
        {"CRASH_ID": 9, "CHARGE": None},
        {"CRASH_ID": 10, "CHARGE": ""},
    ])
    got = sorted(rows(A.charge_text_variants(c)))
    assert got == [("FAIL TO YIELD", 2, 2), ("SPEEDING", 3, 4)]


def test_licence_charge_rates_count_vehicles_once(spark):
    r = table(spark, "licence_restrictions", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "DRVR_LIC_RESTRIC_ID": "NONE"},
        {"CRASH_ID": 1, "UNIT_NBR": 1, "DRVR_LIC_RESTRIC_ID": "NONE"},
        {"CRASH_ID": 1, "UNIT_NBR": 2, "DRVR_LIC_RESTRIC_ID": "NONE"},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "DRVR_LIC_RESTRIC_ID": "A - WITH CORRECTIVE LENSES"},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "DRVR_LIC_RESTRIC_ID": "NONE"},
        {"CRASH_ID": 3, "UNIT_NBR": 1, "DRVR_LIC_RESTRIC_ID": None},
    ])
    c = charges(spark, [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "CHARGE": "SPEEDING"},
        {"CRASH_ID": 1, "UNIT_NBR": 1, "CHARGE": "NO INSURANCE"},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "CHARGE": "DWI"},
        {"CRASH_ID": 3, "UNIT_NBR": None, "CHARGE": "DWI"},
        {"CRASH_ID": 4, "UNIT_NBR": 1, "CHARGE": "DWI"},
    ])
    got = sorted(rows(A.restriction_charge_rates(r, c)), key=lambda t: (t[0] is None, t[0] or ""))
    assert got == [
        ("A - WITH CORRECTIVE LENSES", 1, 1, 1.0),
        ("NONE", 3, 2, 2 / 3),
        (None, 1, 0, 0.0),
    ]


def test_casualties_by_body_style(spark):
    from datetime import datetime

    later = datetime(2021, 2, 1)
    u = units(spark, [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "PICKUP"},
        {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "PICKUP"},
        # A correction turns vehicle 2 from a sedan into a van.
        {"CRASH_ID": 1, "UNIT_NBR": 2, "VEH_BODY_STYL_ID": "SEDAN"},
        {"CRASH_ID": 1, "UNIT_NBR": 2, "VEH_BODY_STYL_ID": "VAN", "RPT_TS": later},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": None},
        {"CRASH_ID": UNLINKED_CRASH_ID, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "PICKUP"},
        {"CRASH_ID": UNLINKED_CRASH_ID, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "BUS"},
    ])
    p = persons(spark, [
        # A death sent twice is one death.
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "DEATH_CNT": 1, "TOT_INJRY_CNT": 0},
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "DEATH_CNT": 1, "TOT_INJRY_CNT": 0},
        {"CRASH_ID": 1, "UNIT_NBR": 2, "PRSN_NBR": 1, "DEATH_CNT": 0, "TOT_INJRY_CNT": 2},
        # A correction that leaves the death as it was.
        {"CRASH_ID": 1, "UNIT_NBR": 2, "PRSN_NBR": 2, "DEATH_CNT": 1, "TOT_INJRY_CNT": 0},
        {"CRASH_ID": 1, "UNIT_NBR": 2, "PRSN_NBR": 2, "DEATH_CNT": 1, "TOT_INJRY_CNT": 1, "RPT_TS": later},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_NBR": 1, "DEATH_CNT": None, "TOT_INJRY_CNT": None},
        # No vehicle row names crash 1 unit 3.
        {"CRASH_ID": 1, "UNIT_NBR": 3, "PRSN_NBR": 1, "DEATH_CNT": 5, "TOT_INJRY_CNT": 5},
        {"CRASH_ID": UNLINKED_CRASH_ID, "UNIT_NBR": 1, "PRSN_NBR": 1, "DEATH_CNT": 1},
    ])
    got = {r[0]: tuple(r[1:]) for r in A.casualties_by_body_style(p, u).collect()}
    assert got == {
        "PICKUP": (1, 1, 1, 0, 1),
        "VAN": (1, 2, 1, 3, 0),
        None: (1, 1, 0, 0, 0),
        "BUS": (0, 0, 0, 0, 1),
    }


def test_crash_summaries(spark):
    p = persons(spark, [
        {"CRASH_ID": 1, "PRSN_NBR": 1, "DEATH_CNT": 1, "TOT_INJRY_CNT": 2},
        {"CRASH_ID": 1, "PRSN_NBR": 1, "DEATH_CNT": 1, "TOT_INJRY_CNT": 2},
        {"CRASH_ID": 1, "PRSN_NBR": 2, "DEATH_CNT": None, "TOT_INJRY_CNT": 1},
        {"CRASH_ID": 2, "PRSN_NBR": 1, "DEATH_CNT": None, "TOT_INJRY_CNT": None},
    ])
    u = units(spark, [
        {"CRASH_ID": 1, "UNIT_NBR": 1},
        {"CRASH_ID": 3, "UNIT_NBR": 1},
        {"CRASH_ID": 3, "UNIT_NBR": 2},
    ])
    c = charges(spark, [{"CRASH_ID": 1, "UNIT_NBR": None, "CHARGE": None}])
    d = damages(spark, [
        {"CRASH_ID": 4, "DAMAGED_PROPERTY": "FENCE"},
        {"CRASH_ID": 4, "DAMAGED_PROPERTY": None},
    ])
    got = sorted(rows(A.crash_summaries(p, u, c, d)))
    assert got == [
        (1, 2, 1, 3, 1, 1, 0),
        (2, 1, 0, 0, 0, 0, 0),
        (3, 0, 0, 0, 2, 0, 0),
        (4, 0, 0, 0, 0, 0, 2),
    ]


def test_charges_per_person_type(spark):
    p = persons(spark, [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_TYPE_ID": "DRIVER"},
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_TYPE_ID": "DRIVER"},
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 2, "PRSN_TYPE_ID": "PASSENGER"},
        # A corrected row makes person (1, 2, 1) both a driver and a pedestrian.
        {"CRASH_ID": 1, "UNIT_NBR": 2, "PRSN_NBR": 1, "PRSN_TYPE_ID": "DRIVER"},
        {"CRASH_ID": 1, "UNIT_NBR": 2, "PRSN_NBR": 1, "PRSN_TYPE_ID": "PEDESTRIAN"},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_TYPE_ID": None},
        {"CRASH_ID": UNLINKED_CRASH_ID, "PRSN_TYPE_ID": "DRIVER", "DRVR_ZIP": "07001"},
        {"CRASH_ID": UNLINKED_CRASH_ID, "PRSN_TYPE_ID": "DRIVER", "DRVR_ZIP": "75001"},
    ])
    c = charges(spark, [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "SPEEDING"},
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "SPEEDING"},
        {"CRASH_ID": 1, "UNIT_NBR": 2, "PRSN_NBR": 1, "CHARGE": "DWI"},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_NBR": None, "CHARGE": "DWI"},
        {"CRASH_ID": 2, "UNIT_NBR": None, "PRSN_NBR": 1, "CHARGE": "DWI"},
        {"CRASH_ID": 9, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "DWI"},
        {"CRASH_ID": UNLINKED_CRASH_ID, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "DWI"},
    ])
    got = {r[0]: tuple(r[1:]) for r in A.charges_per_person_type(p, c).collect()}
    assert got == {
        "DRIVER": (2, 2, 3, 2),
        "PASSENGER": (1, 0, 0, 0),
        "PEDESTRIAN": (1, 1, 1, 0),
        None: (1, 0, 0, 0),
    }


def test_citations_in_several_crashes(spark):
    c = charges(spark, [
        {"CRASH_ID": 1, "CITATION_NBR": "C1", "CHARGE": "SPEEDING"},
        {"CRASH_ID": 1, "CITATION_NBR": "C1", "CHARGE": "SPEEDING"},
        {"CRASH_ID": 7, "CITATION_NBR": "C1", "CHARGE": "DWI"},
        {"CRASH_ID": 4, "CITATION_NBR": "C1", "CHARGE": "DWI"},
        {"CRASH_ID": 2, "CITATION_NBR": "C2", "CHARGE": "DWI"},
        {"CRASH_ID": 2, "CITATION_NBR": "C2", "CHARGE": "DWI"},
        # Case differs, so these are two different numbers, each under one crash.
        {"CRASH_ID": 3, "CITATION_NBR": "c3", "CHARGE": None},
        {"CRASH_ID": 5, "CITATION_NBR": "C3", "CHARGE": None},
        {"CRASH_ID": 3, "CITATION_NBR": None, "CHARGE": "DWI"},
        {"CRASH_ID": 6, "CITATION_NBR": None, "CHARGE": "DWI"},
    ])
    assert rows(A.citations_in_several_crashes(c)) == [("C1", 3, 4, 1, 7)]


def test_units_in_top_colours_keeps_repeats_and_a_missing_colour_only_takes_a_place(spark):
    colours = [None, None, None, "RED", "RED", "BLU", "BLU", "WHI", "blu"]
    u = units(spark, [{"CRASH_ID": i, "VEH_COLOR_ID": c} for i, c in enumerate(colours)] + [{"CRASH_ID": 5, "VEH_COLOR_ID": "BLU"}])
    assert sorted(rows(A.units_in_top_colours(u, 2))) == [(5, 1, "BLU"), (5, 1, "BLU"), (6, 1, "BLU")]
    assert len(rows(A.units_in_top_colours(u, 3))) == 5
    assert rows(A.units_in_top_colours(u.limit(0))) == []


def test_top_charge_texts_are_exact_and_ties_go_to_the_smaller_text(spark):
    texts = ["SPEEDING", "SPEEDING ", "SPEEDING", "DWI", "DWI", None, None, None, "speeding", ""]
    c = charges(spark, [{"CRASH_ID": 1, "CHARGE": text} for text in texts])
    assert rows(A.top_charge_texts(c, 4)) == [(1, None, 3), (2, "DWI", 2), (3, "SPEEDING", 2), (4, "", 1)]
