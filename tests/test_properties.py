"""Properties: partitioning changes nothing, measures scale with fan-out, and the
weighted pair counts equal a plain join-and-count on random inputs."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from roadstats.operators import keyed_weights, label_rollup, pair_totals
from roadstats.plans import analyses as A
from roadstats.sources import read_crash_tables
from tests.conftest import table_folder
from tests.rows import persons, units


def rows(df):
    return [tuple(r) for r in df.collect()]


def _tables(spark):
    t = read_crash_tables(spark, table_folder("sf0.001"), ["crash_persons", "crash_units", "crash_charges"])
    return t["crash_persons"], t["crash_units"], t["crash_charges"]


def test_repartitioning_changes_no_result(spark):
    p, u, c = _tables(spark)
    p2, u2, c2 = p.repartition(7, "PRSN_NBR"), u.repartition(5), c.repartition(3, "CHARGE")
    cases = [
        (A.top_makes_fatal_no_airbag, (u, p), (u2, p2)),
        (A.top_state_non_female, (p, u), (p2, u2)),
        (A.top_zips_alcohol, (p, u), (p2, u2)),
        (A.top_makes_speeding, (c, p, u), (c2, p2, u2)),
        (A.licence_state_ranking, (p,), (p2,)),
    ]
    for fn, plain, shuffled in cases:
        assert rows(fn(*plain)) == rows(fn(*shuffled)), fn.__name__
    assert Counter(rows(A.top_ethnicity_per_body_style(p, u))) == Counter(
        rows(A.top_ethnicity_per_body_style(p2, u2))
    )


def test_doubling_vehicles_doubles_pair_measures_only(spark):
    p, u, c = _tables(spark)
    doubled = u.unionByName(u)
    totals = dict(rows(A.make_injury_totals(p, u)))
    assert dict(rows(A.make_injury_totals(p, doubled))) == {k: 2 * v for k, v in totals.items()}
    speeding = rows(A.top_makes_speeding(c, p, u))
    assert rows(A.top_makes_speeding(c, p, doubled)) == [(i, m, 2 * n) for i, m, n in speeding]
    assert rows(A.motorcycle_crashes(doubled)) == rows(A.motorcycle_crashes(u))
    assert rows(A.licensed_hit_and_run_crashes(p, doubled)) == rows(A.licensed_hit_and_run_crashes(p, u))


def test_weighted_pairs_equal_plain_join(spark):
    rng = random.Random(7)
    styles = ["SUV", "BUS", "NA", None]
    ethnicities = ["WHITE", "HISPANIC", None]
    for trial in range(3):
        # One hot crash holds about a third of the rows, as a placeholder id does.
        def crash():
            return 99999999 if rng.random() < 0.33 else rng.randint(1, 20)

        p = persons(spark, [
            {"CRASH_ID": crash(), "PRSN_ETHNICITY_ID": rng.choice(ethnicities),
             "TOT_INJRY_CNT": rng.choice([None, 0, 1, 2])}
            for _ in range(rng.randint(0, 60))
        ])
        u = units(spark, [
            {"CRASH_ID": crash(), "VEH_BODY_STYL_ID": rng.choice(styles)}
            for _ in range(rng.randint(0, 40))
        ])
        plain = (
            p.join(u, "CRASH_ID").groupBy("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")
            .agg(F.count(F.lit(1)).alias("pair_count"))
        )
        assert Counter(rows(A.body_style_ethnicity_pairs(p, u))) == Counter(rows(plain)), trial
        total = pair_totals(
            [keyed_weights(p, "CRASH_ID", measure="TOT_INJRY_CNT", name="injuries"),
             keyed_weights(u, "CRASH_ID", name="vehicles")],
            "CRASH_ID",
        )
        expected = p.join(u, "CRASH_ID").agg(F.coalesce(F.sum("TOT_INJRY_CNT"), F.lit(0)))
        assert rows(total) == rows(expected), trial


def test_hot_crash_is_counted_without_building_pairs(spark):
    # One placeholder crash holds 30,000 person rows and 3,000 vehicle rows:
    # joined, they would make 90 million pairs in a single task.
    hot = 99999999
    persons_df = spark.range(30_000).select(
        F.lit(hot).cast("bigint").alias("CRASH_ID"),
        F.lit(1).alias("UNIT_NBR"),
        F.col("id").cast("int").alias("PRSN_NBR"),
        F.format_string("%05d", F.col("id") % 7).alias("DRVR_ZIP"),
        (F.col("id") % 4).cast("int").alias("TOT_INJRY_CNT"),
    )
    units_df = spark.range(3_000).select(
        F.lit(hot).cast("bigint").alias("CRASH_ID"),
        F.col("id").cast("int").alias("UNIT_NBR"),
        F.when(F.col("id") % 2 == 0, "FORD").otherwise("TOYOTA").alias("VEH_MAKE_ID"),
        F.lit("UNDER INFLUENCE - ALCOHOL").alias("CONTRIB_FACTR_1_ID"),
        F.lit(None).cast("string").alias("CONTRIB_FACTR_2_ID"),
    )
    zips = rows(A.top_zips_alcohol(persons_df, units_df))
    # ZIPs 00000..00006 hold 4286 or 4285 persons each; each pairs with 3,000 vehicles.
    per_zip = Counter(f"{i % 7:05d}" for i in range(30_000))
    expected = sorted(per_zip.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    assert zips == [(i + 1, z, n * 3_000) for i, (z, n) in enumerate(expected)]
    injuries = sum(i % 4 for i in range(30_000))
    assert dict(rows(A.make_injury_totals(persons_df, units_df))) == {
        "FORD": injuries * 1_500, "TOYOTA": injuries * 1_500
    }


def test_hot_vehicle_in_licence_charge_rates(spark):
    # One vehicle of a placeholder crash repeats in 60,000 restriction rows and
    # 20,000 charge rows; 1,000 other vehicles hold one row each.
    hot = 99999999
    hot_restrictions = spark.range(60_000).select(
        F.lit(hot).cast("bigint").alias("CRASH_ID"),
        F.lit(1).alias("UNIT_NBR"),
        F.when(F.col("id") % 3 == 0, "NONE").when(F.col("id") % 3 == 1, "A")
        .otherwise(F.lit(None).cast("string")).alias("DRVR_LIC_RESTRIC_ID"),
    )
    others = spark.range(1_000).select(
        F.col("id").alias("CRASH_ID"),
        F.lit(1).alias("UNIT_NBR"),
        F.when(F.col("id") % 2 == 0, "NONE").otherwise("B").alias("DRVR_LIC_RESTRIC_ID"),
    )
    restrictions = hot_restrictions.unionByName(others)
    hot_charges = spark.range(20_000).select(
        F.lit(hot).cast("bigint").alias("CRASH_ID"),
        F.lit(1).alias("UNIT_NBR"),
        F.lit("SPEEDING").alias("CHARGE"),
    )
    # Every tenth other vehicle is charged, plus one charge naming no vehicle.
    other_charges = spark.range(0, 1_000, 10).select(
        F.col("id").alias("CRASH_ID"), F.lit(1).alias("UNIT_NBR"), F.lit("DWI").alias("CHARGE")
    )
    no_vehicle = spark.range(1).select(
        F.lit(5).cast("bigint").alias("CRASH_ID"),
        F.lit(None).cast("int").alias("UNIT_NBR"),
        F.lit("DWI").alias("CHARGE"),
    )
    charges_df = hot_charges.unionByName(other_charges).unionByName(no_vehicle)
    got = {r[0]: tuple(r[1:]) for r in A.restriction_charge_rates(restrictions, charges_df).collect()}
    # Others: even ids hold NONE, odd ids B; the charged ids are multiples of ten, all even.
    assert got == {
        "NONE": (501, 101, 101 / 501),
        "A": (1, 1, 1.0),
        "B": (500, 0, 0.0),
        None: (1, 1, 1.0),
    }


def test_label_rollup_equals_plain_python(spark):
    rng = random.Random(11)
    styles = ["SUV", "BUS", None]
    for trial in range(3):
        # One hot vehicle holds about a third of the rows on both sides.
        def vehicle():
            return (99999999, 1) if rng.random() < 0.33 else (rng.randint(1, 8), rng.randint(1, 3))

        labelled = [(*vehicle(), rng.choice(styles)) for _ in range(rng.randint(0, 50))]
        facts = [(*vehicle(), rng.choice([None, 0, 1, 5])) for _ in range(rng.randint(0, 50))]
        u = units(spark, [{"CRASH_ID": c, "UNIT_NBR": n, "VEH_BODY_STYL_ID": s} for c, n, s in labelled])
        p = persons(spark, [{"CRASH_ID": c, "UNIT_NBR": n, "DEATH_CNT": d} for c, n, d in facts])
        got = rows(label_rollup(u, "VEH_BODY_STYL_ID", p, ["CRASH_ID", "UNIT_NBR"],
                                {"deaths": F.col("DEATH_CNT")}))
        expected = []
        for style in {s for _, _, s in labelled}:
            keys = {(c, n) for c, n, s in labelled if s == style}
            described = [(c, n, d) for c, n, d in facts if (c, n) in keys]
            expected.append((
                style,
                len(keys),
                len({(c, n) for c, n, _ in described}),
                len(described),
                sum(d for _, _, d in described if d is not None),
            ))
        assert Counter(got) == Counter(expected), trial


def test_crash_summaries_equal_plain_python_with_a_hot_crash(spark):
    from tests.rows import charges, damages

    rng = random.Random(5)

    def crash():
        return 99999999 if rng.random() < 0.33 else rng.randint(1, 12)

    people = [(crash(), rng.choice([None, 0, 1]), rng.choice([None, 0, 2])) for _ in range(80)]
    vehicles = [crash() for _ in range(40)]
    charged = [crash() for _ in range(30)]
    damaged = [crash() for _ in range(20)]
    p = persons(spark, [
        {"CRASH_ID": c, "PRSN_NBR": n, "DEATH_CNT": d, "TOT_INJRY_CNT": i} for n, (c, d, i) in enumerate(people)
    ])
    u = units(spark, [{"CRASH_ID": c, "UNIT_NBR": n} for n, c in enumerate(vehicles)])
    ch = charges(spark, [{"CRASH_ID": c} for c in charged])
    dm = damages(spark, [{"CRASH_ID": c} for c in damaged])
    ids = {c for c, _, _ in people} | set(vehicles) | set(charged) | set(damaged)
    expected = [
        (
            c,
            sum(1 for x, _, _ in people if x == c),
            sum(d for x, d, _ in people if x == c and d is not None),
            sum(i for x, _, i in people if x == c and i is not None),
            vehicles.count(c),
            charged.count(c),
            damaged.count(c),
        )
        for c in ids
    ]
    assert Counter(rows(A.crash_summaries(p, u, ch, dm))) == Counter(expected)
