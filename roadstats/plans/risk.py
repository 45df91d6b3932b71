"""Who gets hurt, and what goes with it: casualties by vehicle, factor and person.

These analyses rest on corrected data.  Of the rows of one record only those of
its latest report count, and records that could not be linked to a crash take
no part.  Without the unlinked records no crash holds more than a few vehicles,
so the tables are dealt out by crash once and every later step (versions of a
record, persons of a vehicle, vehicles of a crash) works where the rows are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstats.functions import subsets
from roadstats.operators import cut_lineage
from roadstats.plans.analyses import KEY, PERSON_KEY, UNIT_KEY
from roadstats.sources.tables import UNLINKED_CRASH_ID


def _linked(df: DataFrame) -> DataFrame:
    return df.where(F.col(KEY) != UNLINKED_CRASH_ID)


def _positive(*counts: str) -> Column:
    """Whether any of the ``counts`` columns is above zero; NULL is not."""
    return reduce(lambda a, b: a | b, [F.coalesce(F.col(c) > 0, F.lit(False)) for c in counts])


def _age() -> Column:
    """Orders reports from the latest to the oldest; one without a time is the oldest."""
    return F.coalesce(-F.unix_micros("RPT_TS"), F.lit(2**62))


def _latest_any(flag: str) -> Column:
    """Whether ``flag`` holds on any of a group's rows with the smallest ``age``."""
    return ~F.min(F.struct("age", (~F.col(flag)).alias("no")))["no"]


def _latest_text(text: str) -> Column:
    """The smallest ``text`` on a group's rows with the smallest ``age``, NULL only if all of them lack it."""
    return F.min(F.struct("age", F.col(text).isNull().alias("missing"), F.col(text).alias("text")))["text"]


# --- casualties by vehicle ----------------------------------------------------
def vehicle_casualties(persons: DataFrame, units: DataFrame, *labels: str) -> DataFrame:
    """Every vehicle with its ``labels`` and the persons in it, by their latest reports.

    A vehicle is a distinct ``(CRASH_ID, UNIT_NBR)`` of ``units``.  A label is
    the smallest non-NULL text on the rows of its latest report.  Columns
    ``CRASH_ID``, ``UNIT_NBR``, the labels, ``persons``, ``hurt_persons`` (the
    killed included) and ``killed_persons``; a vehicle without person rows has
    zeros.

    Both tables are stacked and shuffled once, by crash.
    """
    reports = _linked(units).select(
        *UNIT_KEY, F.lit(None).cast("int").alias("PRSN_NBR"), F.lit(True).alias("vehicle"), _age().alias("age"),
        *labels, F.lit(False).alias("hurt"), F.lit(False).alias("killed"),
    ).unionByName(_linked(persons).select(
        *PERSON_KEY, F.lit(False).alias("vehicle"), _age().alias("age"),
        *[F.lit(None).cast("string").alias(label) for label in labels],
        _positive("TOT_INJRY_CNT", "DEATH_CNT").alias("hurt"), _positive("DEATH_CNT").alias("killed"),
    ))
    records = reports.repartition(KEY).groupBy(*PERSON_KEY, "vehicle").agg(
        *[_latest_text(label).alias(label) for label in labels],
        *[_latest_any(flag).alias(flag) for flag in ("hurt", "killed")],
    )
    return records.groupBy(*UNIT_KEY).agg(
        F.bool_or("vehicle").alias("vehicle"),
        *[F.max(label).alias(label) for label in labels],
        F.count_if(~F.col("vehicle")).alias("persons"),
        F.count_if("hurt").alias("hurt_persons"),
        F.count_if("killed").alias("killed_persons"),
    ).where("vehicle").drop("vehicle")


def collision_partner_casualties(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Who is hurt in one body style when a vehicle of another style is hit.

    Only crashes of exactly two vehicles count.  One row per pair of styles
    that met, seen from each side: ``own_style``, ``other_style`` (NULL is a
    style), ``collisions``, and ``persons``, ``hurt_persons`` and
    ``killed_persons`` in the vehicles of ``own_style``.  Where two vehicles of
    the same style met, the collision counts once and the persons of both do.

    The two vehicles of a crash are its smallest and its largest vehicle
    number, so one grouping pairs them.
    """
    figures = ["persons", "hurt_persons", "killed_persons"]
    vehicle = F.struct("UNIT_NBR", F.col("VEH_BODY_STYL_ID").alias("style"), *figures)
    pairs = vehicle_casualties(persons, units, "VEH_BODY_STYL_ID").groupBy(KEY).agg(
        F.count("*").alias("vehicles"), F.min(vehicle).alias("first"), F.max(vehicle).alias("second")
    ).where(F.col("vehicles") == 2)

    def side(own: str, other: str, collisions: Column) -> Column:
        return F.struct(
            F.col(f"{own}.style").alias("own_style"), F.col(f"{other}.style").alias("other_style"),
            collisions.cast("bigint").alias("collisions"), *[F.col(f"{own}.{c}").alias(c) for c in figures])

    same = F.col("first.style").eqNullSafe(F.col("second.style"))
    seen = pairs.select(F.inline(F.array(
        side("first", "second", F.lit(1)), side("second", "first", F.when(same, 0).otherwise(1)))))
    return seen.groupBy("own_style", "other_style").agg(*[F.sum(c).alias(c) for c in ["collisions", *figures]])


def make_injury_ratios(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Vehicle makes by how often people in them are hurt, given the makes' body styles.

    A vehicle is harmed if a person in it is hurt or killed.  Each vehicle is
    expected to be harmed at the rate of all vehicles of its body style, so a
    make of many motorcycles is measured against motorcycles.  Columns
    ``VEH_MAKE_ID`` (NULL is a make), ``vehicles``, ``harmed_vehicles``,
    ``expected_vehicles`` and ``injury_ratio``, harmed over expected (NULL if
    none is expected).
    """
    harmed = F.count_if(F.col("hurt_persons") > 0)
    mix = vehicle_casualties(persons, units, "VEH_MAKE_ID", "VEH_BODY_STYL_ID").groupBy(
        "VEH_MAKE_ID", "VEH_BODY_STYL_ID").agg(F.count("*").alias("vehicles"), harmed.alias("harmed"))
    style = Window.partitionBy("VEH_BODY_STYL_ID")
    rate = F.sum("harmed").over(style) / F.sum("vehicles").over(style)
    return mix.withColumn("expected", F.col("vehicles") * rate).groupBy("VEH_MAKE_ID").agg(
        F.sum("vehicles").alias("vehicles"),
        F.sum("harmed").alias("harmed_vehicles"),
        F.sum("expected").alias("expected_vehicles"),
    ).withColumn("injury_ratio", F.try_divide("harmed_vehicles", "expected_vehicles"))


# --- speed --------------------------------------------------------------------
#: An excess over the speed limit, as in '12 MPH OVER'; no letter or digit touches the number or the words.
EXCESS = r"(?i)(?<![\p{L}\p{Nd}])([0-9]{1,3}) +MPH +OVER(?![\p{L}\p{Nd}])"


def speed_excess_casualties(charges: DataFrame, persons: DataFrame) -> DataFrame:
    """How often people are hurt, by how far over the limit a charged driver went.

    The excess is read from the typed charge texts, and a crash has the greatest
    that any of its charges states; crashes without one take no part.  One row
    per ``excess_mph``: ``crashes``, the ``persons`` in them whatever their
    vehicle, ``hurt_persons`` (the killed included) and ``killed_persons`` by
    each person's latest report, and ``hurt_share`` (NULL without persons).
    """
    stated = F.array_max(F.regexp_extract_all("CHARGE", F.lit(EXCESS), 1).cast("array<int>"))
    excess = _linked(charges).select(KEY, stated.alias("excess_mph")).where("excess_mph IS NOT NULL").groupBy(KEY).agg(
        F.max("excess_mph").alias("excess_mph"))
    reports = _linked(persons).select(
        *PERSON_KEY, F.lit(True).alias("person"), _age().alias("age"),
        _positive("TOT_INJRY_CNT", "DEATH_CNT").alias("hurt"), _positive("DEATH_CNT").alias("killed"))
    people = excess.join(reports, KEY, "left").groupBy("excess_mph", *PERSON_KEY, "person").agg(
        *[_latest_any(flag).alias(flag) for flag in ("hurt", "killed")])
    crashes = people.groupBy("excess_mph", KEY).agg(
        F.count("person").alias("persons"), F.count_if("hurt").alias("hurt_persons"), F.count_if("killed").alias("killed_persons"))
    return crashes.groupBy("excess_mph").agg(
        F.count("*").alias("crashes"), *[F.sum(c).alias(c) for c in ("persons", "hurt_persons", "killed_persons")]
    ).withColumn("hurt_share", F.try_divide("hurt_persons", "persons"))


# --- contributing factors -----------------------------------------------------
def crash_factors(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Every crash with vehicles: ``CRASH_ID``, its sorted distinct ``factors`` and whether it was ``fatal``.

    Factors are the exact texts of both contributing factors on the rows of
    each vehicle's latest report; NULL, an empty text and ``NA`` are none.  A
    crash is fatal if a person's latest report has a death.
    """
    named = F.array_except(F.array("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"), F.array(F.lit(""), F.lit("NA"), F.lit(None)))
    reports = _linked(units).select(
        *UNIT_KEY, F.lit(None).cast("int").alias("PRSN_NBR"), F.lit(True).alias("vehicle"), _age().alias("age"),
        named.alias("factors"), F.lit(False).alias("killed"),
    ).unionByName(_linked(persons).select(
        *PERSON_KEY, F.lit(False).alias("vehicle"), _age().alias("age"),
        F.array().cast("array<string>").alias("factors"), _positive("DEATH_CNT").alias("killed"),
    ))
    # Rows of one report are merged, then the latest report of each record is taken.
    merged = reports.repartition(KEY).groupBy(*PERSON_KEY, "vehicle", "age").agg(
        F.array_distinct(F.flatten(F.collect_set("factors"))).alias("factors"), F.bool_or("killed").alias("killed"))
    latest = merged.groupBy(*PERSON_KEY, "vehicle").agg(
        F.min_by("factors", "age").alias("factors"), F.min_by("killed", "age").alias("killed"))
    return latest.groupBy(KEY).agg(
        F.bool_or("vehicle").alias("vehicle"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("factors")))).alias("factors"),
        F.bool_or("killed").alias("fatal"),
    ).where("vehicle").drop("vehicle")


def deadly_factor_combinations(
    persons: DataFrame, units: DataFrame, max_factors: int = 3, per_crashes: int = 1000
) -> DataFrame:
    """Contributing factors, alone and combined, with how often their crashes are deadly.

    One row per set of one to ``max_factors`` different factors that at least
    one in ``per_crashes`` of all crashes has together, whatever else it has:
    ``factors`` in ascending order, ``crashes``, ``fatal_crashes``,
    ``fatal_share`` and ``lift``, that share over the fatal share of all crashes
    (NULL if none is fatal).

    Factors too rare on their own are dropped before any are combined.  Those
    left are few: their number is at most ``per_crashes`` times the mean number
    of factors of a crash, so the list is broadcast.
    """
    crashes = cut_lineage(crash_factors(persons, units))
    totals = crashes.agg(F.count("*").alias("crashes"), F.count_if("fatal").alias("fatal"))
    total = totals.select(F.struct("*")).scalar()
    often = F.col("crashes") * per_crashes >= total["crashes"]

    common = crashes.select(F.explode("factors").alias("factor")).groupBy("factor").agg(
        F.count("*").alias("crashes")).where(often).agg(F.collect_set("factor")).scalar()
    counted = (
        crashes.select("fatal", F.array_intersect("factors", common).alias("factors"))
        .groupBy("factors").agg(F.count("*").alias("crashes"), F.count_if("fatal").alias("fatal_crashes"))
        .select(F.explode(subsets("factors", max_factors)).alias("factors"), "crashes", "fatal_crashes")
        .where(F.size("factors") > 0)
        .groupBy("factors").agg(F.sum("crashes").alias("crashes"), F.sum("fatal_crashes").alias("fatal_crashes"))
        .where(often)
    )
    share = F.col("fatal_crashes") / F.col("crashes")
    return counted.select(
        "*", share.alias("fatal_share"), F.try_divide(share, total["fatal"] / total["crashes"]).alias("lift"))


# --- odds of being hurt -------------------------------------------------------
ATTRIBUTES = ["PRSN_TYPE_ID", "PRSN_GNDR_ID", "PRSN_AIRBAG_ID", "VEH_BODY_STYL_ID"]


def current_cases(persons: DataFrame) -> DataFrame:
    """Each different row of a person's latest report, dealt out by vehicle; unlinked rows are left out."""
    newest = F.rank().over(Window.partitionBy(*PERSON_KEY).orderBy(F.col("RPT_TS").desc_nulls_last()))
    return _linked(persons).repartition(*UNIT_KEY).withColumn("newest", newest).where("newest = 1").drop("newest").distinct()


def person_cases(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Persons by the four ``ATTRIBUTES``: ``persons`` and ``hurt_persons`` of every combination.

    Each different row of a person's latest report is a case of its own.  The
    body style is that of the person's vehicle, by its latest report.
    """
    style = _linked(units).select(*UNIT_KEY, _age().alias("age"), "VEH_BODY_STYL_ID").groupBy(*UNIT_KEY).agg(
        _latest_text("VEH_BODY_STYL_ID").alias("VEH_BODY_STYL_ID"))
    hurt = _positive("TOT_INJRY_CNT", "DEATH_CNT")
    return current_cases(persons).join(style, UNIT_KEY, "left").groupBy(*ATTRIBUTES).agg(
        F.count("*").alias("persons"), F.count_if(hurt).alias("hurt_persons"))


def injury_odds_ratios(persons: DataFrame, units: DataFrame, penalty: float = 0.0005) -> DataFrame:
    """How much each role, gender, airbag state and body style multiplies a person's odds of being hurt.

    A logistic model gives every value of the four attributes (exact text, NULL
    a value) a coefficient of its own, the others held equal.  It minimises the
    mean log loss plus ``penalty`` times the sum of the squared coefficients,
    which settles values that always occur together.  Columns ``attribute``,
    ``value``, ``persons``, ``hurt_persons`` and ``odds_ratio``, e to the
    coefficient.  No rows if everybody is hurt or nobody is.

    The model is fitted to counts of equal cases, so its cost depends on how many
    combinations of labels occur and not on the number of persons.
    """
    cases = cut_lineage(person_cases(persons, units))
    # A leading mark tells NULL from a text and keeps the encoder from meeting an empty one.
    marked = cases.select("persons", "hurt_persons", *[
        F.coalesce(F.concat(F.lit("="), F.col(a)), F.lit("-")).alias(a) for a in ATTRIBUTES])
    values = marked.unpivot(["persons", "hurt_persons"], ATTRIBUTES, "attribute", "value").groupBy("attribute", "value").agg(
        F.sum("persons").alias("persons"), F.sum("hurt_persons").alias("hurt_persons"))
    total = cases.agg(F.sum("persons").alias("persons"), F.sum("hurt_persons").alias("hurt")).first()
    odds: list[tuple[str, str, float]] = []
    if total["persons"] and 0 < total["hurt"] < total["persons"]:
        places = [f"{a}_place" for a in ATTRIBUTES]
        columns = [f"{a}_columns" for a in ATTRIBUTES]
        indexer = StringIndexer(inputCols=ATTRIBUTES, outputCols=places).fit(marked)
        placed = indexer.transform(marked)
        encoded = OneHotEncoder(inputCols=places, outputCols=columns, dropLast=False).fit(placed).transform(placed)
        rows = VectorAssembler(inputCols=columns, outputCol="features").transform(encoded).select("features", F.inline(F.array(
            F.struct(F.lit(1.0).alias("label"), F.col("hurt_persons").cast("double").alias("weight")),
            F.struct(F.lit(0.0).alias("label"), (F.col("persons") - F.col("hurt_persons")).cast("double").alias("weight")),
        ))).where("weight > 0")
        # Spark's penalty is half of regParam times the squares.
        model = LogisticRegression(
            weightCol="weight", regParam=2 * penalty, standardization=False, tol=1e-12, maxIter=1000).fit(rows)
        named = [(a, value) for a, found in zip(ATTRIBUTES, indexer.labelsArray) for value in found]
        odds = [(*name, float(c)) for name, c in zip(named, model.coefficients.toArray())]
    fitted = cases.sparkSession.createDataFrame(odds, "attribute string, value string, coefficient double")
    return values.join(F.broadcast(fitted), ["attribute", "value"]).select(
        "attribute", F.when(F.col("value") != "-", F.substring("value", 2, 2**31 - 1)).alias("value"),
        "persons", "hurt_persons", F.exp("coefficient").alias("odds_ratio"))


# --- figures for the public ---------------------------------------------------
def public_casualty_release(persons: DataFrame, least: int = 10) -> DataFrame:
    """Casualties by role, gender, ethnicity and ZIP area, without any group of fewer than ``least`` persons.

    Each different row of a person's latest report is a person.  A group is
    published by five-digit ZIP if it is large enough; the persons left over are
    grouped by the first three digits, and those still left, with all who have
    no valid ZIP, without an area.  What remains too small is withheld, so nobody
    counts twice.  Columns: the three labels (exact text, NULL a value),
    ``zip_area`` (five digits, three, or NULL), ``persons``, ``hurt_persons``
    (the killed included) and ``killed_persons``.

    Persons are counted once, by the finest groups; the wider ones add up those
    counts.
    """
    labels = ["PRSN_TYPE_ID", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID"]
    figures = ["persons", "hurt_persons", "killed_persons"]
    area = F.when(F.col("DRVR_ZIP").rlike(r"^[0-9]{5}(-[0-9]{4})?\z"), F.substring("DRVR_ZIP", 1, 5))
    finest = current_cases(persons).groupBy(*labels, area.alias("zip")).agg(
        F.count("*").alias("persons"),
        F.count_if(_positive("TOT_INJRY_CNT", "DEATH_CNT")).alias("hurt_persons"),
        F.count_if(_positive("DEATH_CNT")).alias("killed_persons"))
    wide = F.substring("zip", 1, 3)
    left_over = F.sum(F.when(F.col("persons") < least, F.col("persons"))).over(Window.partitionBy(*labels, wide))
    placed = finest.withColumn("left_over", left_over).withColumn(
        "zip_area", F.when(F.col("persons") >= least, F.col("zip")).when(F.col("left_over") >= least, wide))
    return placed.groupBy(*labels, "zip_area").agg(*[F.sum(c).alias(c) for c in figures]).where(F.col("persons") >= least)
