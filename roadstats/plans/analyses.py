"""The crash analyses, as lazy DataFrames.

Each function takes the tables it reads and returns a DataFrame; nothing but a
count of rows (see ``operators.deal_by_key``) runs until the caller acts on it.  All text tests are exact and case-sensitive.
Repeated rows, corrected versions and the placeholder crash id (which collects
records that could not be linked) all take part unmerged, as in the source
data.

A "pair" is a person row and a vehicle row with the same ``CRASH_ID``; the
analyses that count pairs never build them (see ``operators.pairs``).

The first ten functions are the numbered analyses of the crash report
(analysis 1 to 10, in order).  Where an analysis computes something narrower
or broader than its report heading suggests, the docstring says what is
actually computed; that computed behaviour is the definition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstats.functions import contains_text, whole_number, whole_number_above
from roadstats.operators import (
    arg_max,
    count_distinct_keys,
    deal_by_key,
    dense_rank_band,
    distinct_keys,
    group_count,
    keyed_weights,
    keys_on_both_sides,
    label_rollup,
    latest_versions,
    number_rows,
    pair_totals,
    rows_with_top_values,
    spread_pair_totals,
    top_k,
    top_per_group_with_ties,
)
from roadstats.operators.ranking import descending_then_key
from roadstats.sources.tables import UNLINKED_CRASH_ID

KEY = "CRASH_ID"


def top_pair_groups(sides: list[DataFrame], by: str, measure: str, k: int) -> DataFrame:
    """Top ``k`` values of ``by`` by pair (or triple) total of the weighted ``sides``.

    Columns ``position``, ``by``, ``measure``; ties go to the smaller value, NULL last.
    """
    return top_groups(pair_totals(sides, KEY, [by], measure), by, measure, k)


def top_groups(totals: DataFrame, by: str, measure: str, k: int) -> DataFrame:
    """The ``k`` largest groups: ``position``, ``by``, ``measure``; ties go to the smaller value, NULL last."""
    return top_k(totals, descending_then_key(measure, by), k).select("position", by, measure)


def count_rows(df: DataFrame, name: str = "crash_count") -> DataFrame:
    """One row: the number of rows of ``df`` as ``name``."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(name))


# --- analysis 1 -------------------------------------------------------------
def male_fatality_crashes(persons: DataFrame) -> DataFrame:
    """Distinct crashes with a person row of gender ``MALE`` and more than two deaths.

    Deaths are tested per row and never summed over a crash, so three male
    rows with one death each do not qualify.  One row: ``crash_count``.
    """
    rows = persons.where((F.col("PRSN_GNDR_ID") == "MALE") & (F.col("DEATH_CNT") > 2))
    return count_distinct_keys(rows, KEY)


# --- analysis 2 -------------------------------------------------------------
def motorcycle_crashes(units: DataFrame) -> DataFrame:
    """Distinct crashes with a vehicle whose body style contains ``MOTORCYCLE``.

    Two motorcycles in one crash count once; charges are not consulted.
    One row: ``crash_count``.
    """
    return count_distinct_keys(units.where(contains_text("VEH_BODY_STYL_ID", "MOTORCYCLE")), KEY)


# --- analysis 3 -------------------------------------------------------------
def fatal_drivers_and_vehicles(units: DataFrame, persons: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that analysis 3 pairs: dead drivers whose airbag did not deploy, and vehicles of a named make."""
    drivers = persons.where(
        (F.col("PRSN_TYPE_ID") == "DRIVER")
        & (F.col("DEATH_CNT") > 0)
        & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED")
    )
    return drivers, units.where(F.col("VEH_MAKE_ID") != "NA")


def top_makes_fatal_no_airbag(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` makes by pairs of a vehicle and a dead driver whose airbag did not deploy.

    Every vehicle of the crash pairs with every such driver, whatever its body
    style; makes that are NULL or ``NA`` are left out.  Columns ``position``,
    ``VEH_MAKE_ID``, ``pair_count``; ties go to the smaller make.
    """
    drivers, vehicles = fatal_drivers_and_vehicles(units, persons)
    pairs = spread_pair_totals(keyed_weights(drivers, KEY, name="drivers"), vehicles, KEY, "VEH_MAKE_ID")
    return top_groups(pairs, "VEH_MAKE_ID", "pair_count", k)


# --- analysis 4 -------------------------------------------------------------
def licensed_hit_and_run_crashes(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Distinct crashes with a driver of any licence type and a hit-and-run vehicle.

    Any non-NULL licence type passes (``NA`` and ``UNLICENSED`` included), and
    the driver need not be in the hit-and-run vehicle.  One row: ``crash_count``.
    """
    drivers = persons.where(
        (F.col("PRSN_TYPE_ID") == "DRIVER") & F.col("DRVR_LIC_TYPE_ID").isNotNull()
    )
    hit_and_run = units.where(F.col("VEH_HNR_FL") == "Y")
    return count_rows(keys_on_both_sides(drivers, hit_and_run, KEY))


# --- analysis 5 -------------------------------------------------------------
def top_state_non_female(persons: DataFrame, units: DataFrame) -> DataFrame:
    """The licensing state with the most pairs of a non-female person and a vehicle.

    Only rows with gender ``FEMALE`` or NULL are dropped, not their crashes.
    One row (none when there are no pairs): ``DRVR_LIC_STATE_ID``,
    ``pair_count``; a tie goes to the smaller state, NULL last.
    """
    people = persons.where(F.col("PRSN_GNDR_ID") != "FEMALE")
    pairs = pair_totals(
        [keyed_weights(units, KEY, name="vehicles"),
         keyed_weights(people, KEY, ["DRVR_LIC_STATE_ID"], name="persons")],
        KEY, ["DRVR_LIC_STATE_ID"], "pair_count",
    )
    return arg_max(pairs, "pair_count", "DRVR_LIC_STATE_ID").select(
        "DRVR_LIC_STATE_ID", "pair_count"
    )


# --- analysis 6 -------------------------------------------------------------
def make_injury_totals(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Injuries summed over person and vehicle pairs, per make.

    A person row with ``TOT_INJRY_CNT > 0`` pairs with every vehicle of its
    crash, so one injury counts once per vehicle.  Deaths are not added.
    Columns ``VEH_MAKE_ID`` (NULL is a make), ``injury_count`` (bigint).
    """
    injured = persons.where(F.col("TOT_INJRY_CNT") > 0)
    return pair_totals(
        [keyed_weights(injured, KEY, measure="TOT_INJRY_CNT", name="injuries"),
         keyed_weights(units, KEY, ["VEH_MAKE_ID"], name="vehicles")],
        KEY, ["VEH_MAKE_ID"], "injury_count",
    )


def makes_injury_rank_band(
    persons: DataFrame, units: DataFrame, lo: int = 3, hi: int = 5
) -> DataFrame:
    """Makes at dense ranks ``lo`` to ``hi`` of :func:`make_injury_totals`.

    Equal totals share a place, so ties can add rows.  ``NA`` and NULL makes
    rank like any other.  Columns ``VEH_MAKE_ID``, ``injury_count``, ``place``.
    """
    return dense_rank_band(make_injury_totals(persons, units), "injury_count", lo, hi)


# --- analysis 7 -------------------------------------------------------------
def body_style_ethnicity_pairs(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Pairs of a person and a vehicle of the same crash, per body style and ethnicity.

    Both labels are exact text with NULL a value of its own.  Columns
    ``VEH_BODY_STYL_ID``, ``PRSN_ETHNICITY_ID``, ``pair_count``.
    """
    return pair_totals(
        [keyed_weights(persons, KEY, ["PRSN_ETHNICITY_ID"], name="persons"),
         keyed_weights(units, KEY, ["VEH_BODY_STYL_ID"], name="vehicles")],
        KEY, ["VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"], "pair_count",
    )


def top_ethnicity_per_body_style(persons: DataFrame, units: DataFrame) -> DataFrame:
    """For each body style, the ethnicities with the most pairs, ties kept.

    Everyone in the crash counts, not only the vehicle's occupants, and a NULL
    or ``NA`` ethnicity can win.  Body styles that are NULL or ``NA`` are
    dropped; since each style is ranked on its own rows, they are dropped
    before pairing.  Columns ``VEH_BODY_STYL_ID``, ``PRSN_ETHNICITY_ID``,
    ``pair_count``.
    """
    styled = units.where(F.col("VEH_BODY_STYL_ID") != "NA")
    pairs = body_style_ethnicity_pairs(persons, styled)
    return top_per_group_with_ties(pairs, "VEH_BODY_STYL_ID", "pair_count")


# --- analysis 8 -------------------------------------------------------------
def alcohol_vehicles_and_drivers(persons: DataFrame, units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that analysis 8 pairs: vehicles with an ``ALCOHOL`` factor, and persons with a ZIP."""
    alcohol = units.where(
        contains_text("CONTRIB_FACTR_1_ID", "ALCOHOL") | contains_text("CONTRIB_FACTR_2_ID", "ALCOHOL")
    )
    return alcohol, persons.where(F.col("DRVR_ZIP").isNotNull())


def top_zips_alcohol(persons: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` driver ZIPs by pairs with a vehicle whose factors mention ``ALCOHOL``.

    Either contributing factor may match (a NULL in the other does not
    block it).  The person need not be that vehicle's driver, and ZIPs are
    exact text.  Columns ``position``, ``DRVR_ZIP``, ``pair_count``.
    """
    alcohol, zipped = alcohol_vehicles_and_drivers(persons, units)
    pairs = spread_pair_totals(keyed_weights(alcohol, KEY, name="vehicles"), zipped, KEY, "DRVR_ZIP")
    return top_groups(pairs, "DRVR_ZIP", "pair_count", k)


# --- analysis 9 -------------------------------------------------------------
def high_damage_units(units: DataFrame, above: int = 4) -> DataFrame:
    """Vehicle rows whose damage level, read as a whole number, exceeds ``above``.

    ``'5'``, ``'+5'`` and ``' 7 '`` are numbers; ``'6.0'``, ``'DAMAGED 5'`` and
    ``'NA'`` never qualify.  Columns ``CRASH_ID``, ``UNIT_NBR``, the original
    ``VEH_DMAG_SCL_1_ID`` and ``damage_level`` (int, NULL for a number beyond its range).
    """
    return units.where(whole_number_above("VEH_DMAG_SCL_1_ID", above)).select(
        KEY, "UNIT_NBR", "VEH_DMAG_SCL_1_ID", whole_number("VEH_DMAG_SCL_1_ID", "int").alias("damage_level")
    )


def insured_high_damage_crash_ids(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Crashes with an insured vehicle damaged above level 4 and a damage row with no property.

    Insured means ``FIN_RESP_PROOF_ID = 'Y'`` exactly.  The damage row must
    exist and hold a NULL ``DAMAGED_PROPERTY``: a crash without damage rows
    fails, one with both NULL and real property passes.  Column ``CRASH_ID``.
    """
    insured = units.where(
        (F.col("FIN_RESP_PROOF_ID") == "Y") & whole_number_above("VEH_DMAG_SCL_1_ID", 4)
    )
    no_property = damages.where(F.col("DAMAGED_PROPERTY").isNull())
    return keys_on_both_sides(insured, no_property, KEY)


def insured_high_damage_crashes(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Number of :func:`insured_high_damage_crash_ids`.  One row: ``crash_count``."""
    return count_rows(insured_high_damage_crash_ids(units, damages))


# --- analysis 10 ------------------------------------------------------------
def speeding_sides(
    charges: DataFrame, persons: DataFrame, units: DataFrame, colours: int | None = 10, states: int | None = 25
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The rows that analysis 10 combines: speeding charges, licensed persons and vehicles of common colours."""
    speeding = speeding_charges(charges)
    people, vehicles = persons, units
    if states is not None:
        people = people.where(F.col("DRVR_LIC_TYPE_ID").isNotNull())
        people = rows_with_top_values(people, persons, "DRVR_LIC_STATE_ID", states)
    if colours is not None:
        vehicles = rows_with_top_values(vehicles, units, "VEH_COLOR_ID", colours)
    return speeding, people, vehicles


def top_makes_speeding(
    charges: DataFrame,
    persons: DataFrame,
    units: DataFrame,
    k: int = 5,
    colours: int = 10,
    states: int = 25,
) -> DataFrame:
    """Top ``k`` makes by speeding charge x licensed person x vehicle triples of a crash.

    A triple joins a charge containing ``SPEEDING``, a person with a non-NULL
    licence type licensed in one of the ``states`` commonest states, and a
    vehicle of one of the ``colours`` commonest colours, by crash id alone.
    Both lists rank the unfiltered tables by rows.  Columns ``position``,
    ``VEH_MAKE_ID`` (NULL is a make, ordered last among ties), ``make_count``.
    """
    speeding, people, vehicles = speeding_sides(charges, persons, units, colours, states)
    return top_pair_groups(
        [keyed_weights(speeding, KEY, name="charges"),
         keyed_weights(people, KEY, name="persons"),
         keyed_weights(vehicles, KEY, ["VEH_MAKE_ID"], name="vehicles")],
        "VEH_MAKE_ID", "make_count", k,
    )


def speeding_charges(charges: DataFrame) -> DataFrame:
    """Charge rows whose text contains ``SPEEDING`` (exact case)."""
    return charges.where(contains_text("CHARGE", "SPEEDING"))


def speeding_triple_count(charges: DataFrame, persons: DataFrame, units: DataFrame) -> DataFrame:
    """Number of speeding charge x person x vehicle row triples sharing a crash id.

    No filter on persons or vehicles.  One row: ``triple_count`` (bigint).
    """
    return pair_totals(
        [keyed_weights(speeding_charges(charges), KEY, name="charges"),
         keyed_weights(persons, KEY, name="persons"),
         keyed_weights(units, KEY, name="vehicles")],
        KEY, (), "triple_count",
    )


# --- building blocks exposed as queries ------------------------------------
def colour_row_counts(units: DataFrame) -> DataFrame:
    """Vehicle rows per colour code; NULL is a group.  Columns ``VEH_COLOR_ID``, ``unit_rows``."""
    return group_count(units, "VEH_COLOR_ID", "unit_rows")


def commonest_vehicle_colour(units: DataFrame) -> DataFrame:
    """The colour code on the most vehicle rows, ties to the smaller code, NULL last."""
    return arg_max(colour_row_counts(units), "unit_rows", "VEH_COLOR_ID")


def units_in_top_colours(units: DataFrame, n: int = 10) -> DataFrame:
    """Vehicle rows whose colour is among the ``n`` commonest colour codes.

    Columns ``CRASH_ID``, ``UNIT_NBR``, ``VEH_COLOR_ID``; repeated rows kept.
    """
    rows = units.select(KEY, "UNIT_NBR", "VEH_COLOR_ID")
    return rows_with_top_values(rows, units, "VEH_COLOR_ID", n).select(KEY, "UNIT_NBR", "VEH_COLOR_ID")


def licence_state_ranking(persons: DataFrame) -> DataFrame:
    """Every licensing state with its person rows and its position in that order.

    Ordered by rows descending, then state ascending with NULL last; the
    first 25 positions are the states analysis 10 admits.  Columns
    ``position``, ``DRVR_LIC_STATE_ID``, ``person_rows``.
    """
    counted = group_count(persons, "DRVR_LIC_STATE_ID", "person_rows")
    ranked = number_rows(counted, descending_then_key("person_rows", "DRVR_LIC_STATE_ID"))
    return ranked.select("position", "DRVR_LIC_STATE_ID", "person_rows")


def top_charge_texts(charges: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` commonest charge texts, exact text.  Columns ``position``, ``CHARGE``, ``charge_rows``."""
    counted = group_count(charges, "CHARGE", "charge_rows")
    ranked = top_k(counted, descending_then_key("charge_rows", "CHARGE"), k)
    return ranked.select("position", "CHARGE", "charge_rows")


def distinct_charged_vehicles(charges: DataFrame) -> DataFrame:
    """Distinct ``(CRASH_ID, UNIT_NBR)`` pairs with a charge; a NULL unit is kept."""
    return distinct_keys(charges, KEY, "UNIT_NBR")


def distinct_citation_count(charges: DataFrame) -> DataFrame:
    """Distinct citation numbers, NULL counting as one value.  One row: ``citation_count``."""
    return count_distinct_keys(charges, "CITATION_NBR", "citation_count")


def make_row_rank_band(units: DataFrame, lo: int = 2, hi: int = 4) -> DataFrame:
    """Makes at dense ranks ``lo`` to ``hi`` by vehicle rows.  Columns ``VEH_MAKE_ID``, ``unit_rows``, ``place``."""
    return dense_rank_band(group_count(units, "VEH_MAKE_ID", "unit_rows"), "unit_rows", lo, hi)


def top_factor_per_body_style(units: DataFrame) -> DataFrame:
    """For each body style (NULL and ``NA`` included), the commonest first factors, ties kept."""
    counted = group_count(units, ["VEH_BODY_STYL_ID", "CONTRIB_FACTR_1_ID"], "unit_rows")
    return top_per_group_with_ties(counted, "VEH_BODY_STYL_ID", "unit_rows")


# --- record versions ---------------------------------------------------------
PERSON_KEY = [KEY, "UNIT_NBR", "PRSN_NBR"]
UNIT_KEY = [KEY, "UNIT_NBR"]

_DAY_MICROS = 86_400_000_000


def _unlinked() -> Column:
    return F.col(KEY).eqNullSafe(F.lit(UNLINKED_CRASH_ID))


def _current_records(df: DataFrame, keys: list[str]) -> DataFrame:
    # Unlinked rows share their numbers by chance, so none replaces another.
    return latest_versions(df.where(~_unlinked()), keys).unionByName(df.where(_unlinked()).distinct())


def current_person_records(persons: DataFrame) -> DataFrame:
    """The latest reported version of every person record.

    A person record is ``(CRASH_ID, UNIT_NBR, PRSN_NBR)``; re-sent copies
    collapse and a correction (later ``RPT_TS``) replaces what it corrects.
    Rows that could not be linked to a crash name different people with the
    same numbers: each distinct one stays.  Same columns as ``crash_persons``.
    """
    return _current_records(persons, PERSON_KEY)


def current_unit_records(units: DataFrame) -> DataFrame:
    """The latest reported version of every vehicle record ``(CRASH_ID, UNIT_NBR)``.

    Each distinct row that could not be linked to a crash stays.
    """
    return _current_records(units, UNIT_KEY)


def utc_month(ts: str) -> Column:
    # The UTC calendar month of a timestamp, whatever the session time zone:
    # whole days since 1970-01-01 (floored, in exact integer arithmetic).
    micros = f"unix_micros(`{ts}`)"
    day = F.expr(f"({micros} - pmod({micros}, {_DAY_MICROS})) div {_DAY_MICROS}")
    return F.trunc(F.date_from_unix_date(day.cast("int")), "month")


def _revisions(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    # Unlinked rows are grouped by report time as well: they are only counted, by month.
    per_record = df.groupBy(*keys, F.when(_unlinked(), F.col("RPT_TS")).alias("_apart")).agg(
        F.min("RPT_TS").alias("first"),
        F.max("RPT_TS").alias("last"),
        F.count(F.lit(1)).alias("copies"),
    )
    linked = ~_unlinked()
    days = F.expr(f"(unix_micros(`last`) - unix_micros(`first`)) div {_DAY_MICROS}")
    return per_record.groupBy(utc_month("first").alias("first_report_month")).agg(
        F.lit(table).alias("table_name"),
        F.count(F.when(linked, 1)).cast("bigint").alias("records"),
        F.sum(F.when(linked, F.col("copies")).otherwise(0)).cast("bigint").alias("record_rows"),
        F.count(F.when(linked & (F.col("first") != F.col("last")), 1)).cast("bigint").alias("revised_records"),
        F.max(F.when(linked, days)).cast("bigint").alias("max_revision_days"),
        F.sum(F.when(linked, 0).otherwise(F.col("copies"))).cast("bigint").alias("unlinked_rows"),
    )


def record_revision_profile(persons: DataFrame, units: DataFrame) -> DataFrame:
    """How often person and vehicle records are re-sent or corrected, by month of first report.

    For each table and UTC month in which a record was first reported:
    ``records`` (distinct record keys), ``record_rows`` (rows carrying them),
    ``revised_records`` (records reported at more than one time) and
    ``max_revision_days`` (the longest span, in whole days, between a
    record's first and last report; NULL without records).  Rows that could
    not be linked to a crash are no records: ``unlinked_rows`` counts those
    reported in the month.
    """
    columns = ["table_name", "first_report_month", "records", "record_rows",
               "revised_records", "max_revision_days", "unlinked_rows"]
    return _revisions(persons, "crash_persons", PERSON_KEY).select(*columns).unionByName(
        _revisions(units, "crash_units", UNIT_KEY).select(*columns)
    )


def toll_changes(persons: DataFrame) -> DataFrame:
    """What each report time changed in its crash's toll.

    One row per crash and report time: ``CRASH_ID``, ``RPT_TS``, ``killed`` and
    ``hurt`` (the killed included), both as differences to the toll before.  A
    person counts from the first report on, as the rows of the latest report so
    far say: killed if any has a death, hurt if any has an injury or a death.
    Unlinked rows and rows without a report time take no part.
    """
    killed = F.coalesce(F.col("DEATH_CNT") > 0, F.lit(False))
    hurt = killed | F.coalesce(F.col("TOT_INJRY_CNT") > 0, F.lit(False))
    known = persons.where(~_unlinked() & F.col("RPT_TS").isNotNull()).select(
        *PERSON_KEY, "RPT_TS", killed.cast("int").alias("killed"), hurt.cast("int").alias("hurt"))
    # Without the unlinked rows no crash is large: dealt out by crash once, the rows stay where they are.
    reports = deal_by_key(known, KEY).groupBy(*PERSON_KEY, "RPT_TS").agg(
        F.max("killed").alias("killed"), F.max("hurt").alias("hurt"))
    person = Window.partitionBy(*PERSON_KEY).orderBy("RPT_TS")
    return reports.select(
        KEY, "RPT_TS", *[(F.col(c) - F.lag(c, 1, 0).over(person)).alias(c) for c in ("killed", "hurt")]
    ).groupBy(KEY, "RPT_TS").agg(F.sum("killed").alias("killed"), F.sum("hurt").alias("hurt"))


def crash_toll_history(persons: DataFrame) -> DataFrame:
    """The killed and hurt persons of every crash as they were known at any time.

    One row per crash and unbroken period of the same toll: ``CRASH_ID``,
    ``valid_from``, ``valid_to`` (NULL for the present toll), ``killed_persons``
    and ``hurt_persons`` (the killed included).  The changes that reports made
    (see :func:`toll_changes`) are summed in order of time, so no state of a
    crash is ever rebuilt.
    """
    crash = Window.partitionBy(KEY).orderBy("RPT_TS")
    first = F.row_number().over(crash) == 1
    so_far = toll_changes(persons).withColumn("starts", first | (F.col("killed") != 0) | (F.col("hurt") != 0)).select(
        KEY, "RPT_TS", "starts", *[F.sum(c).over(crash).alias(c) for c in ("killed", "hurt")]
    )
    return so_far.where("starts").select(
        KEY,
        F.col("RPT_TS").alias("valid_from"),
        F.lead("RPT_TS").over(crash).alias("valid_to"),
        F.col("killed").alias("killed_persons"),
        F.col("hurt").alias("hurt_persons"),
    )


# --- data quality -------------------------------------------------------------
# ASCII letters, lower and upper case, for case folding that never depends on
# locale or Unicode rules.
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def crashes_without_vehicles(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Crashes that have person rows but no vehicle row at all.

    Columns ``CRASH_ID`` and ``person_rows`` (its person rows).  Both sides
    are reduced to one row per crash before the anti-join, so a crash with
    many rows costs one row.
    """
    counted = group_count(persons, KEY, "person_rows")
    return counted.join(distinct_keys(units, KEY), KEY, "left_anti").select(KEY, "person_rows")


def charge_text_variants(charges: DataFrame) -> DataFrame:
    """Charge texts that differ only in letter case or blanks, grouped.

    A text's normal form drops leading and trailing white space, turns each
    run of white space into one blank and upper-cases ASCII letters; other
    characters stay as they are.  One row per normal form spelled in more
    than one way: ``normal_charge``, ``spellings`` (distinct raw texts) and
    ``charge_rows``.  NULL charges take no part.
    """
    text = F.col("CHARGE")
    normal = F.translate(
        F.regexp_replace(F.regexp_replace(text, r"^\s+|\s+$", ""), r"\s+", " "), _LOWER, _UPPER
    )
    spelled = charges.where(text.isNotNull()).groupBy(normal.alias("normal_charge"), text).agg(
        F.count(F.lit(1)).alias("rows")
    )
    grouped = spelled.groupBy("normal_charge").agg(
        F.count(F.lit(1)).cast("bigint").alias("spellings"),
        F.sum("rows").cast("bigint").alias("charge_rows"),
    )
    return grouped.where(F.col("spellings") > 1)


def licence_charge_rates(licences: DataFrame, label: str, charges: DataFrame) -> DataFrame:
    """Per licence label, the vehicles whose driver holds it and how many were charged.

    ``licences`` is a licence detail table (restrictions or endorsements) and
    ``label`` its label column; NULL is a label of its own.  A vehicle is a
    ``(CRASH_ID, UNIT_NBR)`` pair; it counts once per label however many rows
    repeat it, and it is charged when any charge row names that crash and
    vehicle (charge rows without a vehicle number match nothing).  Columns
    ``label``, ``vehicles``, ``charged_vehicles`` and ``charged_share``
    (charged over all, a double).  One grouping by vehicle over both tables
    (see :func:`label_rollup`).
    """
    charged = charges.where(F.col("UNIT_NBR").isNotNull())
    rolled = label_rollup(licences, label, charged, [KEY, "UNIT_NBR"])
    return rolled.select(
        label,
        F.col("keys").alias("vehicles"),
        F.col("keys_with_facts").alias("charged_vehicles"),
        (F.col("keys_with_facts").cast("double") / F.col("keys").cast("double")).alias("charged_share"),
    )


def restriction_charge_rates(restrictions: DataFrame, charges: DataFrame) -> DataFrame:
    """:func:`licence_charge_rates` by licence restriction (``DRVR_LIC_RESTRIC_ID``)."""
    return licence_charge_rates(restrictions, "DRVR_LIC_RESTRIC_ID", charges)


def endorsement_charge_rates(endorsements: DataFrame, charges: DataFrame) -> DataFrame:
    """:func:`licence_charge_rates` by licence endorsement (``DRVR_LIC_ENDORS_ID``)."""
    return licence_charge_rates(endorsements, "DRVR_LIC_ENDORS_ID", charges)


def _with_unlinked_rows(rolled: DataFrame, labelled: DataFrame, label: str) -> DataFrame:
    """``rolled`` (a row per ``label``) with ``unlinked_rows``, the unlinked rows of ``labelled`` per label.

    A label found only on unlinked rows has zeros in the other columns.
    """
    figures = [c for c in rolled.columns if c != label]
    unlinked = group_count(labelled.where(_unlinked()), label, "unlinked_rows")
    stacked = rolled.withColumn("unlinked_rows", F.lit(0)).unionByName(unlinked, allowMissingColumns=True)
    return stacked.groupBy(label).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in [*figures, "unlinked_rows"]]
    )


def casualties_by_body_style(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per vehicle body style: its vehicles and the deaths and injuries of the persons in them.

    Figures rest on the latest version of each record, so a re-sent or
    corrected death counts once.  A person belongs to the vehicle
    ``(CRASH_ID, UNIT_NBR)`` that the record names; persons whose vehicle has
    no record take no part.  Columns ``VEH_BODY_STYL_ID`` (NULL is a style of
    its own), ``vehicles``, ``persons``, ``deaths``, ``injuries`` and
    ``unlinked_rows``, the style's vehicle rows that could not be linked to a
    crash and count nowhere else (all bigint; NULL counts add nothing).
    """
    rolled = label_rollup(
        latest_versions(units.where(~_unlinked()), UNIT_KEY), "VEH_BODY_STYL_ID",
        latest_versions(persons.where(~_unlinked()), PERSON_KEY), UNIT_KEY,
        {"deaths": F.col("DEATH_CNT"), "injuries": F.col("TOT_INJRY_CNT")},
    )
    figures = rolled.select(
        "VEH_BODY_STYL_ID",
        F.col("keys").alias("vehicles"),
        F.col("fact_rows").alias("persons"),
        "deaths",
        "injuries",
    )
    return _with_unlinked_rows(figures, units, "VEH_BODY_STYL_ID")


def crash_summaries(
    persons: DataFrame, units: DataFrame, charges: DataFrame, damages: DataFrame
) -> DataFrame:
    """One row per crash id found in any of the four tables, with its figures.

    Columns ``CRASH_ID``, ``persons``, ``deaths``, ``injuries``, ``vehicles``,
    ``charge_rows`` and ``damage_rows`` (all bigint).  Persons, vehicles,
    deaths and injuries rest on the latest version of each record, so nobody
    dies twice; NULL adds nothing.  Charge and damage rows have no key and are
    counted as sent.  A crash missing from a table has zeros for it.  The id
    of unlinked records has a row too, which sums over many crashes.

    The tables are projected to the crash id and their counters, stacked and
    summed in one grouping by crash id, combined map-side.
    """
    zero = F.lit(0)
    names = ["persons", "deaths", "injuries", "vehicles", "charge_rows", "damage_rows"]

    def counters(df: DataFrame, **given: Column) -> DataFrame:
        return df.select(KEY, *[given.get(n, zero).cast("bigint").alias(n) for n in names])

    stacked = (
        counters(current_person_records(persons), persons=F.lit(1),
                 deaths=F.col("DEATH_CNT"), injuries=F.col("TOT_INJRY_CNT"))
        .unionByName(counters(current_unit_records(units), vehicles=F.lit(1)))
        .unionByName(counters(charges, charge_rows=F.lit(1)))
        .unionByName(counters(damages, damage_rows=F.lit(1)))
    )
    return stacked.groupBy(KEY).agg(*[F.coalesce(F.sum(n), zero).cast("bigint").alias(n) for n in names])


def charges_per_person_type(persons: DataFrame, charges: DataFrame) -> DataFrame:
    """Per person type: its persons, how many of them were charged, and their charge rows.

    A person is a ``(CRASH_ID, UNIT_NBR, PRSN_NBR)`` key of the person table;
    it counts once under each person type its rows carry (NULL is a type of
    its own).  A charge row names its person by the same three columns;
    charge rows lacking a unit or person number, or naming no person row,
    take no part.  Columns ``PRSN_TYPE_ID``, ``persons``, ``charged_persons``,
    ``charge_rows`` and ``unlinked_rows``, the type's person rows that could
    not be linked to a crash and count nowhere else (bigint).  One grouping by
    person key over both tables (see :func:`label_rollup`).
    """
    named = charges.where(~_unlinked() & F.col("UNIT_NBR").isNotNull() & F.col("PRSN_NBR").isNotNull())
    rolled = label_rollup(persons.where(~_unlinked()), "PRSN_TYPE_ID", named, PERSON_KEY)
    figures = rolled.select(
        "PRSN_TYPE_ID",
        F.col("keys").alias("persons"),
        F.col("keys_with_facts").alias("charged_persons"),
        F.col("fact_rows").alias("charge_rows"),
    )
    return _with_unlinked_rows(figures, persons, "PRSN_TYPE_ID")


def citations_in_several_crashes(charges: DataFrame) -> DataFrame:
    """Citation numbers that appear under more than one crash id.

    A citation number should belong to one crash; one found under several
    is re-used or mistyped.  Columns ``CITATION_NBR``, ``crashes`` (distinct
    crash ids), ``charge_rows``, ``first_crash_id`` and ``last_crash_id``
    (the smallest and largest of them).  Charge rows without a citation
    number take no part.  The crash ids themselves are not listed: a much
    re-used number would gather an unbounded list in one row.

    Charge rows are first counted per citation and crash (combined map-side),
    then those counts per citation, so a citation repeated in a third of all
    rows costs one row per crash it names.
    """
    cited = charges.where(F.col("CITATION_NBR").isNotNull())
    per_crash = cited.groupBy("CITATION_NBR", KEY).agg(F.count(F.lit(1)).alias("_rows"))
    per_citation = per_crash.groupBy("CITATION_NBR").agg(
        F.count(F.lit(1)).cast("bigint").alias("crashes"),
        F.sum("_rows").cast("bigint").alias("charge_rows"),
        F.min(KEY).alias("first_crash_id"),
        F.max(KEY).alias("last_crash_id"),
    )
    return per_citation.where(F.col("crashes") > 1)
