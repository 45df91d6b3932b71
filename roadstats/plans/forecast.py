"""Estimates that allow for what is not known yet: late reports, and chance."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstats.operators import cut_lineage, keyed_weights, pair_totals
from roadstats.operators.ranking import descending_then_key
from roadstats.plans import analyses as A
from roadstats.sources.tables import UNLINKED_CRASH_ID


def _months_from(start: Column, end: Column) -> Column:
    """Whole months between two dates that are the first of their month."""
    return F.months_between(end, start).cast("int")


def toll_forecast(persons: DataFrame, cutoff: date) -> DataFrame:
    """Each month's final toll as expected at ``cutoff``, and the toll that is known today.

    ``cutoff`` is the first day of a month (UTC), and only reports before it are
    known.  A crash belongs to the month of its first report.  Late reports raise
    or lower a month's toll as it ages; the toll of a young month is multiplied
    by the growth that all older months showed from its age on, one month of age
    after the other (the chain ladder of insurers).  One row per month before
    ``cutoff`` with crashes: ``month``, then ``known_hurt``, ``expected_hurt`` and
    ``present_hurt`` (by all reports, the killed included), and the same three for
    the killed.  Persons are judged as in :func:`analyses.toll_changes`.

    After one grouping by month and age, what is left has a row for each pair of
    months.
    """
    if cutoff.day != 1:
        raise ValueError("cutoff must be the first day of a month")
    tolls = ["hurt", "killed"]
    first = F.min("RPT_TS").over(Window.partitionBy(A.KEY))
    changes = A.toll_changes(persons).withColumn("first", first).select(
        A.utc_month("first").alias("month"), A.utc_month("RPT_TS").alias("reported"), *tolls)
    monthly = cut_lineage(changes.where(F.col("month") < F.lit(cutoff)).groupBy("month", "reported").agg(
        *[F.sum(t).alias(t) for t in tolls]))

    # The ages at which a month's toll was known by the cutoff; later changes only count for today.
    oldest = _months_from(F.col("month"), F.lit(cutoff)) - 1
    aged = monthly.select("month", _months_from(F.col("month"), F.col("reported")).alias("age"), *tolls)
    ages = aged.groupBy("month").agg(*[F.sum(t).alias(f"present_{t}") for t in tolls]).select(
        "*", oldest.alias("oldest"), F.explode(F.sequence(F.lit(0), oldest)).alias("age"))
    by_age = Window.partitionBy("month").orderBy("age")
    known = ages.join(aged, ["month", "age"], "left").select(
        "month", "age", "oldest", *[f"present_{t}" for t in tolls],
        *[F.sum(F.coalesce(t, F.lit(0))).over(by_age).alias(t) for t in tolls])

    grown = known.select("age", *tolls, *[F.lead(t).over(by_age).alias(f"next_{t}") for t in tolls])
    rates = grown.where("next_hurt IS NOT NULL").groupBy("age").agg(*[
        F.coalesce(F.try_divide(F.sum(f"next_{t}"), F.sum(t)), F.lit(1.0)).alias(t) for t in tolls])
    later = Window.orderBy(F.desc("age"))
    factors = rates.select("age", *[F.product(t).over(later).alias(f"{t}_factor") for t in tolls])
    latest = known.where("age = oldest").join(factors, "age", "left")
    return latest.select("month", *[column for t in tolls for column in (
        F.col(t).alias(f"known_{t}"),
        (F.col(t) * F.coalesce(f"{t}_factor", F.lit(1.0))).alias(f"expected_{t}"),
        F.col(f"present_{t}"))])


# --- chance -------------------------------------------------------------------
#: Resamples whose totals are summed side by side.
AT_ONCE = 8


def _crash_pairs(analysis: int, label: str, sides: Sequence[DataFrame]) -> DataFrame:
    """Per crash and ``label``, the pairs or triples of ``sides``; the last side holds the label."""
    linked = [side.where(F.col(A.KEY) != UNLINKED_CRASH_ID) for side in sides]
    weights = [keyed_weights(side, A.KEY, name=f"w{i}") for i, side in enumerate(linked[:-1])]
    weights.append(keyed_weights(linked[-1], A.KEY, [label], name="labelled"))
    return pair_totals(weights, A.KEY, [A.KEY, label], "pairs").select(
        F.lit(analysis).alias("analysis"), F.col(label).alias("label"), A.KEY, "pairs")


def _times_drawn(random_bits: str) -> Column:
    """How often a crash is drawn, Poisson with mean one, read off 64 random bits."""
    chance, so_far, drawn = math.exp(-1), 0.0, []
    for times in range(16):
        so_far += chance
        drawn.append((int(min(so_far * 2**64, 2**64 - 1)) - 2**63, times))
        chance /= times + 1
    result = F.lit(len(drawn))
    for limit, times in reversed(drawn):
        result = F.when(F.col(random_bits) < limit, times).otherwise(result)
    return result


def top_five_stability(
    persons: DataFrame, units: DataFrame, charges: DataFrame, resamples: int = 2000, k: int = 5
) -> DataFrame:
    """How likely each make or ZIP of the top lists is to stay listed if chance had brought other crashes.

    Covers analyses 3, 8 and 10.  One row per ``analysis`` and ``position``:
    ``label``, ``pair_count`` and ``kept_share``, the share of ``resamples`` in which
    the label is among the first ``k``.  A resample draws crashes with replacement;
    a crash drawn twice counts its pairs twice.  The placeholder of unlinked rows
    is no crash and is never drawn, so a label that it carries gets a low share.
    The colours and states that analysis 10 admits stay those of the full tables.

    Each crash is drawn a Poisson number of times, given by a hash of its id and the
    resample.  For more than a few dozen crashes that ranks labels as drawing a
    fixed number does, and tasks need not agree on anything: the draws of one crash
    are the same wherever its rows are, also when a task is run again.
    """
    spark = persons.sparkSession
    listed = [
        (3, "VEH_MAKE_ID", "pair_count", A.top_makes_fatal_no_airbag(units, persons, k)),
        (8, "DRVR_ZIP", "pair_count", A.top_zips_alcohol(persons, units, k)),
        (10, "VEH_MAKE_ID", "make_count", A.top_makes_speeding(charges, persons, units, k)),
    ]
    lists = reduce(DataFrame.unionByName, [
        rows.select(F.lit(n).alias("analysis"), "position", F.col(label).alias("label"), F.col(count).alias("pair_count"))
        for n, label, count, rows in listed])
    pairs = reduce(DataFrame.unionByName, [
        _crash_pairs(3, "VEH_MAKE_ID", A.fatal_drivers_and_vehicles(units, persons)),
        _crash_pairs(8, "DRVR_ZIP", A.alcohol_vehicles_and_drivers(persons, units)),
        _crash_pairs(10, "VEH_MAKE_ID", A.speeding_sides(charges, persons, units)),
    ])

    # Few rows mean much work here, so they are dealt to all tasks first, a frequent label to several of them. A row
    # then adds to the totals of several resamples at once, which saves most of the time.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pairs.repartition(tasks, "analysis", "label", F.pmod(A.KEY, F.lit(16)))
    blocks = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(resamples - 1), F.lit(AT_ONCE))))
    drawn = blocks.select("analysis", "label", "block", "pairs", *[
        F.xxhash64(A.KEY, F.col("block") + i).alias(f"bits{i}") for i in range(AT_ONCE)])
    summed = drawn.groupBy("analysis", "label", "block").agg(*[
        F.sum(F.col("pairs") * _times_drawn(f"bits{i}")).alias(f"total{i}") for i in range(AT_ONCE)])
    totals = summed.select("analysis", "label", F.explode(F.array(*[
        F.struct((F.col("block") + i).alias("resample"), F.col(f"total{i}").alias("total")) for i in range(AT_ONCE)
    ])).alias("drawn")).select("analysis", "label", "drawn.*").where((F.col("total") > 0) & (F.col("resample") < resamples))
    place = F.row_number().over(
        Window.partitionBy("analysis", "resample").orderBy(*descending_then_key("total", "label")))
    kept = totals.withColumn("place", place).where(F.col("place") <= k).groupBy("analysis", "label").agg(
        F.count("*").alias("kept"))
    same = (F.col("l.analysis") == F.col("k.analysis")) & F.col("l.label").eqNullSafe(F.col("k.label"))
    return lists.alias("l").join(kept.alias("k"), same, "left").select(
        "l.analysis", "position", "l.label", "pair_count",
        (F.coalesce("kept", F.lit(0)) / resamples).alias("kept_share"))
