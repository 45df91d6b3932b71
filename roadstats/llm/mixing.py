"""Mixing sources to target sizes by entropy balancing."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from roadstats.llm.shared import WORD, broadcast_if_small, cut_lineage

#: Documents of one source and size are numbered in this many parts.
PARTS = 256


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_copies: int) -> DataFrame:
    """Target words of every ``source``: a ``share`` of all words, dealt by weight.

    ``sizes`` has one row per source and size with the number of ``documents``.
    Sources take the ``weights`` in turn, in the order of their names by code point,
    null last. A target stops at ``max_copies`` times the source's own words, and the
    others share the excess by weight: all take the same number of words for each unit
    of weight, unless they stop before that. The level is found in one pass over
    the sources, ordered by the level at which each stops.
    """
    sources = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
    limit = F.col("source_size") * max_copies
    everything = Window.partitionBy()
    by_stop = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(by_stop.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(by_stop.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - before) / left
    return (weighted.withColumn("limit", limit).withColumn("level", level)
            .withColumn("target", F.least(F.col("limit").cast("double"), F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def balanced_rates(sizes: DataFrame, targets: DataFrame, max_copies: int, tolerance: float = 1e-6,
                   max_steps: int = 60) -> DataFrame:
    """Add to ``sizes`` the ``rate`` at which documents of each source and size are taken.

    The rates stay as close to each other as the target allows (greatest entropy),
    between 0 and ``max_copies``. That makes them a tilted exponential of the size with
    one multiplier per source, the solution of a convex dual problem. Each Newton step
    sums the words taken and their slope over the distributed sizes, for all sources at
    once, and falls back to halving an interval where Newton would leave it.
    """
    relative = F.coalesce(F.try_divide(F.col("size") * F.col("all_documents"), F.col("source_size")), F.lit(0.0))
    odds = F.exp(F.least(F.greatest(F.col("multiplier") * relative, F.lit(-500.0)), F.lit(500.0))) / (max_copies - 1)
    rate = F.when(F.col("target") >= F.col("source_size") * max_copies, F.lit(float(max_copies))).otherwise(
        max_copies * odds / (1 + odds))
    documents = sizes.groupBy("source").agg(F.sum("documents").alias("all_documents"))
    state = cut_lineage(
        targets.join(documents, targets["source"].eqNullSafe(documents["source"])).drop(documents["source"])
        .select("*", F.lit(0.0).alias("multiplier"), F.lit(-1e3).alias("low"), F.lit(1e3).alias("high")))
    for _ in range(max_steps):
        known = broadcast_if_small(state.withColumnRenamed("source", "name"))
        rated = sizes.join(known, F.col("source").eqNullSafe(F.col("name"))).withColumn("rate", rate)
        words = F.col("size") * F.col("documents") * F.col("rate")
        sums = rated.groupBy("source").agg(
            F.sum(words).alias("words"), F.sum(words * relative * (1 - F.col("rate") / max_copies)).alias("slope"))
        excess = F.col("words") - F.col("target")
        moved = state.join(sums.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
        moved = moved.withColumns({"low": F.when(excess < 0, F.col("multiplier")).otherwise(F.col("low")),
                                   "high": F.when(excess > 0, F.col("multiplier")).otherwise(F.col("high"))})
        newton = F.col("multiplier") - F.try_divide(excess, F.col("slope"))
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        off = F.abs(excess) > tolerance * F.greatest("target", F.lit(1.0))
        moved = cut_lineage(moved.withColumn("off", off).withColumn(
            "multiplier", F.when(~off, F.col("multiplier")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)))
        state = moved.drop("words", "slope", "off")
        if not moved.where("off").limit(1).count():
            break
    known = broadcast_if_small(state.withColumnRenamed("source", "name"))
    return sizes.join(known, F.col("source").eqNullSafe(F.col("name"))).select(
        "source", "size", "documents", "source_size", "target", F.when(F.col("size") > 0, rate).otherwise(1.0).alias("rate"))


def _whole_copies(max_copies: int):
    def of_source(sizes: pd.DataFrame) -> pd.DataFrame:
        """Round each size's copies to a whole number, largest size first, handing on the words left over."""
        sizes = sizes.sort_values("size", ascending=False)
        copies, left = [], 0.0
        for size, documents, rate in zip(sizes["size"], sizes["documents"], sizes["rate"]):
            wanted = documents * rate + (left / size if size else 0)
            taken = min(max(round(wanted), 0), documents * max_copies)
            left = (wanted - taken) * size if size else left
            copies.append(taken)
        return sizes.assign(copies=copies)

    return of_source


def mix_sources(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                max_copies: int = 2) -> DataFrame:
    """How often to take each document so that every source reaches its target number of words.

    Returns one row per document: its id, ``source``, ``size`` (words, split at ASCII white
    space), ``source_size``, ``target`` (its source's), ``rate``, ``copies`` (0 to
    ``max_copies``) and ``taken``, the words of all copies.

    Balanced rates are rounded to copies size by size, largest first, each passing its
    rounding error on to the next, so that a source misses its target by little more
    than its shortest documents. This runs on one row per source and size; a source has no
    more of these than its longest document has words. Documents of equal size are
    told apart by id, so reruns agree. A null text has no words. A null source is
    a source of its own. Documents without words are taken once.
    """
    rows = cut_lineage(documents.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sizes = cut_lineage(rows.groupBy("source", "size").agg(F.count("*").alias("documents")))
    targets = cut_lineage(source_targets(sizes, weights, share, max_copies))
    rated = balanced_rates(sizes, targets, max_copies)
    with_copies = StructType([*rated.schema.fields, StructField("copies", LongType())])
    rounded = broadcast_if_small(cut_lineage(
        rated.groupBy("source").applyInPandas(_whole_copies(max_copies), schema=with_copies)
        .select(F.col("source").alias("name"), F.col("size").alias("words"), "documents", "source_size", "target", "rate",
                F.col("copies").alias("all_copies"))))

    part = F.pmod(F.xxhash64("id"), F.lit(PARTS)).alias("part")
    parts = rows.groupBy("source", "size", part).agg(F.count("*").alias("n"))
    before = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = broadcast_if_small(cut_lineage(parts.select(
        F.col("source").alias("part_source"), F.col("size").alias("part_size"), F.col("part").alias("part_number"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))))
    numbered = rows.select("*", part).withColumn(
        "number", F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("id")))
    placed = numbered.join(offsets, F.col("source").eqNullSafe(F.col("part_source")) & (F.col("size") == F.col("part_size"))
                           & (F.col("part") == F.col("part_number")))
    planned = placed.join(rounded, F.col("source").eqNullSafe(F.col("name")) & (F.col("size") == F.col("words")))
    extra = F.when(F.col("offset") + F.col("number") <= F.col("all_copies") % F.col("documents"), 1).otherwise(0)
    copies = (F.floor(F.col("all_copies") / F.col("documents")) + extra).cast("long")
    return planned.select(F.col("id").alias(id_column), "source", "size", "source_size", "target", "rate",
                          copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def take_copies(documents: DataFrame, plan: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents of a ``mix_sources`` plan, one row per copy taken, numbered from 1 in ``copy``.

    Rows that repeat an id are taken as often as the one of them with the most copies.
    """
    copies = broadcast_if_small(cut_lineage(
        plan.where("copies > 0").groupBy(F.col(id_column).alias("taken_id")).agg(F.max("copies").alias("taken_copies"))))
    columns = [c for c in documents.columns if c != "copy"]
    return documents.join(copies, F.col(id_column).eqNullSafe(F.col("taken_id"))).select(
        *columns, F.explode(F.sequence(F.lit(1), F.col("taken_copies").cast("int"))).alias("copy"))
