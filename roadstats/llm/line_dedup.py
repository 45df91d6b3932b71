"""Removal of boilerplate lines that many sites share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstats.llm.shared import broadcast_if_small, cut_lineage

#: log2 of a sketch's registers: an error of about 1.6 %, one standard deviation.
SKETCH_BITS = 12
#: Lines whose estimate is within this share of the threshold are counted exactly.
NEAR = 0.1


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Hashes of the lines that occur on at least ``min_sites`` distinct sites, each with its first place.

    ``lines`` has ``line``, ``site`` and ``place``. Every line gets a HyperLogLog sketch of its
    sites, merged by aggregation within each task and then across them; the sketch of a
    line with few sites takes a few bytes. It settles all lines far from the threshold, and only
    those near it get an exact distinct count.
    """
    spread = cut_lineage(
        lines.groupBy("line").agg(
            F.count("*").alias("n"), F.min("place").alias("first"),
            F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"))
        .where((F.col("n") >= min_sites) & (F.col("sites") >= min_sites * (1 - NEAR) - 1)))
    high = min_sites * (1 + NEAR) + 1
    near = broadcast_if_small(spread.where(F.col("sites") <= high).select("line", "first"))
    # Dealt out by site as well, a line that fills a third of the rows is counted by many tasks.
    exact = (lines.join(near, "line").repartition("line", "site").groupBy("line", "first", "site").count()
             .groupBy("line", "first").agg(F.count("site").alias("sites")).where(F.col("sites") >= min_sites))
    return spread.where(F.col("sites") > high).select("line", "first").union(exact.select("line", "first"))


def remove_boilerplate(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       site_column: str = "source", min_sites: int = 10) -> DataFrame:
    """Take boilerplate lines out of every document and leave one copy of each.

    A boilerplate line has any length, is not blank, and occurs on at least
    ``min_sites`` distinct sites; lines are compared without the white space
    around them. It stays where it occurs first, in the document with the
    smallest id, so no text is lost from the corpus.

    Returns all columns of ``documents`` with the text replaced, and a struct
    ``line_dedup`` with ``n_lines`` and ``n_removed``. A null text stays null and a
    document may end up with an empty text. A null site isn't counted. Documents
    without an id are treated after all others. Repeated rows are treated alike.
    """
    trimmed = F.regexp_replace("raw", r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "")
    document = F.xxhash64(id_column, text_column)
    lines = cut_lineage(
        documents.select(document.alias("document"), F.col(id_column).isNull().alias("no_id"),
                         F.col(id_column).alias("id"), F.col(site_column).alias("site"),
                         F.posexplode(_lines(F.col(text_column))).alias("position", "raw"))
        .withColumn("trimmed", trimmed)
        .where(F.col("trimmed") != "")
        .select(F.xxhash64("trimmed").alias("line"), "site", "document", "position",
                F.struct("no_id", "id", "document", "position").alias("place")))
    shared = broadcast_if_small(cut_lineage(boilerplate_lines(lines, min_sites)))
    later = (F.col("place") != F.col("first"))
    removed = broadcast_if_small(cut_lineage(
        lines.join(shared, "line").where(later)
        .groupBy("document").agg(F.collect_set("position").alias("removed"))), "removed")

    # Lines are picked by place from the array made before the join, in time linear in the text.
    columns = [c for c in documents.columns if c not in ("line_dedup", text_column)]
    split = documents.select(
        *columns, document.alias("line_dedup_key"), _lines(F.col(text_column)).alias("line_dedup_lines"),
        F.col(text_column).isNull().alias("line_dedup_null"))
    joined = split.join(
        removed.select(F.col("document").alias("line_dedup_key"), F.col("removed").alias("line_dedup_removed")),
        "line_dedup_key", "left")
    every, gone = F.col("line_dedup_lines"), F.col("line_dedup_removed")
    places = F.array_except(F.sequence(F.lit(0), F.size(every) - 1), gone)
    kept = F.when(gone.isNull(), every).otherwise(F.transform(places, lambda place: F.get(every, place)))
    text = F.when(~F.col("line_dedup_null"), F.array_join(kept, "\n")).alias(text_column)
    counts = F.struct(F.size(every).alias("n_lines"), F.coalesce(F.size(gone), F.lit(0)).alias("n_removed"))
    return joined.select(
        *[text if c == text_column else F.col(c) for c in documents.columns if c != "line_dedup"], counts.alias("line_dedup"))
