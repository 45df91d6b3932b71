"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.llm.shared import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (columns ``a`` and ``b``): ``node`` and ``root``, its smallest node.

    Alternates the large-star and small-star steps: each node hands its larger,
    then its smaller neighbours to the smallest node it knows, until every
    component is a star around its smallest node. Each step aggregates by node
    with partial sums and keeps the number of links from growing; the number of
    steps grows with the logarithm of the component size.
    """
    links = cut_lineage(links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    before = None
    while True:
        both = links.union(links.select("root", "node"))
        smallest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        large = both.where(F.col("root") > F.col("node")).join(smallest, "node").select(
            F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        smaller = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(smaller, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).union(
            smaller.select("node", F.col("least").alias("root")))
        links = cut_lineage(small.where(F.col("node") != F.col("root")).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % (1 << 31))).first()
        if now == before:
            return links
        before = now
