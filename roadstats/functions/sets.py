"""Column expressions on arrays that stand for sets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def subsets(items: str, max_size: int) -> Column:
    """All subsets of at most ``max_size`` of the sorted array ``items``, the empty one included, each sorted."""
    # Every step appends one later item to each subset of the step before.
    start = F.array(F.struct(F.array().cast("array<string>").alias("chosen"), F.lit(0).alias("used")))
    grown = [start]
    for _ in range(max_size):
        grown.append(F.flatten(F.transform(grown[-1], lambda subset: F.transform(
            F.filter(F.transform(F.col(items), lambda item, i: F.struct(item.alias("item"), (i + 1).alias("place"))),
                     lambda later: later["place"] > subset["used"]),
            lambda later: F.struct(
                F.concat(subset["chosen"], F.array(later["item"])).alias("chosen"), later["place"].alias("used"))))))
    return F.transform(F.concat(*grown), lambda subset: subset["chosen"])
