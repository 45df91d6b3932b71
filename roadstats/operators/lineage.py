"""Keeping an intermediate result instead of computing it again."""

from __future__ import annotations

from pyspark.sql import DataFrame


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's ``spark.checkpoint.dir`` and read it from there.

    Every executor must reach that folder, so a lost executor repeats nothing
    that came before.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        context.setCheckpointDir(folder)
    return df.checkpoint()
