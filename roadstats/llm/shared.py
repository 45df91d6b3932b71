"""Helpers shared by the corpus operators."""

from __future__ import annotations

import string
import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words are split at ASCII white space only, as ``bytes.split()`` does.
WORD = r"[^\x20\x09-\x0D]+"

#: A table of up to this many values (about 50 MB with its index) is sent to every executor.
BROADCAST_VALUES = 2_000_000
#: Bytes of text that take the room of one value.
VALUE_BYTES = 24


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder for intermediate results that the driver and all executors share.

    It comes from ``spark.checkpoint.dir``. Only a local session without that
    setting gets a temporary folder of its own; on a cluster, its absence is an error.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="roadstats-checkpoint-"))
    return context.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, array: str | None = None, max_values: int = BROADCAST_VALUES) -> DataFrame:
    """Ask for a broadcast of ``df`` when it has at most ``max_values`` values, else leave it to a shuffled join.

    The elements of ``array``, a column of varying length, count as values of their
    own, and long texts as several. ``df`` is counted, so pass a table whose lineage is cut.
    """
    types = dict(df.dtypes)
    texts = [F.col(c) for c, kind in types.items() if kind == "string"]
    values = F.count("*") * len(df.columns)
    if array:
        values = values + F.coalesce(F.sum(F.size(array)), F.lit(0))
        texts += [F.array_join(array, "")] if types[array] == "array<string>" else []
    for text in texts:
        values = values + F.coalesce(F.sum(F.octet_length(text)), F.lit(0)) / VALUE_BYTES
    return F.broadcast(df) if df.agg(values).first()[0] <= max_values else df
