"""Loading a CSV export that holds damaged records, without losing any of them silently."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from roadstats.sources.csv import TEXT_OPTIONS, read_csv_as_text
from roadstats.sources.tables import typed_by_name

#: What can be wrong with a record; the first that applies is its reason.
DAMAGES = ("surplus_field", "missing_field", "unreadable_value")
_GOOD = "none"


def sort_out_csv(spark: SparkSession, path: str, table: str, out: str, multiline: bool = False) -> DataFrame:
    """Read the header CSV folder of ``table`` once and write each record to ``out`` as a row or as a damaged record.

    A record is damaged if it has more or fewer fields than the header, or a
    value that its column's type cannot hold; an empty field never is one.
    Returns what was written: the typed columns, ``damage`` (``none``, or one of
    ``DAMAGES``) and ``record``, the text of a damaged record as it was read.
    ``out`` must be new; it is divided by ``damage``, so the good rows are read
    without the others.  Line breaks within quotes need ``multiline``, at the
    price of one task per file.
    """
    texts = read_csv_as_text(spark, path, multiline)
    types = {f.name: f.dataType for f in typed_by_name(texts, table).schema}
    columns = texts.columns
    schema = StructType([StructField(c, types[c]) for c in columns] + [StructField("_record", StringType())])
    read = (
        spark.read.schema(schema).options(**TEXT_OPTIONS)
        .option("multiLine", multiline)
        .option("columnNameOfCorruptRecord", "_record")
        .csv(path)
    )
    judged = judge_records(read, {c: types[c] for c in columns})
    judged.write.mode("errorifexists").partitionBy("damage").parquet(out)
    return spark.read.schema(judged.schema).parquet(out)


def judge_records(read: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """The columns of ``types`` with ``damage`` and ``record``, from what Spark's reader made of a CSV file.

    ``read`` also has ``_record``, the text of each record that the reader doubts.
    """
    # Spark's reader keeps the text of each record that it doubts.  Those few are taken apart again, because it also
    # doubts a quoted empty number and a number beside blanks.
    fields = F.from_csv("_record", ", ".join(f"`{c}` string" for c in types), TEXT_OPTIONS)
    doubted = F.col("_record").isNotNull()
    values = {c: F.when(doubted, F.col(f"_fields.`{c}`").try_cast(types[c])).otherwise(F.col(f"`{c}`")) for c in types}
    unreadable = reduce(lambda a, b: a | b, [
        (F.coalesce(F.col(f"_fields.`{c}`"), F.lit("")) != "") & F.col(f"`{c}`").isNull() for c in types])
    found = F.col("_found")
    damage = (
        F.when(~doubted, _GOOD).when(found > len(types), DAMAGES[0]).when(found < len(types), DAMAGES[1])
        .when(unreadable, DAMAGES[2]).otherwise(_GOOD)
    )
    # Step by step, so that nothing is worked out again wherever it is used.
    commas = F.regexp_replace("_record", r'"[^"]*"|[^,"]+|"', "")
    return read.withColumn("_fields", fields).select(
        "_record", "_fields", (F.length(commas) + 1).alias("_found"), *[values[c].alias(c) for c in types]
    ).withColumn("damage", damage).select(
        *[f"`{c}`" for c in types], "damage", F.when(F.col("damage") != _GOOD, F.col("_record")).alias("record"))


def good_rows(sorted_out: DataFrame) -> DataFrame:
    """The typed rows among what :func:`sort_out_csv` returns."""
    return sorted_out.where(F.col("damage") == _GOOD).drop("damage", "record")


def damaged_records(sorted_out: Mapping[str, DataFrame]) -> DataFrame:
    """The damaged records of all tables: ``table_name``, ``damage`` and ``record``."""
    return reduce(DataFrame.unionByName, [
        df.where(F.col("damage") != _GOOD).select(F.lit(name).alias("table_name"), "damage", "record")
        for name, df in sorted_out.items()])


def damage_counts(sorted_out: Mapping[str, DataFrame]) -> DataFrame:
    """Per table, ``loaded_rows`` and its damaged records by reason, such as ``surplus_field_records``."""
    return reduce(DataFrame.unionByName, [
        df.agg(F.count_if(F.col("damage") == _GOOD).alias("loaded_rows"),
               *[F.count_if(F.col("damage") == d).alias(f"{d}_records") for d in DAMAGES]
               ).select(F.lit(name).alias("table_name"), "*")
        for name, df in sorted_out.items()])
