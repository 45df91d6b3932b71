"""From raw documents to a training mix: filter, deduplicate, decontaminate and mix.

Each stage takes the documents that its predecessor kept, with their columns
``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``, and the folder of the
other tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.llm.decontamination import find_benchmark_passages
from roadstats.llm.line_dedup import remove_boilerplate
from roadstats.llm.mixing import mix_sources, take_copies
from roadstats.llm.quality import fit_quality_model, quality_score
from roadstats.llm.queries import held_out
from roadstats.llm.shared import checkpoint_folder
from roadstats.llm.simhash import drop_near_duplicates


def keep_good_documents(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that the quality model takes for bad; a third of the labels stays unseen for tests."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out()).select("doc_id", "quality")
    model = fit_quality_model(documents, labels)
    return documents.where(quality_score(F.col("text"), model) >= 0.5)


def remove_shared_lines(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that many sources share; documents that hold nothing else but white space go."""
    cleaned = remove_boilerplate(documents)
    emptied = (F.col("line_dedup.n_removed") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return cleaned.where(~F.coalesce(emptied, F.lit(False))).withColumn(
        "n_chars", F.length("text").cast("long")).select(*documents.columns)


def keep_one_of_near_duplicates(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id."""
    return drop_near_duplicates(documents)


def drop_contaminated_documents(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_benchmark_passages(documents, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(F.size("contamination.hits") == 0).select(*documents.columns)


def mix_by_source(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks: one row per copy, numbered in ``copy``."""
    return take_copies(documents, mix_sources(documents))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_shared_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated_documents),
    ("source mixing", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder.

    Each stage's result is written as Parquet to a new folder beside the session's
    checkpoints and read from there by the next, so a lost executor repeats one
    stage's tasks at most.
    """
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, sf_dir).write.parquet(f"{folder}/{number}")
        documents = spark.read.parquet(f"{folder}/{number}")
    return documents
