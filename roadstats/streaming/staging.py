"""Stage a growing CSV export as typed Parquet tables, each file parsed once.

The export grows by new files dropped into each table's folder.  Re-parsing
the whole export on every run costs one full text parse of every table per
run; here Structured Streaming's file source parses each file exactly once.
A call picks up the files that arrived since the previous call (trigger
``availableNow``), types them by column name and appends them to the
table's Parquet copy, then stops.

The checkpoint beside the copy records which files are done, so a call that
fails or loses executors part-way is completed by the next call without a
row missing or staged twice, and the file sink's commit log keeps readers
from seeing a half-written batch.  A large backlog is cut into micro-batches
of ``files_per_batch`` files, each committed on its own.

A file is known by its name.  One that changes after it was staged can't be
staged again without repeating its rows, so the next call fails and names it;
corrected files need new names.  A file that arrives while a call runs may be
staged by that call, but is watched for changes only from the next one on.

Layout under ``staging``: ``<table>.parquet`` (readable with
``sources.read_crash_tables``), ``_checkpoints/<table>`` and ``_files/<table>``
(path, time and size of the staged files).  Files of the source folders are
only read, never moved or deleted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from roadstats.sources.csv import read_csv_text_stream
from roadstats.sources.tables import table_path, typed_by_name


def _new_files(spark: SparkSession, source: str, staged: str) -> DataFrame:
    """The files of ``source`` that the list ``staged`` lacks; an error if a listed one has changed since."""
    # The file list, with its times and sizes, is taken here; no content is read.
    files = spark.read.format("binaryFile").load(source).selectExpr(
        "_metadata.file_path AS path", "_metadata.file_modification_time AS modified", "_metadata.file_size AS size"
    )
    try:
        known = spark.read.parquet(staged)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return files
    same_file = files.join(known.toDF("path", "known_modified", "known_size"), "path")
    changed = same_file.where("modified != known_modified OR size != known_size").select("path").limit(10).collect()
    if changed:
        names = ", ".join(sorted(row.path for row in changed))
        raise ValueError(f"files changed after they were staged; deliver them under new names: {names}")
    return files.join(known, "path", "left_anti")


def stage_csv_table(
    spark: SparkSession,
    source: str,
    table: str,
    staging: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append the not yet staged CSV files of ``source`` to ``table``'s copy in ``staging``.

    Blocks until every file present at the start of the call is staged, and
    returns the whole staged table (a batch DataFrame, all calls so far).
    ``table`` is a key of ``TABLE_COLUMNS``; columns bind by header name.
    Raises ``ValueError`` if a file has changed since an earlier call staged it.
    """
    target = table_path(staging, table)
    checkpoint = f"{staging.rstrip('/')}/_checkpoints/{table}"
    staged = f"{staging.rstrip('/')}/_files/{table}"
    new_files = _new_files(spark, source, staged)
    rows = typed_by_name(read_csv_text_stream(spark, source, files_per_batch), table)
    query = (
        rows.writeStream.format("parquet")
        .queryName(f"stage_{table}")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # Listed only now, so a file that failed to load can still be mended in place.
    new_files.write.mode("append").parquet(staged)
    return spark.read.parquet(target)


def stage_csv_export(
    spark: SparkSession,
    paths: Mapping[str, str],
    staging: str,
    files_per_batch: int | None = None,
) -> dict[str, DataFrame]:
    """Stage the new files of every table in ``paths`` (table name -> CSV folder).

    Returns the staged tables by name, ready for the analyses.
    """
    return {
        name: stage_csv_table(spark, source, name, staging, files_per_batch)
        for name, source in paths.items()
    }
