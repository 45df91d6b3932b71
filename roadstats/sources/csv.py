"""Header CSV sources.

Two readers, matching the two ways the crash export is consumed:

* :func:`read_crash_csv` reads every column as text by header name and then
  types the known columns by name (see :func:`typed_by_name`).  One pass,
  no inference job, and codes such as ZIPs keep their leading zeros.
* :func:`csv_scan_infer` lets Spark infer the types from the whole file,
  which costs an extra full scan and is kept for ad-hoc exploration.
* :func:`read_csv_text_stream` is the streaming form of the text reader,
  for picking up new export files as they arrive (see ``roadstats.streaming``).

Both use RFC 4180 quoting (a quote inside a quoted field is doubled) and keep
leading and trailing blanks, because labels are raw text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from roadstats.sources.tables import typed_by_name

# A NUL character never occurs in the export, so using it as the null marker
# lets an unquoted empty field read as NULL while a quoted empty field ("")
# reads as the empty string.
_NULL_MARKER = "\u0000"

# The file source skips files this much older than the newest it has seen.
_NO_FILE_IS_OLDER = "100000d"

TEXT_OPTIONS = {
    "header": "true",
    "nullValue": _NULL_MARKER,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_as_text(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a header CSV file or folder with every column as a string.

    An unquoted empty field is NULL, a quoted empty field is ``''`` and the
    text ``NA`` stays text.  ``multiline`` allows quoted line breaks at the
    price of one task per file.
    """
    return (
        spark.read.options(**TEXT_OPTIONS)
        .option("inferSchema", "false")
        .option("multiLine", "true" if multiline else "false")
        .csv(path)
    )


def read_csv_text_stream(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """A streaming read of the header CSV files in folder ``path``, every column a string.

    A stream needs its columns up front, so they are taken from the header
    of a file already in the folder.  Every file read later must carry the
    same header: one with other or reordered columns fails the stream
    instead of loading fields under the wrong names.  ``files_per_batch``
    bounds the files of one micro-batch.  Files are never deleted or moved,
    and none is skipped for its age: copies and archives keep old dates.
    """
    header = read_csv_as_text(spark, path).columns
    schema = StructType([StructField(c, StringType()) for c in header])
    reader = (
        spark.readStream.schema(schema)
        .options(**TEXT_OPTIONS)
        .option("enforceSchema", "false")
        .option("maxFileAge", _NO_FILE_IS_OLDER)
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.csv(path)


def read_crash_csv(
    spark: SparkSession, paths: Mapping[str, str], multiline: bool = False
) -> dict[str, DataFrame]:
    """Load crash tables from header CSV folders, typed by column name.

    ``paths`` maps a table name (a key of ``TABLE_COLUMNS``) to its CSV file
    or folder.  Numeric or timestamp text that does not parse becomes NULL.
    """
    return {
        name: typed_by_name(read_csv_as_text(spark, path, multiline), name)
        for name, path in paths.items()
    }


def csv_scan_infer(spark: SparkSession, path: str) -> DataFrame:
    """Read a header CSV with column types inferred from the whole file.

    Inference is eager: Spark scans the data once for types before the
    DataFrame is returned.  An empty field reads as NULL.
    """
    return spark.read.options(**TEXT_OPTIONS).option("nullValue", "").option("inferSchema", "true").csv(path)
