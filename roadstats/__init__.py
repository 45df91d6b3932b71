"""roadstats: road-collision analytics on Spark.

The library loads the crash record tables (persons, vehicle units, charges,
damaged property and two licence tables), answers a fixed set of questions
about fatalities, injuries, hit-and-runs, alcohol, speeding, damage and
demographics, and writes the answers as text reports.  It also keeps the
latest version of corrected records and profiles how records are revised.

Every analysis is a function from DataFrames to a lazy DataFrame; nothing is
collected to the Spark driver.  The caller owns the ``SparkSession``.

Layout:

``sources``    table schemas, Parquet and CSV readers
``functions``  column-level predicates and report-line formatting
``operators``  reusable DataFrame building blocks (pair weighting, top-k, ...)
``plans``      the analyses, the report sinks and the whole-job runners
``streaming``  incremental staging of a CSV export that grows by new files
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
