"""Command line: run the crash report job.

    python -m roadstats --tables /data/crash-export --out /shared/reports
    python -m roadstats --csv /data/csv --out /shared/reports --analysis 10
    python -m roadstats --csv /data/landing --staging /shared/staged --out /shared/reports
    python -m roadstats --config run.yaml
    spark-submit --py-files roadstats.zip roadstats/__main__.py --tables ... --out ...

``--tables`` is a folder of Parquet tables (``<table>.parquet``); ``--csv`` a
folder holding one header-CSV folder or file per table, named after the
table (a whole CSV run first stages the tables as Parquet under
``<out>/_staged``).  With ``--staging`` the CSV folders are landing folders
that grow by new files: only files not yet staged are parsed and appended
to the Parquet copy in that folder, and the reports read the whole copy.
``--config`` names a YAML settings file giving each table's CSV path and,
optionally, the report folder (see :mod:`roadstats.sources.config`); it
works like ``--csv`` and ``--out`` takes precedence over its folder.
Reports are added as a new run under ``--out``.  The
Spark session comes from the submitting environment.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from roadstats.plans import jobs
from roadstats.plans.reports import HEADINGS
from roadstats.sources import CRASH_TABLES, read_crash_csv
from roadstats.sources.config import ConfigError, read_run_config
from roadstats.streaming import stage_csv_export


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadstats", description="Run the crash report job.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder of Parquet tables <table>.parquet")
    source.add_argument("--csv", help="folder of header CSV exports, one per table")
    source.add_argument("--config", help="YAML settings file: CSV path per table, report folder")
    parser.add_argument("--staging", help="with --csv: stage new CSV files incrementally here")
    parser.add_argument("--out", help="report folder (shared storage)")
    parser.add_argument("--analysis", type=int, choices=sorted(HEADINGS),
                        help="run this analysis only (default: all)")
    args = parser.parse_args(argv)

    if args.staging and not args.csv:
        parser.error("--staging needs --csv")
    paths = None
    if args.config:
        try:
            config = read_run_config(args.config)
        except (ConfigError, OSError) as e:
            print(f"roadstats: {e}", file=sys.stderr)
            return 1
        paths = config.paths
        args.out = args.out or config.output_directory
    elif args.csv:
        paths = {name: f"{args.csv.rstrip('/')}/{name}" for name in CRASH_TABLES}
    if not args.out:
        parser.error("a report folder is needed: --out, or output_directory in --config")

    spark = SparkSession.builder.appName("roadstats-reports").getOrCreate()
    if paths is not None:
        if args.staging:
            tables = stage_csv_export(spark, paths, args.staging)
            if args.analysis is None:
                lines = jobs.run_crash_analyses(tables, args.out)
            else:
                lines = jobs.run_analysis(tables, args.analysis, args.out)
        elif args.analysis is None:
            lines = jobs.run_crash_analyses_from_csv(spark, paths, args.out)
        else:
            lines = jobs.run_analysis(read_crash_csv(spark, paths), args.analysis, args.out)
    else:
        tables = jobs.load_tables(spark, args.tables)
        if args.analysis is None:
            lines = jobs.run_crash_analyses(tables, args.out)
        else:
            lines = jobs.run_analysis(tables, args.analysis, args.out)
    written = lines.count()
    print(f"wrote {written} report lines under {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
