"""Command line: run one job on a folder of chart tables and write its result.

    python -m chartlens <job> <tables-folder> <output-path> [--format parquet|csv]

``<job>`` is a function name of :mod:`chartlens.jobs`,
:mod:`chartlens.streaming.feed_jobs` or one of the modules of
:mod:`chartlens.plans` that hold jobs (for example ``regional_trends``, ``feed_latest_rows`` or
``chart_reports_job``). Two jobs take files instead of a tables folder:

    python -m chartlens csv_to_chart_table <chart-csv> <output-table>
    python -m chartlens publish_reports <chart-table> <output-folder> --countries <country-csv>

The session comes from ``spark-submit`` or the
environment; its settings are left as they are.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from chartlens import jobs
from chartlens.plans import contrasts, draws, history, impact, levels, repairs, reports, segments, similar, songs, summaries
from chartlens.sources import csv_files
from chartlens.streaming import feed_jobs


def find_job(name: str):
    for module in (jobs, feed_jobs, reports, songs, history, summaries, segments, levels, draws, impact, repairs, contrasts, similar):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="chartlens")
    parser.add_argument("job")
    parser.add_argument("tables")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--countries", help="country CSV, for publish_reports")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"chartlens-{args.job}").getOrCreate()
    if args.job == "csv_to_chart_table":
        csv_files.csv_to_chart_table(spark, args.tables, args.output)
        return 0
    if args.job == "publish_reports":
        if not args.countries:
            parser.error("publish_reports needs --countries")
        reports.publish_reports(spark, args.tables, args.countries, args.output).show(100, truncate=False)
        return 0
    df = find_job(args.job)(spark, args.tables)
    writer = df.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
