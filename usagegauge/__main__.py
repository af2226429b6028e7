"""Command line: run one job over a source folder.

    python -m usagegauge tokens_by_practice /data/telemetry --show 20
    python -m usagegauge daily_token_usage /data/telemetry --output /data/reports/daily

The Spark master and settings come from ``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from usagegauge.plans import jobs

ALIASES = {"filter_date_range": "filter_date_range_job"}


def available_jobs() -> list:
    return sorted(n for n, f in vars(jobs).items()
                  if callable(f) and getattr(f, "__wrapped__", None) is not None)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="usagegauge", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name (see --list)", nargs="?")
    parser.add_argument("source_dir", nargs="?", help="folder with log_lines, bus_messages, "
                                                      "staff_roster")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(available_jobs()))
        return
    fn = getattr(jobs, ALIASES.get(args.job, args.job), None)
    if fn is None or not inspect.isfunction(fn):
        parser.error(f"unknown job {args.job!r}")
    spark = SparkSession.builder.appName(f"usagegauge-{args.job}").getOrCreate()
    df = fn(spark, args.source_dir)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
