"""Run one job from the command line.

    spark-submit tripscope/__main__.py list
    spark-submit tripscope/__main__.py run volume_trend_monthly /data/trips --show 50
    spark-submit tripscope/__main__.py run enrich_ride_trips /data/trips --save /data/out/enriched

``python -m tripscope`` works the same where PySpark is installed.  The
session comes from the environment (spark-submit or spark-defaults), so
cluster settings such as ``spark.checkpoint.dir`` apply unchanged.
"""

from __future__ import annotations

import argparse
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def main(argv: list[str] | None = None) -> int:
    from pyspark.sql import SparkSession

    from tripscope.jobs import catalogue

    parser = argparse.ArgumentParser(prog="tripscope", description="Trip analytics jobs on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding the stored tables (<name>.parquet)")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 prints none)")
    run.add_argument("--save", help="also store the result as Parquet at this path")
    args = parser.parse_args(argv)

    jobs = catalogue()
    if args.command == "list":
        for name, fn in jobs.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"tripscope-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.save:
        result.write.mode("errorifexists").parquet(args.save)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
