"""Run one job from the command line.

    python -m postflow JOB TABLES_FOLDER [--out FOLDER] [--show N]

JOB is the name of a job function in postflow.plans (ingest, publish, streams
or reports), for example posts_per_subreddit or ingest_topic_to_collection.
The result is written as Parquet to --out, or its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from postflow.plans import ingest, publish, reports, streams

MODULES = (ingest, publish, streams, reports)


def jobs() -> dict:
    """Every public function of the job modules taking (spark, tables)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables"]:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m postflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, or 'list' to print the available jobs")
    parser.add_argument("tables", nargs="?", help="folder holding <name>.parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet (overwrites)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder; try 'list'")
    spark = SparkSession.builder.appName(f"postflow-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
