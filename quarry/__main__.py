"""Command line: run one job over a folder of tables.

    python -m quarry list
    python -m quarry run JOB TABLES_FOLDER [--output PATH] [--show N]

A job is any ``<name>_job(spark, folder)`` function of the workload modules, for example
``word_count``, ``log_status_counts`` or ``calls_top_neighborhoods``. With ``--output`` the
result is written as Parquet to a new folder; otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import sys

MODULES = ["quarry.plans.text", "quarry.plans.weblog", "quarry.plans.calls", "quarry.plans.plant", "quarry.plans.replicas"]


def _jobs() -> dict:
    found = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments and list or run a job; returns the exit code."""
    parser = argparse.ArgumentParser(prog="python -m quarry")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job over a folder of <table>.parquet files")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--output", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    jobs = _jobs()
    if args.command == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; try `python -m quarry list`", file=sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"quarry-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
