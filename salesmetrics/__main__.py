"""Run one job from the command line.

    python -m salesmetrics <job> <data_dir> [--out PATH] [--master URL] [--show N]

``data_dir`` holds the tables as ``<name>.parquet``. Without ``--out`` the
first rows are printed; with it the whole result is written as Parquet to a
new folder. ``python -m salesmetrics --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from salesmetrics.plans import jobs
from salesmetrics.session import build_session


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesmetrics", description="Run one sales analytics job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. region_summary")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(known.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in known or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; use --list")
    spark = build_session(master=args.master)
    result = known[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
