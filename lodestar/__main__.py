"""Run one job from the command line.

    python -m lodestar JOB DATA_DIR [--show N] [--master URL]

JOB is the name of a job in lodestar.plans (for example retrieve_exact or
all_business_dashboards); DATA_DIR is the folder holding the raw tables. The job's
result is printed (N rows) and its row count reported.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from lodestar.plans import assistants, build, jobs, retrieval, streams, vectors
from lodestar.session import build_session

MODULES = [jobs, build, retrieval, vectors, assistants, streams]


def available() -> dict:
    out = {}
    for mod in MODULES:
        for name in dir(mod):
            fn = getattr(mod, name)
            if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == mod.__name__:
                out.setdefault(name, fn)
    return out


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="lodestar", description="Run a lodestar job over a folder of raw tables.")
    ap.add_argument("job", help="job name, or 'list' to list the jobs")
    ap.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet for each raw table")
    ap.add_argument("--show", type=int, default=20, help="rows to print")
    ap.add_argument("--master", default=None, help="Spark master URL (default: from the environment)")
    args = ap.parse_args(argv)
    registry = available()
    if args.job == "list":
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.data_dir:
        ap.error(f"unknown job {args.job!r} or missing data_dir; use 'list' to see the jobs")
    spark = build_session(args.master)
    df = registry[args.job](spark, args.data_dir)
    df.show(args.show, truncate=80)
    print(f"{args.job}: {df.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
