"""Run one job from the command line.

    python -m feeledger list
    python -m feeledger <job> <root> [--show N] [--out FOLDER] [--param name=value ...]

``root`` holds the ``<table>.parquet`` datasets.  The result is shown (default) or written as
Parquet to ``--out``, a folder that must not exist yet.  ``--param`` passes a job parameter;
dates are written as YYYY-MM-DD and integers as digits.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from feeledger.plans import book_import, branch_books, bucketed, business_day, catalogue, closings, jobs, period_figures, streams

MODULES = (catalogue, jobs, streams, business_day, branch_books, closings, bucketed, period_figures, book_import)
SKIP = {"Tables", "DataFrame", "SparkSession", "StructType"}


def available() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in SKIP:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def _value(text: str):
    for parse in (int, dt.date.fromisoformat):
        try:
            return parse(text)
        except ValueError:
            pass
    return None if text == "" else text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m feeledger", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("root", nargs="?", help="folder holding the <table>.parquet datasets")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    args = parser.parse_args(argv)
    jobs_by_name = available()
    if args.job == "list":
        for name in sorted(jobs_by_name):
            doc = (inspect.getdoc(jobs_by_name[name]) or "").splitlines()
            print(f"{name:30s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs_by_name or not args.root:
        parser.error("give a job from 'list' and a root folder")
    params = dict(p.split("=", 1) for p in args.param)
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"feeledger-{args.job}").getOrCreate()
    result = jobs_by_name[args.job](spark, args.root, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
