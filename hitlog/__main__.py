"""Run one job from the command line.

    python -m hitlog JOB DATA_DIR [--output PATH] [--show N]
    python -m hitlog --list

(on a cluster: ``spark-submit --py-files hitlog.zip hitlog/__main__.py ...``)

A job is any function of (spark, data folder) returning a DataFrame in
``hitlog.jobs``.  With ``--output`` the result is written as Parquet to a new
folder; otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from hitlog.jobs import core, derived, estimates, models, reports, streams


def jobs() -> dict:
    """Job name -> function, for every (spark, data_dir) -> DataFrame function."""
    found = {}
    for module in (core, reports, derived, estimates, models, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            if params == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hitlog", description="Run one access-log job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the landed datasets")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    table = jobs()
    if args.list or not args.job:
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder")

    from hitlog.session import build_session

    spark = build_session()
    result = table[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
