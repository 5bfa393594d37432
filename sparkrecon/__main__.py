"""Command line: run one job over a folder of tables and show or write its result.

    python -m sparkrecon reconcile_monthly_native /data/export-sales --as-of 2026-09-22
    python -m sparkrecon company_check_all_differences /data/export-sales --out /data/reports/company --format csv
    python -m sparkrecon --list

On a cluster, spark-submit a small driver script that calls
``sparkrecon.__main__.main([job, folder, "--cluster", ...])``; ``--cluster``
uses the session spark-submit configured instead of a local one.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from . import jobs
from .session import local_session
from .streaming import jobs as stream_jobs


def available() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            helper = name.startswith("_") or name in ("resolve_as_of", "open_store")
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "root"] and not helper:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sparkrecon", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--as-of", help="run day as YYYY-MM-DD, for jobs that take one")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--cores", type=int, default=8, help="local cores for a local run")
    parser.add_argument(
        "--cluster", action="store_true", help="use the session configured by spark-submit instead of a local one"
    )
    args = parser.parse_args(argv)

    table = available()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table or not args.root:
        parser.error("unknown job or missing folder; see --list")
    fn = table[args.job]
    kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(fn).parameters else {}
    spark = SparkSession.builder.appName(f"sparkrecon-{args.job}").getOrCreate() if args.cluster else local_session(cores=args.cores)
    result = fn(spark, args.root, **kwargs)
    if args.out:
        writer = result.write.mode("overwrite")
        (writer.option("header", True).csv(args.out) if args.format == "csv" else writer.parquet(args.out))
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
