"""Run one job from the command line and write its result as Parquet.

    python -m signalgrade <job> <input_folder> --out <output_path> [--as-of YYYY-MM-DD]
    python -m signalgrade --list

Use spark-submit (or a configured SparkSession) to run on a cluster; the session's
``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from signalgrade import jobs


def available_jobs() -> dict:
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "source"]:
            out[name] = fn
    return out


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="signalgrade", description="Run one signalgrade job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("source", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="where to write the result (Parquet)")
    parser.add_argument("--as-of", help="business date, ISO format")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    catalogue = available_jobs()
    if args.list or not args.job:
        for name in sorted(catalogue):
            doc = (catalogue[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in catalogue or not args.source or not args.out:
        parser.error("give a known job, an input folder and --out")
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"signalgrade-{args.job}").getOrCreate()
    if args.as_of:
        spark.conf.set("signalgrade.asOf", args.as_of)
    catalogue[args.job](spark, args.source).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
