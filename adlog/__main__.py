"""Runs one job by name and writes its result.

    python -m adlog --list
    python -m adlog JOB DATA_DIR OUT [--format parquet|json|csv|orc] [--mode errorifexists|overwrite]
    spark-submit --py-files adlog.zip adlog/__main__.py JOB DATA_DIR OUT

``DATA_DIR`` is the folder of input tables described in :mod:`adlog.plans.tables`.
The session is the one ``spark-submit`` (or the default builder) provides, so
cluster settings such as ``spark.checkpoint.dir`` and the shuffle partition
count come from the submitting command, not from this module.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adlog.plans import ads, apps, profiles, raw, reports, streams

JOB_MODULES = (reports, ads, apps, raw, profiles, streams)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function of the plan modules that takes exactly (spark, data_dir)."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m adlog", description="Run one adlog job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "orc"])
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list:
        for name in sorted(table):
            doc = (inspect.getdoc(table[name]) or "").split("\n")[0]
            print(f"{name}\t{doc}")
        return 0
    if not (args.job and args.data_dir and args.out):
        parser.error("JOB, DATA_DIR and OUT are required")
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"adlog-{args.job}").getOrCreate()
    result = table[args.job](spark, args.data_dir)
    writer = result.write.mode(args.mode).format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
