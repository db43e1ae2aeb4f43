"""Run one named job from the command line.

    python -m nextaction --list
    python -m nextaction outcome_counts /data/card-activity --show 20
    python -m nextaction decide_message_batch /data/card-activity --output /data/out/responses

The job's result is shown, or written as Parquet to ``--output``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from nextaction.plans import accounts, decisions, messages, streams


def jobs() -> dict:
    """Every job of the plans modules: functions of (spark, folder) returning a DataFrame."""
    found = {}
    for module in (accounts, decisions, messages, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "folder"] and sig.return_annotation == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m nextaction", description="Run one card-activity job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the tables as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    known = jobs()
    if args.list:
        for name in sorted(known):
            doc = (known[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if not args.job or not args.folder:
        parser.error("give a job and a folder, or --list")
    if args.job not in known:
        parser.error(f"unknown job {args.job!r}; see --list")

    spark = SparkSession.builder.appName(f"nextaction-{args.job}").getOrCreate()
    result = known[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
