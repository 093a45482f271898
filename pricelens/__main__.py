"""Run one job from the command line.

    spark-submit -m pricelens controlled_event_lift /data/pricing --output /out/lift
    python -m pricelens --list

Without ``--output`` the result is shown (first ``--show`` rows); with it the
result is written as Parquet to that path.
"""

from __future__ import annotations

import argparse
import inspect

from pricelens.plans import jobs


def available_jobs() -> list[str]:
    """Names of the jobs that take (spark, source folder)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and params == ["spark", "source_dir"] and not name.startswith("_"):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pricelens", description="Run a pricelens job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source", nargs="?", help="folder holding price_observations.parquet")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=50, help="rows to show without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in available_jobs():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:42s} {doc[0] if doc else ''}")
        return
    if args.job not in available_jobs():
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.source:
        parser.error("a source folder is required")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"pricelens-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.source)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
