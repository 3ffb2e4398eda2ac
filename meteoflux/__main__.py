"""Command line: run one named job over an input folder.

    python -m meteoflux daily_summary /data/weather --output /data/marts/daily
    python -m meteoflux check_report /data/weather --show 20
    python -m meteoflux --list

Jobs come from meteoflux.plans.jobs and meteoflux.plans.parts. The session is taken from the
environment (spark-submit or a default local session); without --output the result is shown.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from meteoflux.plans import jobs, parts


def available() -> dict:
    found = {}
    for module in (parts, jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="meteoflux", description="Run a meteoflux job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. daily_summary")
    parser.add_argument("base_dir", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--output", help="write the result as parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--run-date", type=dt.date.fromisoformat, default=dt.date.today(), help="day of the run (today)")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today(), help="last day of the trends (today)")
    parser.add_argument("--on-failed-check", choices=("stop", "report"), default="stop", help="what failed data tests do to the daily run")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    runnable = available()
    if args.list:
        print("\n".join(sorted(runnable)))
        return 0
    if not args.job or not args.base_dir:
        parser.error("job and base_dir are required")
    if args.job not in runnable:
        parser.error(f"unknown job {args.job!r}; use --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"meteoflux-{args.job}").getOrCreate()
    accepted = inspect.signature(runnable[args.job]).parameters
    options = {name: getattr(args, name) for name in ("run_date", "as_of", "on_failed_check") if name in accepted}
    result = runnable[args.job](spark, args.base_dir, **options)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
