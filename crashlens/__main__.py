"""Command line: run the batch refresh, or one job and write or show its result.

    python -m crashlens refresh <landed folder> <warehouse folder>
    python -m crashlens run <job> <landed folder> [--out <folder>] [--show N]
    python -m crashlens jobs

The session comes from ``spark-submit`` or the environment; settings such as the
master and ``spark.checkpoint.dir`` are taken from there.
"""

from __future__ import annotations

import argparse
import sys

from crashlens.plans import (
    accumulate, analysis, audits, enrichment, exposure, history, ingest, places, refresh, reports, requests, windows)
from crashlens.streaming import live_reports, stores

JOB_MODULES = (ingest, enrichment, reports, analysis, exposure, audits, windows, requests, accumulate, history, places)
STREAM_JOBS = {"weather_store_stream": stores.weather_store_stream,
               "crash_store_stream": stores.crash_store_stream,
               "ozone_store_stream": stores.ozone_store_stream,
               "case_dates_stream": stores.case_dates_stream,
               "live_band_reports": live_reports.live_band_reports}


def available_jobs() -> dict:
    jobs = {}
    for module in JOB_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_")
                    and getattr(fn, "__module__", None) == module.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "folder")
                    and fn.__code__.co_argcount - len(fn.__defaults__ or ()) == 2):
                jobs[name] = fn
    jobs.update(STREAM_JOBS)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crashlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    p_refresh = sub.add_parser("refresh", help="validate, flatten, enrich, write and register views")
    p_refresh.add_argument("landed")
    p_refresh.add_argument("warehouse")
    p_run = sub.add_parser("run", help="run one job")
    p_run.add_argument("job")
    p_run.add_argument("landed")
    p_run.add_argument("--out", help="write the result as Parquet to this folder")
    p_run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    sub.add_parser("jobs", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        print("\n".join(sorted(available_jobs())))
        return 0

    from crashlens.session import build_session
    spark = build_session()
    if args.command == "refresh":
        counts = refresh.refresh(spark, args.landed, args.warehouse)
        for name, count in counts.items():
            print(f"{name}\t{count}")
        return 0
    jobs = available_jobs()
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m crashlens jobs'")
    result = jobs[args.job](spark, args.landed)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
