"""Run one job from the command line.

    python -m concord stay_gaps /data/exports --show 20
    spark-submit --py-files concord.zip concord/__main__.py reconcile_run /data/exports
    python -m concord reconcile_run /data/exports --report-root /data/reports --run-date 2025-01-31
    python -m concord three_way_status /data/exports --out /data/out/status --format csv

Without ``--master`` the job uses the session the launcher provides
(spark-submit settings); with it, a session with the package's defaults.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession


def available_jobs() -> dict:
    from concord import jobs
    from concord.streaming import jobs as stream_jobs
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="concord", description="Run a reconciliation job over an export root.")
    parser.add_argument("job", choices=sorted(known), help="job to run")
    parser.add_argument("root", help="export root holding one Parquet dataset per export table")
    parser.add_argument("--out", help="write the result here (replacing it) instead of showing it")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"), help="output format")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--report-root", help="for runs that write reports: the folder that holds them")
    parser.add_argument("--run-date", type=dt.date.fromisoformat, help="for runs that write reports: yyyy-mm-dd")
    parser.add_argument("--master", help="start a session with this master and the package defaults")
    args = parser.parse_args(argv)

    if args.master:
        from concord.session import build_session
        spark = build_session(args.master)
    else:
        spark = SparkSession.builder.appName(f"concord-{args.job}").getOrCreate()
    options = {name: value for name in ("report_root", "run_date") if (value := getattr(args, name)) is not None}
    refused = set(options) - set(inspect.signature(known[args.job]).parameters)
    if refused:
        parser.error(f"{args.job} takes no {', '.join(sorted(refused))}")
    result = known[args.job](spark, args.root, **options)
    if args.out:
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
