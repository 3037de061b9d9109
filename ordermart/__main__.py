"""Command line: ``python -m ordermart refresh|checks ...``.

``refresh`` stages the feeds in SOURCE, rebuilds and publishes the warehouse
under TARGET (when every constraint holds) and runs the checks.  ``checks``
runs the checks on what TARGET currently publishes.  Both print the check
results and exit with status 1 when the overall status is FAIL or ERROR.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession

from ordermart.operators.checks import overall_status, results_frame, run_checks, sql_check, summarize
from ordermart.plans.quality import CheckContext, run_quality_checks
from ordermart.plans.refresh import name_warehouse, published_warehouse, refresh_warehouse
from ordermart.plans.staging import PublishedStaging
from ordermart.sources import paths
from ordermart.plans.calendar import CALENDAR_END, CALENDAR_START


def _report(spark: SparkSession, results) -> int:
    frame = results_frame(spark, results)
    frame.select("name", "check_type", "status", "found", "message").show(40, truncate=100)
    summarize(frame).show(truncate=False)
    return 1 if overall_status(results) in ("FAIL", "ERROR") else 0


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="ordermart")
    sub = ap.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="stage, build, constrain, publish and check")
    r.add_argument("--source", required=True, help="folder with the feeds, raw_*.parquet or raw_*.csv")
    r.add_argument("--target", required=True, help="warehouse root (staging/ and dwh/ below it)")
    r.add_argument("--load-ts", default=None,
                   help="load time stamped on every row, yyyy-mm-dd HH:MM:SS; now, if not given")
    r.add_argument("--calendar-start", type=dt.date.fromisoformat, default=CALENDAR_START, help="yyyy-mm-dd")
    r.add_argument("--calendar-end", type=dt.date.fromisoformat, default=CALENDAR_END, help="yyyy-mm-dd")
    r.add_argument("--allow-unknown", action="store_true", help="let the -1 unknown key pass the foreign keys")
    r.add_argument("--run-id", default=None, help="rerun a stopped refresh under the same id to resume it")
    r.add_argument("--name-tables", action="store_true",
                   help="let the catalog's dwh.* and staging.* tables read what was published")
    c = sub.add_parser("checks", help="run the checks on the published warehouse")
    c.add_argument("--target", required=True)
    c.add_argument("--added", help="JSON file with more checks: a list of [name, kind, SQL] or [name, kind, SQL, SQL]")
    args = ap.parse_args(argv)

    spark = SparkSession.builder.appName(f"ordermart-{args.command}").getOrCreate()
    if args.command == "refresh":
        load_ts = dt.datetime.fromisoformat(args.load_ts) if args.load_ts else dt.datetime.now()
        result = refresh_warehouse(spark, args.source, args.target, load_ts, allow_unknown=args.allow_unknown,
                                   run_id=args.run_id, start=args.calendar_start, end=args.calendar_end)
        result.tables_frame(spark).show(truncate=False)
        if result.warehouse is None:
            for table, status, _, message in result.staging:
                print(f"{table}: {status} {message}")
            return 1
        if args.name_tables and result.published:
            name_warehouse(spark, args.target)
        return _report(spark, result.checks)
    warehouse = published_warehouse(spark, args.target)
    staged = PublishedStaging(spark, paths.join(args.target, "staging"))
    results = run_quality_checks(CheckContext(warehouse, staged))
    if args.added:
        name_warehouse(spark, args.target)
        with open(args.added, encoding="utf-8") as f:
            results += run_checks([sql_check(spark, *check) for check in json.load(f)], None)
    return _report(spark, results)


if __name__ == "__main__":
    sys.exit(main())
