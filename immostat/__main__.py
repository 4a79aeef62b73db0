"""Command line: run a job or write a report.

    spark-submit --py-files immostat.zip immostat/__main__.py refresh-market --sales 'hdfs:///in/dvf/*.csv.gz' --warehouse hdfs:///wh
    python -m immostat import-indicators --indicators /data/communes.csv --warehouse /data/wh
    python -m immostat process-requests --requests /data/requests.parquet --warehouse /data/wh
    python -m immostat value-requests --warehouse /data/wh
    python -m immostat record-freshness --warehouse /data/wh
    python -m immostat daily-production --sales '/in/dvf/*.csv.gz' --indicators /in/communes.csv --requests /in/requests --warehouse /data/wh
    python -m immostat retain-requests --warehouse /data/wh --days 30
    python -m immostat run-streams --root /data/incoming --warehouse /data/wh --jobs stream_sales_ingest stream_process_requests
    python -m immostat report commune_market --root /data/sources --out /data/out/commune_market
"""

from __future__ import annotations

import argparse
import sys

from immostat.plans import (
    indicator_reports,
    jobs,
    quality_reports,
    request_reports,
    sales_reports,
    valuation_reports,
)
from immostat.plans.warehouse import Warehouse
from immostat.schemas import SUBMITTED_REQUEST_SCHEMA
from immostat.session import build_session, sized_for
from immostat.sources.csv import read_indicator_csv, read_sales_csv
from immostat.streaming import runs as stream_runs
from immostat.streaming.supervisor import run_streaming_jobs

REPORT_MODULES = (sales_reports, indicator_reports, request_reports, valuation_reports, quality_reports)


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.isupper() and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="immostat", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--input-bytes", type=int, default=0, help="approximate input size, to size partitions")
    sub = parser.add_subparsers(dest="command", required=True)

    refresh = sub.add_parser("refresh-market", help="load sales, rebuild the market, run and log the checks, gate")
    refresh.add_argument("--sales", required=True, help="sale-line CSV files (path or glob)")
    refresh.add_argument("--warehouse", required=True)
    refresh.add_argument("--year", type=int, default=2024)

    imp = sub.add_parser("import-indicators", help="clean and upsert the published yearly indicators")
    imp.add_argument("--indicators", required=True, help="indicator CSV files")
    imp.add_argument("--warehouse", required=True)

    req = sub.add_parser("process-requests", help="bucket and append a batch of requests, log three checks")
    req.add_argument("--requests", required=True, help="request Parquet files")
    req.add_argument("--warehouse", required=True)
    req.add_argument("--year", type=int, default=2024)

    val = sub.add_parser("value-requests", help="value every stored request against the stored market tables")
    val.add_argument("--warehouse", required=True)
    val.add_argument("--year", type=int, default=2024)

    fresh = sub.add_parser("record-freshness", help="replace the freshness report of the warehouse tables")
    fresh.add_argument("--warehouse", required=True)

    day = sub.add_parser("daily-production", help="all of the above in order, with one refresh marker at the end")
    day.add_argument("--sales", required=True, help="sale-line CSV files (path or glob)")
    day.add_argument("--indicators", required=True, help="indicator CSV files")
    day.add_argument("--requests", required=True, help="request Parquet files")
    day.add_argument("--warehouse", required=True)
    day.add_argument("--year", type=int, default=2024)

    retain = sub.add_parser("retain-requests", help="drop requests older than a number of days from the stored table")
    retain.add_argument("--warehouse", required=True)
    retain.add_argument("--days", type=int, default=30)

    streams = sub.add_parser("run-streams", help="start streaming jobs together; they resume where they left off")
    streams.add_argument("--root", required=True, help="folder that receives the sales and requests as <table>.parquet")
    streams.add_argument("--warehouse", required=True)
    streams.add_argument("--jobs", nargs="*", help="names of the jobs, by default all")
    streams.add_argument("--keep-running", action="store_true", help="wait for more input instead of ending after what is there")

    rep = sub.add_parser("report", help="write one report over source tables as Parquet")
    rep.add_argument("name")
    rep.add_argument("--root", required=True, help="folder holding <table>.parquet source tables")
    rep.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = build_session(app_name=f"immostat-{args.command}", extra=sized_for(args.input_bytes) if args.input_bytes else None)
    if args.command == "refresh-market":
        print(jobs.refresh_market(spark, read_sales_csv(spark, args.sales), Warehouse(args.warehouse), args.year))
    elif args.command == "import-indicators":
        print(jobs.import_indicators(spark, read_indicator_csv(spark, args.indicators), Warehouse(args.warehouse)))
    elif args.command == "process-requests":
        wh = Warehouse(args.warehouse)
        market = wh.read_market(spark, args.year)
        if market is None:
            raise SystemExit(f"no market table for {args.year}; run refresh-market first")
        batch = spark.read.schema(SUBMITTED_REQUEST_SCHEMA).parquet(args.requests)
        logged = jobs.process_requests(spark, batch, wh, wh.read_sales(spark), market, year=args.year)
        logged.show(truncate=False)
    elif args.command == "value-requests":
        print(jobs.value_requests(spark, Warehouse(args.warehouse), args.year))
    elif args.command == "record-freshness":
        print(jobs.record_freshness(spark, Warehouse(args.warehouse)))
    elif args.command == "daily-production":
        batch = spark.read.schema(SUBMITTED_REQUEST_SCHEMA).parquet(args.requests)
        lines, staging = read_sales_csv(spark, args.sales), read_indicator_csv(spark, args.indicators)
        print(jobs.daily_production(spark, lines, staging, batch, Warehouse(args.warehouse), args.year))
    elif args.command == "retain-requests":
        jobs.retain_recent_requests(spark, Warehouse(args.warehouse), jobs.utc_now(), args.days)
    elif args.command == "run-streams":
        wh = Warehouse(args.warehouse)
        given = stream_runs.deliveries_of(spark, args.root, wh)
        run_streaming_jobs(spark, given, wh, args.jobs or None, not args.keep_running).show(truncate=False)
    else:
        _report(args.name)(spark, args.root).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
