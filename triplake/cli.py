"""Command line for the triplake jobs.

    python -m triplake.cli revenue-report --input_yellow Y --input_green G --output OUT
    python -m triplake.cli revenue-to-table --input_yellow Y --input_green G --table T [--format bigquery]
    python -m triplake.cli backfill --raw 'raw/*/*/*/*.csv.gz' --lake LAKE --quarantine Q [--services yellow green]
    python -m triplake.cli web-to-lake --color yellow --year 2021 --months 1 2 --base_url URL --lake LAKE
    python -m triplake.cli lake-to-table --lake LAKE --years 2021 --months 1 --table T
    python -m triplake.cli scheduled-load --manifest manifest.parquet --ledger LEDGER --status STATUS --lake LAKE --landing RAW
    python -m triplake.cli repair-lake --color yellow --lake LAKE --output OUT
    python -m triplake.cli zones-to-parquet --csv zones.csv --output OUT
    python -m triplake.cli compact --lake LAKE --output OUT --max_files 8

Paths may be local folders or any URI the cluster's Hadoop connectors read
(``hdfs://``, ``s3a://``, ``gs://``); object-store credentials are passed as
``spark.hadoop.*`` settings to ``spark-submit``.  Database loads have their own
command: ``python -m triplake.plans.ingest``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging

from triplake.session import build_session, fresh_dir


def _add_connector(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--format", help="warehouse connector; without it, a table of the session's catalog")
    parser.add_argument("--option", action="append", default=[], metavar="KEY=VALUE", help="passed on to the connector")


def _options(args: argparse.Namespace) -> dict[str, str]:
    return dict(option.split("=", 1) for option in args.option)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="triplake")
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("revenue-report", help="monthly revenue report as one Parquet file")
    r.add_argument("--input_yellow", required=True)
    r.add_argument("--input_green", required=True)
    r.add_argument("--output", required=True)

    t = sub.add_parser("revenue-to-table", help="monthly revenue report into a warehouse table")
    t.add_argument("--input_yellow", required=True)
    t.add_argument("--input_green", required=True)
    t.add_argument("--table", required=True)
    _add_connector(t)
    t.add_argument("--mode", default="overwrite", choices=["overwrite", "append", "error", "ignore"])

    b = sub.add_parser("backfill", help="raw monthly CSV files into the period lake")
    b.add_argument("--raw", required=True, nargs="+")
    b.add_argument("--lake", required=True)
    b.add_argument("--quarantine", required=True)
    b.add_argument("--services", nargs="*")
    b.add_argument("--years", nargs="*", type=int)
    b.add_argument("--months", nargs="*", type=int)

    w = sub.add_parser("web-to-lake", help="fetch monthly CSV files into gzip Parquet files")
    w.add_argument("--color", default="yellow")
    w.add_argument("--year", required=True, type=int)
    w.add_argument("--months", nargs="+", type=int, default=[1, 2])
    w.add_argument("--base_url", required=True)
    w.add_argument("--lake", required=True)

    lt = sub.add_parser("lake-to-table", help="lake periods, missing passengers filled, appended to a table")
    lt.add_argument("--color", default="yellow")
    lt.add_argument("--lake", required=True)
    lt.add_argument("--years", nargs="+", type=int, required=True)
    lt.add_argument("--months", nargs="+", type=int, default=[1])
    lt.add_argument("--table", required=True)
    _add_connector(lt)

    d = sub.add_parser("download", help="fetch all monthly files of some services and years to the raw zone")
    d.add_argument("--services", nargs="+", required=True)
    d.add_argument("--years", nargs="+", type=int, required=True)
    d.add_argument("--base_url", required=True, help="folder of the published files; {service} stands for the service")
    d.add_argument("--raw", required=True)
    d.add_argument("--log", help="fetch only new and changed files, known by this Parquet log of earlier runs")

    sl = sub.add_parser("scheduled-load", help="fetch and store the manifest's periods not loaded within a day")
    for name in ("manifest", "ledger", "status", "lake", "landing"):
        sl.add_argument(f"--{name}", required=True)

    rl = sub.add_parser("repair-lake", help="rewrite monthly files of differing types in the declared schema")
    rl.add_argument("--color", default="yellow")
    rl.add_argument("--lake", required=True)
    rl.add_argument("--output", required=True)

    z = sub.add_parser("zones-to-parquet", help="zone lookup CSV to Parquet, all columns as text")
    z.add_argument("--csv", required=True)
    z.add_argument("--output", required=True)

    c = sub.add_parser("compact", help="rewrite a lake with at most N files per period")
    c.add_argument("--lake", required=True)
    c.add_argument("--output", required=True)
    c.add_argument("--max_files", type=int, default=8)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = build_session(f"triplake-{args.command}")
    if args.command == "revenue-report":
        from triplake.plans.revenue_report import run_revenue_report

        print(run_revenue_report(spark, args.input_yellow, args.input_green, args.output))
    elif args.command == "revenue-to-table":
        from triplake.plans.ingest import revenue_report_to_table

        revenue_report_to_table(spark, args.input_yellow, args.input_green, args.table, args.format, options=_options(args), mode=args.mode)
    elif args.command == "backfill":
        from triplake.plans.backfill import backfill_files

        files = spark.read.text(args.raw).inputFiles()
        status = backfill_files(spark, files, args.lake, args.quarantine, args.services, args.years, args.months)
        for period in status.orderBy("service_type", "year", "month").toLocalIterator():
            print(*period)
    elif args.command == "web-to-lake":
        from triplake.plans.web_to_lake import web_to_lake

        for outcome in web_to_lake(spark, args.color, args.year, args.months, args.lake, fresh_dir(spark, "landing"), args.base_url):
            print(outcome)
    elif args.command == "lake-to-table":
        from triplake.plans.ingest import lake_to_table

        lake_to_table(spark, args.lake, args.years, args.months, args.table, args.color, args.format, _options(args))
    elif args.command == "download":
        from triplake.plans.raw_zone import download_raw_zone, published_files, sync_raw_zone

        files = published_files(spark, args.services, args.years, args.base_url)
        if args.log:
            for file in sync_raw_zone(files, args.services, args.years, args.raw, args.log).orderBy("source_file").toLocalIterator():
                print(*file)
            return
        for period in download_raw_zone(files, args.services, args.years, args.raw).orderBy("service_type", "year", "month").toLocalIterator():
            print(*period)
    elif args.command == "scheduled-load":
        from triplake.plans.scheduled import scheduled_load

        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        outcomes = scheduled_load(spark, spark.read.parquet(args.manifest), args.ledger, args.status, args.lake, args.landing, now)
        for outcome in outcomes.toLocalIterator():
            print(*outcome)
    elif args.command == "repair-lake":
        from triplake.plans.repair import repair_lake
        from triplake.schemas import SERVICES

        report, failed = repair_lake(spark, args.lake, args.output, SERVICES[args.color].struct())
        for line in [*report.toLocalIterator(), *failed.items()]:
            print(*line)
    elif args.command == "zones-to-parquet":
        from triplake.plans.ingest import zones_to_parquet

        zones_to_parquet(spark, args.csv, args.output)
    elif args.command == "compact":
        from triplake.plans.lake import compact

        compact(spark, args.lake, args.output, args.max_files)


if __name__ == "__main__":
    main()
