"""Loading jobs: CSV files into Parquet, lake periods into warehouse tables,
and monthly CSV files into SQL tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake.operators.clean import drop_zero_passengers_audited, fill_missing_passengers_audited
from triplake.operators.harmonize import harmonized_trips
from triplake.operators.revenue import monthly_revenue
from triplake.plans.lake import scan_periods
from triplake.plans.web_to_lake import PeriodOutcome, lake_file, web_to_lake
from triplake.schemas import ZONE_COLUMN_NAMES, ServiceSpec
from triplake.session import path_exists
from triplake.sinks import tables
from triplake.sinks.files import write_new_parquet
from triplake.sources.csv import read_csv_declared, read_csv_headerless, read_csv_text, read_trip_csv

log = logging.getLogger(__name__)


def zones_to_parquet(spark: SparkSession, csv_path: str, output: str) -> None:
    """Convert the zone lookup CSV to Parquet with every column as text.

    The write fails if ``output`` already exists and leaves ``_SUCCESS`` when
    it completes.
    """
    write_new_parquet(read_csv_text(spark, csv_path), output)


def read_zones_headerless(spark: SparkSession, csv_path: str) -> DataFrame:
    """Zone lookup CSV without a header, columns named afterwards (all text)."""
    return read_csv_headerless(spark, csv_path, ZONE_COLUMN_NAMES)


def csv_to_parquet_files(spark: SparkSession, csv_path: str, schema: T.StructType, output: str, files: int = 24) -> None:
    """Read CSV with a declared schema and write it as ``files`` Parquet files.

    ``repartition(files)`` deals rows round-robin, so the files come out of
    similar size; the write fails if ``output`` exists and leaves ``_SUCCESS``.
    """
    write_new_parquet(read_csv_declared(spark, csv_path, schema).repartition(files), output)


def read_csv_with_row_index(spark: SparkSession, csv_paths: str | list[str], spec: ServiceSpec) -> DataFrame:
    """Monthly trip CSV bound to ``spec`` by header name, plus ``index``: each
    row's zero-based position among its file's data rows, counting on across
    input splits."""
    return read_trip_csv(spark, csv_paths, spec, index="index").drop("_file")


def lake_to_table(
    spark: SparkSession,
    lake_root: str,
    years: list[int],
    months: list[int],
    table: str,
    color: str = "yellow",
    fmt: str | None = None,
    options: dict[str, str] | None = None,
) -> tuple[DataFrame, object, object]:
    """Read one service's requested lake periods, fill missing passenger counts
    with 0 and append the rows to a table.

    The lake holds either partition folders or the monthly files that the web load
    writes; of a lake that mixes services only ``color`` is read.  ``fmt`` and
    ``options`` name a warehouse connector; without them the table is a catalog table
    that must exist.

    Returns the appended rows (as written) and the before and after
    observations of the missing counts, available once the append ran.
    """
    monthly = [lake_file(lake_root, color, y, m) for y in years for m in months]
    monthly = [path for path in monthly if path_exists(spark, path)]
    if monthly:
        periods = spark.read.parquet(*monthly)
    else:
        periods = scan_periods(spark, lake_root, years, months).drop("year", "month")
        if "service_type" in periods.columns:
            periods = periods.where(F.col("service_type") == color).drop("service_type")
    filled, before, after = fill_missing_passengers_audited(periods)
    if fmt:
        tables.write_table(filled, table, fmt, options, mode="append")
    else:
        tables.append_table(filled, table)
    log.info("missing passenger counts before %s after %s", before.get, after.get)
    return filled, before, after


def web_to_table(
    spark: SparkSession,
    color: str,
    year: int,
    months: list[int],
    lake_root: str,
    landing_root: str,
    base_url: str,
    table: str,
    fmt: str | None = None,
    options: dict[str, str] | None = None,
    **fetch_options,
) -> list[PeriodOutcome]:
    """Fetch one service's months into the lake and append exactly these to a table.

    Months that could not be fetched or hold malformed timestamps are reported in the
    outcomes and append nothing, also if the lake has an older file of theirs.
    ``fmt``, ``options`` and ``table`` are those of :func:`lake_to_table`.
    """
    outcomes = web_to_lake(spark, color, year, months, lake_root, landing_root, base_url, **fetch_options)
    loaded = [o.month for o in outcomes if o.status == "loaded"]
    if loaded:
        lake_to_table(spark, lake_root, [year], loaded, table, color, fmt, options)
    return outcomes


def revenue_report_to_table(
    spark: SparkSession,
    input_yellow: str,
    input_green: str,
    table: str,
    fmt: str | None = None,
    path: str | None = None,
    options: dict[str, str] | None = None,
    mode: str = "overwrite",
) -> None:
    """The monthly revenue report written to the table named by ``table``.

    By default it replaces the table, so a rerun leaves no duplicates.  ``fmt``, ``options`` and
    ``mode`` are those of :func:`triplake.sinks.tables.write_table`.
    """
    report = monthly_revenue(harmonized_trips(spark.read.parquet(input_yellow), spark.read.parquet(input_green)))
    tables.write_table(report, table, fmt, options, mode, path)


def csv_to_database(
    spark: SparkSession,
    csv_path: str,
    spec: ServiceSpec,
    table: str,
    jdbc_url: str | None = None,
    properties: dict | None = None,
    batch_size: int = 100_000,
    drop_zero_passenger_trips: bool = False,
    table_path: str | None = None,
    row_index: bool = False,
) -> DataFrame:
    """Load one monthly CSV into a SQL table, replacing the table.

    Timestamps are parsed before the table is created, so it gets timestamp
    columns.  With ``jdbc_url`` the table lives in that database and rows are
    inserted in batches of ``batch_size``; without it, the table is a catalog
    table.  With ``drop_zero_passenger_trips`` trips with zero passengers are
    removed (missing counts kept) and the zero counts before and after are
    logged.  With ``row_index`` the table gets an ``index`` column: each
    row's zero-based position in the file.
    """
    if row_index:
        rows = read_csv_with_row_index(spark, csv_path, spec)
    else:
        rows = read_trip_csv(spark, csv_path, spec).drop("_file")
    if drop_zero_passenger_trips:
        rows, before, after = drop_zero_passengers_audited(rows)
    if jdbc_url:
        tables.jdbc_replace_and_append(rows, jdbc_url, table, properties, batch_size)
    else:
        tables.recreate_empty_table(spark, rows, table, path=table_path)
        tables.append_table(rows, table)
    if drop_zero_passenger_trips:
        log.info("zero passengers before %s after %s", before.get, after.get)
    return rows


def url_to_database(
    spark: SparkSession,
    url: str,
    table: str,
    landing_root: str,
    spec: ServiceSpec,
    opener=None,
    retries: int = 3,
    **load_options,
) -> DataFrame:
    """Fetch one monthly CSV from ``url`` (on an executor, with retries) and
    load it into ``table`` with ``csv_to_database``."""
    from triplake.sources.fetch import fetch_manifest, http_opener

    year, month = period_of_url(url)
    manifest = spark.createDataFrame([(spec.name, year, month, url)], "service_type string, year int, month int, url string")
    status = fetch_manifest(manifest, landing_root, opener=opener or http_opener, retries=retries, tasks=1).first()
    if status["status"] != "fetched":
        raise OSError(f"could not fetch {url}: {status['error']}")
    return csv_to_database(spark, status["landed_path"], spec, table, **load_options)


def period_of_url(url: str) -> tuple[int, int]:
    """Year and month named by a monthly file URL (0, 0 when it names none)."""
    import re

    m = re.search(r"_tripdata_(\d{4})[-_](\d{2})", url)
    return (int(m.group(1)), int(m.group(2))) if m else (0, 0)


def main(argv: list[str] | None = None) -> None:
    """Command line: load one monthly trip CSV from a URL into a Postgres table."""
    import argparse

    from triplake.schemas import SERVICES
    from triplake.session import build_session, fresh_dir

    parser = argparse.ArgumentParser(description="Load one monthly trip CSV into a SQL table")
    for flag in ("--user", "--password", "--host", "--port", "--db", "--table_name", "--url"):
        parser.add_argument(flag, required=True)
    parser.add_argument("--service", default="yellow")
    parser.add_argument("--drop_zero_passengers", action="store_true")
    parser.add_argument("--row_index", action="store_true")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = build_session("csv_to_database")
    url_to_database(
        spark, args.url, args.table_name, fresh_dir(spark, "landing"), SERVICES[args.service],
        jdbc_url=f"jdbc:postgresql://{args.host}:{args.port}/{args.db}",
        properties={"user": args.user, "password": args.password, "driver": "org.postgresql.Driver"},
        drop_zero_passenger_trips=args.drop_zero_passengers, row_index=args.row_index,
    )


def table_rows(spark: SparkSession, table: str, jdbc_url: str | None = None, properties: dict | None = None) -> DataFrame:
    """A table's current content."""
    if jdbc_url:
        return spark.read.jdbc(jdbc_url, table, properties=properties or {})
    return spark.table(table)


def count_rows(df: DataFrame) -> int:
    return df.agg(F.count(F.lit(1))).first()[0]


if __name__ == "__main__":
    main()
