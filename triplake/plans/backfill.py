"""Backfill raw monthly CSV files into the Parquet lake, period by period.

    lake/service_type=yellow/year=2021/month=3/part-*.parquet

Lines are parsed once (see ``triplake.sources.rawcsv``); the parsed rows are
kept as Parquet in the shared folder so that the lake write, the quarantine write
and the status counts all read the same rows without parsing again.  Rows go
to the period their file was published for (from the path), never to their
pickup month.  Writes use dynamic partition overwrite: a rerun replaces the
periods it loads and leaves every other period untouched, and a stopped run
leaves the previous contents in place until its commit.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.operators.harmonize import harmonize_feed, union_feeds
from triplake.operators.ledger import attempts_from_outcomes, record_attempts
from triplake.operators.revenue import monthly_revenue
from triplake.schemas import GREEN, RAW_TAXI_COLUMNS, YELLOW
from triplake.session import fresh_dir, shared_root, stored
from triplake.sinks.files import LAKE_PARTITIONS, clear_periods, write_periods, write_single_file_report
from triplake.sources import rawcsv
from triplake.sources.tables import read_table

STATUS_COLUMNS = ["service_type", "year", "month", "status", "rows_loaded", "rows_rejected"]
STATUS_SCHEMA = "service_type string, year int, month int, status string, rows_loaded bigint, rows_rejected bigint"

log = logging.getLogger(__name__)


def requested_periods(
    lines: DataFrame,
    services: list[str] | None = None,
    years: list[int] | None = None,
    months: list[int] | None = None,
) -> DataFrame:
    """Periods to load.  Missing lists default to both taxi services, every year that
    any file names, and every month."""
    if years is None:
        named = lines.where("line_number = 1").select(rawcsv.file_period("source_file")[1].alias("year"))
        years = [r["year"] for r in named.where("year IS NOT NULL").distinct().collect()]
    asked = product(services or [YELLOW.name, GREEN.name], years, months or range(1, 13))
    return lines.sparkSession.createDataFrame(sorted(set(asked)), "service_type string, year int, month int")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Validated lines with their file period and declared typed values."""
    svc, year, month = rawcsv.file_period("source_file")
    checked = rawcsv.validated(lines).select(
        "*", svc.alias("service_type"), year.alias("year"), month.alias("month")
    )
    keep = ["service_type", "year", "month", "source_file", "line_number", "accepted", "reason", "line"]
    return rawcsv.bind_declared(checked, RAW_TAXI_COLUMNS, keep=keep)


def backfill(
    lines: DataFrame,
    lake_root: str,
    quarantine_root: str,
    services: list[str] | None = None,
    years: list[int] | None = None,
    months: list[int] | None = None,
) -> DataFrame:
    """Load the requested periods and return one status row per period.

    status is 'loaded' with counts of accepted and rejected data lines, or
    'missing' (null counts) when no file exists for the period.
    """
    spark = lines.sparkSession
    shared_root(spark)
    periods = requested_periods(lines, services, years, months)
    svc, year, month = rawcsv.file_period("source_file")
    in_scope = lines.join(
        F.broadcast(periods),
        (svc == periods["service_type"]) & (year == periods["year"]) & (month == periods["month"]),
        "left_semi",
    )
    parsed = stored(parse_lines(in_scope))

    lake = parsed.where("accepted").select(*RAW_TAXI_COLUMNS, "source_file", "line_number", *LAKE_PARTITIONS)
    write_periods(lake, lake_root)
    rejected = parsed.where(~F.col("accepted")).select("source_file", "line_number", "reason", "line", *LAKE_PARTITIONS)
    write_periods(rejected, quarantine_root)

    files = in_scope.where(F.col("line_number") == 1).select(
        svc.alias("service_type"), year.alias("year"), month.alias("month")
    ).distinct()
    counts = parsed.groupBy(*LAKE_PARTITIONS).agg(
        F.count_if("accepted").cast("bigint").alias("rows_loaded"),
        F.count_if(~F.col("accepted")).cast("bigint").alias("rows_rejected"),
    )
    present = files.join(counts, LAKE_PARTITIONS, "left").select(
        *LAKE_PARTITIONS,
        F.lit("loaded").alias("status"),
        F.coalesce("rows_loaded", F.lit(0).cast("bigint")).alias("rows_loaded"),
        F.coalesce("rows_rejected", F.lit(0).cast("bigint")).alias("rows_rejected"),
    )
    status = periods.join(present, LAKE_PARTITIONS, "left").select(
        *LAKE_PARTITIONS,
        F.coalesce("status", F.lit("missing")).alias("status"),
        "rows_loaded",
        "rows_rejected",
    )
    status = status.select(*STATUS_COLUMNS).checkpoint(eager=True)
    clear_periods(lake, lake_root, status.where("status = 'loaded' AND rows_loaded = 0"))
    clear_periods(rejected, quarantine_root, status.where("status = 'loaded' AND rows_rejected = 0"))
    return status


def backfill_and_record(
    lines: DataFrame,
    lake_root: str,
    quarantine_root: str,
    ledger_path: str,
    status_path: str,
    loaded_at: dt.datetime | None = None,
    **periods,
) -> DataFrame:
    """``backfill``, then record each period's outcome as a ledger attempt and
    upsert the per-period status table."""
    status = backfill(lines, lake_root, quarantine_root, **periods).checkpoint(eager=True)
    attempts = attempts_from_outcomes(status, loaded_at or dt.datetime.now())
    record_attempts(lines.sparkSession, ledger_path, status_path, attempts)
    return status


def _period_of_path(path: str) -> tuple[str, int, int] | None:
    m = re.search(r"([A-Za-z]+)_tripdata_(\d{4})[-_](\d{2})", path.rsplit("/", 1)[-1])
    return (m.group(1), int(m.group(2)), int(m.group(3))) if m else None


def backfill_files(
    spark: SparkSession,
    paths: list[str],
    lake_root: str,
    quarantine_root: str,
    services: list[str] | None = None,
    years: list[int] | None = None,
    months: list[int] | None = None,
) -> DataFrame:
    """Backfill raw CSV files given by path, isolating unreadable files.

    All files are first loaded in one job.  A corrupt file fails a whole
    scan, so if that job fails the periods are loaded one scan each: a period
    whose files cannot be read gets status 'failed' (null counts) and the
    other periods still load.  Nothing is written before the scan of a
    period has succeeded.
    """
    from triplake.sources.csv import read_text_lines

    try:
        return backfill(read_text_lines(spark, paths), lake_root, quarantine_root, services, years, months).checkpoint(eager=True)
    except Exception as exc:  # an unreadable file; retried period by period below
        log.warning("loading all files at once failed (%s); loading period by period", exc)

    by_period: dict[tuple[str, int, int], list[str]] = {}
    for path in paths:
        period = _period_of_path(path)
        if period is not None:
            by_period.setdefault(period, []).append(path)
    wanted = {
        (svc, y, m)
        for svc in (services or sorted({p[0] for p in by_period}))
        for y in (years or sorted({p[1] for p in by_period if p[0] == svc}))
        for m in (months or range(1, 13))
    }
    results = []
    for svc, y, m in sorted(wanted):
        files = by_period.get((svc, y, m))
        if not files:
            results.append((svc, y, m, "missing", None, None))
            continue
        try:
            part = backfill(read_text_lines(spark, files), lake_root, quarantine_root, [svc], [y], [m]).collect()
            results.extend(tuple(r) for r in part)
        except Exception as exc:  # this period's files cannot be read
            log.warning("period %s %d-%02d failed: %s", svc, y, m, exc)
            results.append((svc, y, m, "failed", None, None))
    return spark.createDataFrame(results, STATUS_SCHEMA)


def harmonize_lake(lake: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Harmonised trips from the lake; each service's rows are selected with
    a partition filter and renamed with that service's names.  ``keep`` names more columns to keep."""
    return union_feeds(
        [harmonize_feed(lake.where(F.col("service_type") == spec.name).drop("service_type"), spec, keep) for spec in (YELLOW, GREEN)]
    )


def raw_to_revenue_report(
    lines: DataFrame, lake_root: str, quarantine_root: str, report_path: str
) -> DataFrame:
    """End to end: raw lines to the lake, then the lake to the monthly
    revenue report written as one Parquet file.  Returns the period status."""
    status = backfill(lines, lake_root, quarantine_root)
    lake = lines.sparkSession.read.parquet(lake_root)
    write_single_file_report(monthly_revenue(harmonize_lake(lake)), report_path)
    return status


def raw_csv_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill every period named by the raw lines table into a fresh lake
    and return the status rows, saved next to the lake."""
    root = fresh_dir(spark, "raw_csv_backfill")
    status = backfill(read_table(spark, tables_dir, "raw_csv_lines"), f"{root}/lake", f"{root}/quarantine")
    status.write.mode("overwrite").parquet(f"{root}/status")
    return spark.read.parquet(f"{root}/status")


def raw_to_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines to lake to the monthly revenue report, returned read back."""
    root = fresh_dir(spark, "raw_to_revenue_report")
    raw_to_revenue_report(
        read_table(spark, tables_dir, "raw_csv_lines"), f"{root}/lake", f"{root}/quarantine", f"{root}/report"
    )
    return spark.read.parquet(f"{root}/report")
