"""Bring the monthly revenue report up to date after files were published anew.

Next to the lake lie the report's sums and counts of every file period.  When periods of
the lake are replaced, only these are read again; the report is merged from the sums of all
periods.  A file can hold trips of several months, and a month's trips can lie in several
files, so every period keeps sums for each report month that it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.columns import month_start
from triplake.operators.revenue import REVENUE_COLUMNS, REVENUE_MEANS, REVENUE_SUMS
from triplake.plans.backfill import harmonize_lake, parse_lines
from triplake.schemas import RAW_TAXI_COLUMNS
from triplake.session import path_exists, shared_root, stored
from triplake.sinks.files import LAKE_PARTITIONS, clear_periods, write_periods
from triplake.sinks.tables import write_table
from triplake.sources import rawcsv

REPORT_KEYS = ["revenue_zone", "revenue_month", "service_type"]


def revenue_sums(trips: DataFrame) -> DataFrame:
    """What each file period (``year``, ``month``) adds to the monthly revenue report: sums, and counts of what is averaged."""
    return trips.groupBy(
        F.col("PULocationID").alias("revenue_zone"), month_start("pickup_datetime").alias("revenue_month"), *LAKE_PARTITIONS
    ).agg(*(F.sum(c).alias(c) for c, _ in REVENUE_SUMS + REVENUE_MEANS), *(F.count(c).alias(f"{c}_filled") for c, _ in REVENUE_MEANS))


def merged_revenue(sums: DataFrame) -> DataFrame:
    """The monthly revenue report out of :func:`revenue_sums`."""
    mean = lambda c: F.sum(c) / F.nullif(F.sum(f"{c}_filled"), F.lit(0))
    return sums.groupBy(*REPORT_KEYS).agg(
        *(F.sum(c).alias(name) for c, name in REVENUE_SUMS), *(mean(c).alias(name) for c, name in REVENUE_MEANS)
    ).select(*REVENUE_COLUMNS)


def refresh_sums(spark: SparkSession, lake_root: str, sums_root: str, periods: list[tuple[str, int, int]] | None = None) -> None:
    """Work out the sums of the given ``(service, year, month)`` anew, or of the whole lake.

    No file of another period is read.
    """
    folder = lambda period: lake_root.rstrip("/") + "".join(f"/{c}={v}" for c, v in zip(LAKE_PARTITIONS, period))
    folders = [lake_root] if periods is None else [f for f in map(folder, periods) if path_exists(spark, f)]
    if not folders:
        return
    trips = harmonize_lake(spark.read.option("basePath", lake_root).parquet(*folders), keep=["year", "month"])
    sums = stored(revenue_sums(trips))
    write_periods(sums, sums_root)
    if periods:
        asked = spark.createDataFrame(periods, "service_type string, year int, month int")
        clear_periods(sums, sums_root, asked.join(sums, LAKE_PARTITIONS, "left_anti"))


def replace_periods(lines: DataFrame, lake_root: str, rejected_root: str, limit: float = 0.01) -> DataFrame:
    """Replace the lake's periods with the newly published files whose ``lines`` these are.

    A period is replaced if at most the share ``limit`` of its data lines is malformed, also if that leaves it
    without rows; otherwise it keeps its old ones.  Malformed lines are set aside with file and line number.
    Returns ``service_type, year, month, status, rows_loaded, rows_rejected`` with the status 'replaced' or 'kept'.
    """
    spark = lines.sparkSession
    shared_root(spark)
    parsed = stored(parse_lines(lines))
    service, year, month = rawcsv.file_period("source_file")
    arrived = lines.where("line_number = 1").select(service.alias("service_type"), year.alias("year"), month.alias("month")).distinct()
    counts = parsed.groupBy(*LAKE_PARTITIONS).agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad"))
    good, bad = (F.coalesce(c, F.lit(0)) for c in ("good", "bad"))
    fits = bad <= limit * (good + bad)
    status = stored(arrived.join(counts, LAKE_PARTITIONS, "left").select(
        *LAKE_PARTITIONS, F.when(fits, "replaced").otherwise("kept").alias("status"), F.when(fits, good).otherwise(0).alias("rows_loaded"), bad.alias("rows_rejected")
    ))
    replaced = status.where("status = 'replaced'")
    rows = parsed.where("accepted").join(F.broadcast(replaced), LAKE_PARTITIONS, "left_semi").select(*RAW_TAXI_COLUMNS, "source_file", "line_number", *LAKE_PARTITIONS)
    write_periods(rows, lake_root)
    clear_periods(rows, lake_root, replaced.where("rows_loaded = 0"))
    rejected = parsed.where("NOT accepted").select("source_file", "line_number", "reason", "line", *LAKE_PARTITIONS)
    write_periods(rejected, rejected_root)
    clear_periods(rejected, rejected_root, status.where("rows_rejected = 0"))
    return status


def refresh_report(
    lines: DataFrame,
    lake_root: str,
    sums_root: str,
    rejected_root: str,
    table: str,
    limit: float = 0.01,
    fmt: str | None = None,
    options: dict[str, str] | None = None,
    mode: str = "overwrite",
    path: str | None = None,
) -> DataFrame:
    """Take in newly published files and write the report to ``table``; returns what became of each period.

    ``limit`` is that of :func:`replace_periods`, and ``fmt`` to ``path`` are those of
    :func:`triplake.sinks.tables.write_table`.  After a stop at any point, another run completes the work.
    """
    spark = lines.sparkSession
    status = replace_periods(lines, lake_root, rejected_root, limit)
    refresh_sums(spark, lake_root, sums_root, [tuple(r) for r in status.where("status = 'replaced'").select(*LAKE_PARTITIONS).collect()])
    write_table(merged_revenue(spark.read.parquet(sums_root)), table, fmt, options, mode, path)
    return status
