"""Trip lake maintenance: load a period, scan selected periods, compact files.

Layout: ``{root}/year=YYYY/month=M/part-*.parquet`` (optionally under a
``service_type=`` level).  The period is the one the source file was published
for, so a late row stays with its file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.columns import period_from_source_file
from triplake.sinks.files import clear_periods, write_periods

PERIOD_COLUMNS = ["year", "month"]


def with_file_period(df: DataFrame, file_column: str = "source_file") -> DataFrame:
    """Add ``year`` and ``month`` named by each row's source file."""
    year, month = period_from_source_file(file_column)
    return df.withColumn("year", year).withColumn("month", month)


def load_periods(df: DataFrame, lake_root: str, files_per_period: int | None = None, periods: list[tuple[int, int]] | None = None) -> None:
    """Replace the lake periods present in ``df`` with its rows.

    With ``periods``, a list of (year, month), exactly these are replaced: one without rows is emptied, and
    rows of others are left out.

    Only the folders of those periods are rewritten (dynamic partition
    overwrite).  The write commits at the end, so a load that stops part-way
    leaves the previous period contents, and running it again gives the same
    lake.
    """
    rows = with_file_period(df)
    if periods is None:
        return write_periods(rows, lake_root, PERIOD_COLUMNS, files_per_period=files_per_period)
    asked = df.sparkSession.createDataFrame(periods, "year int, month int").distinct()
    rows = rows.join(F.broadcast(asked), PERIOD_COLUMNS, "left_semi").select(*df.columns, *PERIOD_COLUMNS)
    empty = asked.join(rows.select(*PERIOD_COLUMNS).distinct(), PERIOD_COLUMNS, "left_anti").collect()
    write_periods(rows, lake_root, PERIOD_COLUMNS, files_per_period=files_per_period)
    if empty:
        clear_periods(rows, lake_root, df.sparkSession.createDataFrame(empty, asked.schema), PERIOD_COLUMNS)


def scan_periods(spark: SparkSession, lake_root: str, years: list[int], months: list[int]) -> DataFrame:
    """Rows of the selected years and months only.

    The filter is on partition columns, so folders of other periods are
    never listed or read (``PartitionFilters`` in the plan).
    """
    lake = spark.read.parquet(lake_root)
    return lake.where(F.col("year").isin(*years) & F.col("month").isin(*months))


def compact(spark: SparkSession, lake_root: str, target_root: str, max_files: int = 8) -> None:
    """Rewrite every period of a lake into at most ``max_files`` files.

    Rows are hashed over (period, spread key) with ``max_files`` spread
    values, so each period lands in at most ``max_files`` tasks and the
    periods are rewritten in parallel.  The result goes to a new
    ``target_root`` with a ``_SUCCESS`` marker; rows are unchanged.  The file
    count bound is the point of compaction, so a very large period yields
    large files; choose ``max_files`` from the largest period's size.
    """
    lake = spark.read.parquet(lake_root)
    partition_cols = [c for c in ("service_type", "year", "month") if c in lake.columns]
    write_periods(lake, target_root, partition_cols, files_per_period=max_files, replace_periods=False)


def files_per_period(root: str) -> dict[str, int]:
    """Data files per period folder (for checks and logs; lists one folder tree)."""
    counts: dict[str, int] = {}
    for folder, _, files in os.walk(root):
        n = sum(1 for f in files if f.endswith(".parquet"))
        if n:
            counts[os.path.relpath(folder, root)] = n
    return counts
