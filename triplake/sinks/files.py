"""File sinks for the trip lake and for reports.

Lake layout: ``{root}/service_type=.../year=.../month=.../part-*.parquet``.
Partition columns come from the period of the file a row was published in,
never from its pickup time, so a late row cannot overwrite another period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from triplake.session import path_exists

LAKE_PARTITIONS = ["service_type", "year", "month"]


def write_new_parquet(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write Parquet to a path that must not exist yet; Spark's commit leaves
    a ``_SUCCESS`` marker when every task has finished."""
    writer = df.write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(path)


def write_single_file_report(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Replace ``path`` with the report as exactly one Parquet data file.

    ``repartition(1)`` adds one exchange after the aggregate, so the
    aggregation itself keeps its parallelism and only the (small) report is
    written by one task; ``coalesce(1)`` would pull the whole aggregation
    into that task.
    """
    df.repartition(1).write.mode(mode).parquet(path)


def write_periods(
    df: DataFrame,
    root: str,
    partition_cols: list[str] = LAKE_PARTITIONS,
    files_per_period: int | None = None,
    compression: str | None = None,
    replace_periods: bool = True,
) -> None:
    """Write rows under their period folders, replacing only those periods.

    Dynamic partition overwrite rewrites the folders of the periods present
    in ``df`` and leaves every other period untouched, so rerunning a load
    replaces it instead of appending a second copy.  With
    ``files_per_period`` the rows of each period are spread over that many
    tasks (hash of the period plus a spread key), which bounds files per
    period.  With ``replace_periods=False`` the target must not exist yet;
    that write leaves a ``_SUCCESS`` marker, which dynamic overwrites do not.
    """
    out = df
    if files_per_period is not None:
        from pyspark.sql import functions as F

        spread = (F.abs(F.xxhash64(*[F.col(c) for c in df.columns])) % files_per_period).alias("_spread")
        out = (
            df.withColumn("_spread", spread)
            .repartition(*[F.col(c) for c in partition_cols], F.col("_spread"))
            .drop("_spread")
        )
    if replace_periods:
        writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = out.write.mode("errorifexists")
    writer = writer.partitionBy(*partition_cols)
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(root)


def clear_periods(rows: DataFrame, root: str, periods: DataFrame, columns: list[str] = LAKE_PARTITIONS) -> None:
    """Replace what an earlier load left for ``periods`` with no rows.

    A write replaces only the periods it has rows for; these had none this time.
    """
    spark = rows.sparkSession
    for period in periods.select(*columns).collect():
        folder = root.rstrip("/") + "".join(f"/{c}={period[c]}" for c in columns)
        if path_exists(spark, folder):
            rows.drop(*columns).limit(0).write.mode("overwrite").parquet(folder)
