"""Table sinks: catalog (warehouse) tables and JDBC databases.

A catalog table is whatever the session's catalog provides (Hive metastore,
Iceberg, Delta, a warehouse connector); the data format is a parameter, so the
same code writes Parquet-backed tables locally and e.g. ``bigquery`` on a
cluster with that connector.  JDBC writes go through Spark's JDBC source; each
task opens its own connection and inserts in batches of ``batch_size`` rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _writer(df: DataFrame, fmt: str, path: str | None, options: dict | None):
    w = df.write.format(fmt)
    if path:
        w = w.option("path", path)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    return w


def write_table(df: DataFrame, table: str, fmt: str | None = None, options: dict[str, str] | None = None, mode: str = "overwrite", path: str | None = None) -> None:
    """Write ``df`` to ``table`` with a Spark write mode.

    ``fmt`` names a warehouse connector and ``options`` are passed on to it, e.g. the bucket it stages
    files in; the connector finds the table's name in its option ``table``.  Without ``fmt`` it is a
    table of the session's catalog.  Of a catalog table with a ``path``, each overwrite is a new folder
    there, to which the table is switched once it is whole; a write that fails leaves the table as it was.
    """
    if fmt:
        df.write.format(fmt).options(**(options or {})).option("table", table).mode(mode).save()
    elif mode == "append" and df.sparkSession.catalog.tableExists(table):
        append_table(df, table)
    elif mode == "overwrite" and path:
        _switch_table(df, table, f"{path.rstrip('/')}/version-{uuid.uuid4().hex[:12]}")
    else:
        _writer(df, "parquet", path, options).mode(mode).saveAsTable(table)


def _switch_table(df: DataFrame, table: str, folder: str) -> None:
    spark = df.sparkSession
    df.write.parquet(folder)
    columns = spark.read.parquet(folder).dtypes
    if spark.catalog.tableExists(table) and spark.table(table).dtypes == columns:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=folder, source="parquet")


def write_bucketed(df: DataFrame, table: str, keys: list[str], buckets: int, path: str) -> None:
    """Replace catalog table ``table``, at ``path``, with the rows of ``df`` dealt into ``buckets`` by ``keys``.

    Tables with the same number of buckets over the same keys are joined and grouped by these keys
    without a shuffle.  Worth it for tables that are joined more often than written; keep the buckets
    in proportion to the data, some hundred MB each.
    """
    rows = df.repartition(buckets, *keys)
    rows.write.mode("overwrite").bucketBy(buckets, *keys).sortBy(*keys).option("path", path).saveAsTable(table)


def recreate_empty_table(
    spark: SparkSession, df: DataFrame, table: str, fmt: str = "parquet", path: str | None = None
) -> None:
    """Drop ``table`` and create it empty with ``df``'s column names and types."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    empty = spark.createDataFrame([], df.schema)
    _writer(empty, fmt, path, None).mode("errorifexists").saveAsTable(table)


def append_table(df: DataFrame, table: str) -> None:
    """Append rows to an existing table, matching columns by name."""
    spark = df.sparkSession
    columns = spark.table(table).columns
    df.select(*columns).write.insertInto(table)


def jdbc_replace_and_append(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    batch_size: int = 100_000,
    connections: int | None = 8,
) -> None:
    """Drop and recreate ``table`` from ``df``'s schema, then append its rows.

    ``connections`` is both the number of tasks the rows are spread over
    (so that one gzip input file is not inserted through a single
    connection) and the cap on concurrent connections (``numPartitions``).
    Inserts from different tasks commit separately; a failed load can leave
    part of the rows, and a full replace makes the rerun safe.
    """
    props = dict(properties or {})
    empty = df.sparkSession.createDataFrame([], df.schema)
    empty.write.jdbc(url, table, mode="overwrite", properties=props)
    props["batchsize"] = str(batch_size)
    if connections:
        props["numPartitions"] = str(connections)
        df = df.repartition(connections)
    df.write.jdbc(url, table, mode="append", properties=props)
