"""Readers for Parquet tables stored one per folder entry (``{dir}/{name}.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``tables_dir``.

    Only the columns and filters a query uses reach the scan; Catalyst prunes
    the rest.
    """
    return spark.read.parquet(table_path(tables_dir, name))


def read_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Parquet scan of files, folders or globs (for example ``pq/yellow/2021/*``)."""
    return spark.read.parquet(*paths)
