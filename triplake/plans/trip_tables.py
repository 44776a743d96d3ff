"""Jobs that write cleaned or harmonised trip tables.

Each job reads its inputs, writes its result as Parquet and logs the audit
counts that were observed during that write (no extra pass).  The
``(spark, tables_dir)`` functions run a job over the tables of one folder
into a fresh folder under the shared root and return the result read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from triplake.operators.clean import drop_zero_passengers_audited, fill_missing_passengers_audited
from triplake.operators.harmonize import harmonized_trips
from triplake.session import fresh_dir
from triplake.sources.tables import read_parquet, read_table

log = logging.getLogger(__name__)


def write_harmonized(spark: SparkSession, input_yellow: str, input_green: str, output: str) -> None:
    """Harmonise both feeds and write them with one folder per service
    (``service_type=yellow``, ``service_type=green``)."""
    trips = harmonized_trips(read_parquet(spark, input_yellow), read_parquet(spark, input_green))
    trips.write.mode("overwrite").partitionBy("service_type").parquet(output)


def drop_zero_passenger_job(spark: SparkSession, input_path: str, output: str) -> dict:
    """Remove zero-passenger trips (missing counts kept) and write the rest.

    Returns and logs the zero and missing counts before and after the
    filter, observed while the output was written.
    """
    kept, before, after = drop_zero_passengers_audited(read_parquet(spark, input_path))
    kept.write.mode("overwrite").parquet(output)
    counts = {"before": before.get, "after": after.get}
    log.info("zero passengers before %(before)s after %(after)s", counts)
    return counts


def fill_missing_passenger_job(spark: SparkSession, input_path: str, output: str) -> dict:
    """Fill missing passenger counts with 0 and write every row.

    Returns and logs the missing counts before and after filling.
    """
    filled, before, after = fill_missing_passengers_audited(read_parquet(spark, input_path))
    filled.write.mode("overwrite").parquet(output)
    counts = {"before": before.get, "after": after.get}
    log.info("missing passengers before %(before)s after %(after)s", counts)
    return counts


def harmonized_trips_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harmonised trips written one folder per service, read back."""
    out = fresh_dir(spark, "harmonized_trips")
    write_harmonized(spark, f"{tables_dir}/yellow_trips.parquet", f"{tables_dir}/green_trips.parquet", out)
    return spark.read.parquet(out)


def drop_zero_passenger_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audited zero-passenger filter over the yellow table, read back."""
    out = fresh_dir(spark, "drop_zero_passenger_trips")
    drop_zero_passenger_job(spark, f"{tables_dir}/yellow_trips.parquet", out)
    return spark.read.parquet(out).select(*read_table(spark, tables_dir, "yellow_trips").columns)


def fill_missing_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audited missing-passenger fill over the yellow table, read back."""
    out = fresh_dir(spark, "fill_missing_passengers")
    fill_missing_passenger_job(spark, f"{tables_dir}/yellow_trips.parquet", out)
    return spark.read.parquet(out)
