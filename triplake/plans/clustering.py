"""A trip lake arranged so that lookups by zone and time read little of it.

Within each file period, rows follow a Z-order curve over pickup zone and pickup hour, so every
stretch of a file covers few zones and a short time.  Parquet keeps the smallest and largest value
of each stretch, and Spark skips those that a filter rules out.  Trips picked up outside their
file's month would widen these bounds; they form stretches of their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.columns import ntz_literal
from triplake.plans.lake import PERIOD_COLUMNS, with_file_period
from triplake.session import fresh_dir
from triplake.sources.tables import read_table

ZONE_BITS = 9
HOUR_BITS = 10
#: Bytes of a stretch of rows with bounds of its own.
STRETCH_BYTES = 16 << 20


def z_order(*values: tuple[Column, int]) -> Column:
    """The bits of whole numbers, given with their number of bits, taken in turns from the highest on."""
    bits = sorted(((total - k) / total, -n, value, total - 1 - k) for n, (value, total) in enumerate(values) for k in range(total))
    picked = F.lit(0).cast("long")
    for place, (*_, value, bit) in enumerate(bits):
        picked = picked.bitwiseOR(F.shiftleft(F.shiftright(value.cast("long"), bit).bitwiseAND(F.lit(1).cast("long")), place))
    return picked


def load_clustered(trips: DataFrame, lake_root: str, zone: str = "PULocationID", time: str = "tpep_pickup_datetime", stretch_bytes: int = STRETCH_BYTES) -> None:
    """Replace the lake periods named by the rows' ``source_file``, arranged by zone and time.

    Other periods are not touched, and no row is changed.  Large periods are written by several tasks.
    """
    rows = with_file_period(trips)
    late = F.coalesce((F.year(time) != F.col("year")) | (F.month(time) != F.col("month")), F.lit(True))
    hour = (F.dayofmonth(time) - 1) * 24 + F.hour(time)
    curve = F.coalesce(z_order((F.least(F.greatest(F.col(zone), F.lit(0)), F.lit((1 << ZONE_BITS) - 1)), ZONE_BITS), (hour, HOUR_BITS)), F.lit(-1))
    order = [*PERIOD_COLUMNS, "_late", "_curve"]
    arranged = rows.withColumns({"_late": late, "_curve": curve}).repartitionByRange(*order).sortWithinPartitions(*order).drop("_late", "_curve")
    writer = arranged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("parquet.block.size", stretch_bytes)
    writer.partitionBy(*PERIOD_COLUMNS).parquet(lake_root)


def trips_of_zones(
    spark: SparkSession, lake_root: str, zones: list[int], start: dt.datetime, end: dt.datetime, zone: str = "PULocationID", time: str = "tpep_pickup_datetime"
) -> DataFrame:
    """All trips picked up in some zones from ``start`` until before ``end``, whichever file brought them."""
    lake = spark.read.parquet(lake_root)
    return lake.where(F.col(zone).isin(*zones) & (F.col(time) >= ntz_literal(start)) & (F.col(time) < ntz_literal(end))).drop(*PERIOD_COLUMNS)


LOOKUP_ZONES = [142]
LOOKUP_START, LOOKUP_END = dt.datetime(2021, 2, 26), dt.datetime(2021, 3, 5)


def lake_zone_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yellow trips of one zone and week, from an arranged lake."""
    root = fresh_dir(spark, "lake_zone_lookup")
    load_clustered(read_table(spark, tables_dir, "yellow_trips"), root)
    return trips_of_zones(spark, root, LOOKUP_ZONES, LOOKUP_START, LOOKUP_END)


LAKE_ZONE_LOOKUP_SQL = """
SELECT * FROM yellow_trips
WHERE PULocationID = 142 AND tpep_pickup_datetime >= TIMESTAMP '2021-02-26' AND tpep_pickup_datetime < TIMESTAMP '2021-03-05'
"""
