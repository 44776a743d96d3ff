"""The arranged lake: rows unchanged, and lookups that skip most of it."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import compare, duckdb_views
from triplake.plans.clustering import LAKE_ZONE_LOOKUP_SQL, lake_zone_lookup, load_clustered, trips_of_zones, z_order


def read_share(root, zone, start, end):
    """Share of the lake's bytes in stretches that may hold the zone and time, by their bounds."""
    needed = total = 0
    for name in glob.glob(f"{root}/*/*/*.parquet"):
        footer = pq.read_metadata(name)
        names = footer.schema.names
        for k in range(footer.num_row_groups):
            group = footer.row_group(k)
            bounds = {c: group.column(names.index(c)).statistics for c in ("PULocationID", "tpep_pickup_datetime")}
            total += group.total_byte_size
            place, time = bounds["PULocationID"], bounds["tpep_pickup_datetime"]
            if place.min <= zone <= place.max and time.min < end and time.max >= start:
                needed += group.total_byte_size
    return needed / total


def test_lookups_read_under_a_fifth(spark):
    # Made-up trips for the test: three months in all zones, and some picked up years before their file's month.
    root = tempfile.mkdtemp()
    pick = F.expr("timestamp_ntz'2021-01-01 00:00:00' + make_dt_interval(0, 0, 0, CAST(pmod(xxhash64(id), 7775000) AS INT))")
    trips = spark.range(200_000).select(
        F.expr("CAST(pmod(xxhash64(id, 1), 265) + 1 AS INT)").alias("PULocationID"),
        F.when(F.col("id") % 500 == 0, F.expr("timestamp_ntz'2009-01-01 00:00:00'")).otherwise(pick).alias("tpep_pickup_datetime"),
        F.format_string("yellow_tripdata_2021-%02d.parquet", F.month(pick)).alias("source_file"), "id",
    )
    load_clustered(trips.where("source_file < 'yellow_tripdata_2021-03'"), root, stretch_bytes=1 << 15)
    before = {name: os.path.getmtime(name) for name in glob.glob(f"{root}/*/*/*.parquet")}
    load_clustered(trips.where("source_file > 'yellow_tripdata_2021-03'"), root, stretch_bytes=1 << 15)
    assert before.items() <= {name: os.path.getmtime(name) for name in glob.glob(f"{root}/*/*/*.parquet")}.items()
    assert spark.read.parquet(root).select(*trips.columns).exceptAll(trips).isEmpty() and spark.read.parquet(root).count() == 200_000
    for zone, start in ((142, dt.datetime(2021, 2, 26)), (3, dt.datetime(2021, 1, 10))):
        end = start + dt.timedelta(days=7)
        assert read_share(root, zone, start, end) < 0.2
        got = trips_of_zones(spark, root, [zone, zone], start, end)
        want = trips.where((F.col("PULocationID") == zone) & (F.col("tpep_pickup_datetime") >= start) & (F.col("tpep_pickup_datetime") < end))
        assert sorted(r.id for r in got.collect()) == sorted(r.id for r in want.collect())
    assert read_share(root, 142, dt.datetime(2021, 1, 1), dt.datetime(2021, 4, 1)) < 0.3


def test_curve_takes_bits_in_turns(spark):
    points = spark.range(64).select((F.col("id") % 8).alias("x"), F.floor(F.col("id") / 8).alias("y"))
    rows = points.select("x", "y", z_order((F.col("x"), 3), (F.col("y"), 3)).alias("z")).collect()
    assert sorted(r.z for r in rows) == list(range(64))
    assert Counter((r.x // 4, r.y // 4) for r in rows if r.z < 16) == {(0, 0): 16}


def test_lookup_of_the_trip_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    ok, difference = compare(lake_zone_lookup(spark, folder), duckdb_views(folder), LAKE_ZONE_LOOKUP_SQL)
    assert ok, difference
