"""Loads that run again, files in another shape, and values that do not fit."""

from __future__ import annotations

import datetime as dt
import gzip
import io
import os
import tempfile

import pytest

from triplake.operators.ledger import record_attempts
from triplake.plans.backfill import backfill
from triplake.plans.ingest import lake_to_table
from triplake.plans.lake import load_periods
from triplake.schemas import RAW_HEADERS, YELLOW
from triplake.streaming.file_ingest import start_file_ingest


def trips_csv(path, columns, rows):
    """Made-up trips with the given columns in the given order."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt") as out:
        out.write("\n".join([",".join(columns), *(",".join(str(r.get(c, "")) for c in columns) for r in rows)]) + "\n")


def trip(day="2021-03-01", **more):
    return {"tpep_pickup_datetime": f"{day} 10:00:00", "tpep_dropoff_datetime": f"{day} 10:20:00", "PULocationID": 5, "DOLocationID": 9} | more


def test_stream_reads_each_file_once_and_keeps_all_of_a_month(spark):
    root = tempfile.mkdtemp()
    watch, lake, state = f"{root}/in coming", f"{root}/lake", f"{root}/state"
    run = lambda: start_file_ingest(spark, watch, lake, state, YELLOW).awaitTermination()
    days = lambda: sorted(r.tpep_pickup_datetime.day for r in spark.read.parquet(lake).where("year = 2021 AND month = 3").collect())
    first = f"{watch}/yellow_tripdata_2021-03.csv.gz"
    trips_csv(first, YELLOW.column_names, [trip("2021-03-01"), trip("2021-03-01")])
    run()
    os.makedirs(f"{root}/archive")
    os.rename(first, f"{root}/archive/done.csv.gz")
    trips_csv(f"{watch}/yellow_tripdata_2021_03-002 [late].csv.gz", YELLOW.column_names, [trip("2021-03-09")])
    run()
    assert days() == [1, 1, 9]
    # The last batch was stopped before the stream noted its end, and runs again.
    commits = sorted(int(name) for name in os.listdir(f"{state}/commits") if name.isdigit())
    for name in (str(commits[-1]), f".{commits[-1]}.crc"):
        os.rename(f"{state}/commits/{name}", f"{root}/archive/{name}")
    run()
    assert days() == [1, 1, 9]
    trips_csv(f"{watch}/trips.csv.gz", YELLOW.column_names, [trip("2021-03-20")])
    for _ in range(2):
        with pytest.raises(Exception, match="no month in the name"):
            run()
    assert days() == [1, 1, 9]


def test_reloading_a_period_without_rows_empties_it(spark):
    root = tempfile.mkdtemp()
    trips = spark.createDataFrame([(m, f"yellow_tripdata_2021-0{m}.parquet") for m in (1, 1, 2)], "fare int, source_file string")
    load_periods(trips, root)
    load_periods(trips.where("false"), root, periods=[(2021, 1)])
    assert [r.month for r in spark.read.parquet(root).collect()] == [2]
    load_periods(trips, root, periods=[(2021, 1)])
    assert sorted(r.month for r in spark.read.parquet(root).collect()) == [1, 1, 2]


def raw_lines(spark, good, bad, name="raw/yellow/2021/03/yellow_tripdata_2021_03-001.csv.gz"):
    header = RAW_HEADERS["yellow"]
    rows = [",".join(header), *(",".join(str(trip().get(c, "")) for c in header) for _ in range(good)), *["broken"] * bad]
    return spark.createDataFrame([(name, i + 1, r) for i, r in enumerate(rows)], "source_file string, line_number long, line string")


def test_reload_leaves_no_rows_of_the_load_before(spark):
    root = tempfile.mkdtemp()
    load = lambda good, bad: backfill(raw_lines(spark, good, bad), f"{root}/lake", f"{root}/rejected", ["yellow"], [2021], [3]).collect()[0]
    count = lambda part: spark.read.parquet(f"{root}/{part}").count()
    for good, bad in ((2, 1), (3, 0), (0, 2), (1, 1)):
        assert tuple(load(good, bad))[3:] == ("loaded", good, bad)
        assert (count("lake"), count("rejected")) == (good, bad)


def test_every_requested_period_has_a_status(spark):
    root = tempfile.mkdtemp()
    lines = raw_lines(spark, 1, 0)
    status = backfill(lines, f"{root}/lake", f"{root}/rejected", years=[2021, 2025], months=[3]).collect()
    assert {(r.service_type, r.year, r.status) for r in status} == {
        ("yellow", 2021, "loaded"), ("yellow", 2025, "missing"), ("green", 2021, "missing"), ("green", 2025, "missing"),
    }
    status = backfill(lines, f"{root}/lake", f"{root}/rejected", services=["yellow", "green"], months=[3]).collect()
    assert {(r.service_type, r.year, r.status) for r in status} == {("yellow", 2021, "loaded"), ("green", 2021, "missing")}


def test_only_one_service_goes_to_the_table(spark):
    root = tempfile.mkdtemp()
    rows = spark.createDataFrame([("yellow", 1.0), ("green", None), ("yellow", None)], "service_type string, passenger_count double")
    rows.selectExpr("*", "2021 AS year", "3 AS month").write.partitionBy("service_type", "year", "month").parquet(f"{root}/lake")
    rows.limit(0).drop("service_type").write.option("path", f"{root}/table").saveAsTable("one_service_trips")
    lake_to_table(spark, f"{root}/lake", [2021], [3], "one_service_trips")
    assert sorted(r[0] for r in spark.table("one_service_trips").collect()) == [0.0, 1.0]
    spark.sql("DROP TABLE one_service_trips")


class Cut(io.BytesIO):
    headers = {"Content-Length": "10"}


def test_old_attempts_do_not_count_twice_and_a_bad_table_stops_the_job(spark):
    root = tempfile.mkdtemp()
    schema = "service_type string, year int, month int, status string, row_count long, loaded_at timestamp_ntz"
    attempt = lambda day, status: spark.createDataFrame([("yellow", 2021, 1, status, 5, dt.datetime(2022, 1, day))], schema)
    for day, status in ((1, "failed"), (2, "success"), (1, "failed")):
        record_attempts(spark, f"{root}/ledger", f"{root}/status", attempt(day, status))
    row = spark.read.parquet(f"{root}/status").first()
    assert (row.status, row.attempts) == ("success", 2)
    spark.read.parquet(f"{root}/status").withColumnRenamed("attempts", "tries").write.parquet(f"{root}/renamed")
    with pytest.raises(Exception, match="attempts"):
        record_attempts(spark, f"{root}/ledger", f"{root}/renamed", attempt(3, "failed"))
