from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import compare, duckdb_views
from triplake.operators.forecast import demand_forecast
from triplake.plans import reports

START, END = dt.datetime(2021, 12, 1), dt.datetime(2021, 12, 8)


def feed(spark, rows):
    return spark.createDataFrame(rows, "PULocationID long, picked string").withColumn("picked", F.col("picked").cast("timestamp_ntz")), "picked"


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_the_usual_count(spark, data_root, size):
    path = os.path.join(data_root, size)
    found = reports.zone_demand_forecast(spark, path).checkpoint()
    error = lambda c: F.sum(F.pow(F.col(c) - F.col("trips"), 2))
    sums = found.agg(error("forecast").alias("forecast"), error("usual").alias("usual"), F.min("forecast").alias("least")).first()
    assert sums["forecast"] < sums["usual"] and sums["least"] >= 0
    ok, msg = compare(found, duckdb_views(path), reports.ZONE_DEMAND_FORECAST_SQL)
    assert ok, msg


def test_every_zone_and_hour_and_no_look_ahead(spark):
    zones = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "LocationID int")
    past = [(1, "2021-11-24 08:15:00"), (1, "2021-11-24 08:15:00"), (2, "2021-11-30 23:59:59"), (None, "2021-11-24 08:00:00"), (9, "2021-11-24 08:00:00"), (1, "2021-11-02 08:00:00")]
    later = [(1, "2021-12-01 08:59:59"), (3, "2021-12-01 00:00:00"), (3, "2021-12-08 00:00:00")]
    run = lambda rows: {(r["zone"], r["hour"]): r for r in demand_forecast([feed(spark, rows)], zones, START, END).collect()}
    without, both = run(past), run(past + later)
    assert len(both) == 3 * 168
    assert {k: r["forecast"] for k, r in both.items()} == {k: r["forecast"] for k, r in without.items()}
    assert both[1, dt.datetime(2021, 12, 1, 8)][2:4] == (1, 0.5)
    assert both[2, dt.datetime(2021, 12, 7, 23)]["forecast"] > 0
    assert sum(r["trips"] for r in both.values()) == 2
    assert {r["forecast"] for (zone, _), r in both.items() if zone == 3} == {0.0}


def test_no_trips_at_all(spark):
    rows = demand_forecast([feed(spark, [])], spark.createDataFrame([(4,)], "LocationID int"), START, END).collect()
    assert len(rows) == 168 and {tuple(r)[2:] for r in rows} == {(0, 0.0, 0.0)}


def test_start_must_be_a_whole_hour(spark):
    with pytest.raises(ValueError):
        demand_forecast([], spark.createDataFrame([(4,)], "LocationID int"), START.replace(minute=5), END)
