"""Hand-written trips with known answers, odd rows included: first and last
second of a month, a refund, all-null sums, a null month, a null zone, an
exact duplicate and a wall-clock time that does not exist in New York."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake.operators.clean import drop_zero_passengers, fill_missing_passengers
from triplake.operators.harmonize import common_columns_union, harmonized_trips
from triplake.operators.profile import numeric_profile, numeric_profile_approx
from triplake.operators.revenue import monthly_revenue, trips_per_service
from triplake.operators.scoring import batch_fare_scoring, list_column_sum
from triplake.schemas import GREEN, YELLOW

D = dt.datetime

# Made-up trips for the test: (service, pickup, zone, passengers, distance, fare, congestion)
GOLDEN = [
    ("yellow", D(2021, 1, 1, 0, 0, 0), 10, 1, 2.0, 10.10, 2.5),
    ("yellow", D(2021, 1, 31, 23, 59, 59), 10, 0, 4.0, 20.20, None),
    ("yellow", D(2021, 2, 1, 0, 0, 0), 10, None, 1.0, -5.00, None),
    ("yellow", None, 10, 1, 1.0, 4.00, 2.5),
    ("green", D(2021, 1, 15, 12, 0, 0), 10, 2, 3.0, 7.50, 0.0),
    ("green", D(2021, 1, 15, 12, 0, 0), 10, 2, 3.0, 7.50, 0.0),
    ("green", D(2021, 3, 14, 2, 30, 0), None, 3, 0.0, 3.00, 2.75),
]


def _feed(spark, spec, rows):
    out = []
    for _, pickup, zone, passengers, distance, fare, congestion in rows:
        values = {name: None for name in spec.column_names}
        values.update(
            {
                spec.pickup: pickup,
                spec.dropoff: pickup,
                "PULocationID": zone,
                "DOLocationID": 1,
                "passenger_count": None if passengers is None else (float(passengers) if spec is YELLOW else passengers),
                "trip_distance": distance,
                "fare_amount": fare,
                "congestion_surcharge": congestion,
                "source_file": f"{spec.name}_tripdata_2021-01.parquet",
            }
        )
        out.append(tuple(values[n] for n in spec.column_names))
    return spark.createDataFrame(out, spec.struct())


@pytest.fixture(scope="module")
def feeds(spark):
    yellow = _feed(spark, YELLOW, [r for r in GOLDEN if r[0] == "yellow"])
    green = _feed(spark, GREEN, [r for r in GOLDEN if r[0] == "green"])
    return yellow, green


def test_monthly_revenue_golden(spark, feeds):
    report = monthly_revenue(harmonized_trips(*feeds))
    got = {
        (r.revenue_zone, r.revenue_month, r.service_type): (
            r.revenue_monthly_fare,
            r.revenue_monthly_congestion_surcharge,
            r.avg_montly_passenger_count,
            r.avg_montly_trip_distance,
        )
        for r in report.collect()
    }
    want = {
        (10, D(2021, 1, 1), "yellow"): (30.30, 2.5, 0.5, 3.0),
        (10, D(2021, 2, 1), "yellow"): (-5.00, None, None, 1.0),
        (10, None, "yellow"): (4.00, 2.5, 1.0, 1.0),
        (10, D(2021, 1, 1), "green"): (15.00, 0.0, 2.0, 3.0),
        (None, D(2021, 3, 1), "green"): (3.00, 2.75, 3.0, 0.0),
    }
    assert got == {key: pytest.approx(values) for key, values in want.items()}
    assert dict(report.dtypes)["revenue_month"] == "timestamp_ntz"


def test_month_cut_ignores_session_time_zone(spark, feeds):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        months = {r.revenue_month for r in monthly_revenue(harmonized_trips(*feeds)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert D(2021, 3, 1) in months and D(2021, 1, 1) in months


def test_service_counts_and_union(spark, feeds):
    trips = harmonized_trips(*feeds)
    assert {r.service_type: r["count"] for r in trips_per_service(trips).collect()} == {"yellow": 4, "green": 3}
    assert trips.count() == feeds[0].count() + feeds[1].count()
    assert dict(trips.dtypes)["passenger_count"] == "double"
    common = common_columns_union(*feeds)
    assert "airport_fee" not in common.columns and "ehail_fee" not in common.columns
    assert common.columns[-2:] == ["source_file", "service_type"]


def test_zero_filter_keeps_missing_and_fill_keeps_rows(spark, feeds):
    trips = harmonized_trips(*feeds)
    kept = drop_zero_passengers(trips)
    assert kept.count() == 6
    assert kept.where(F.col("passenger_count").isNull()).count() == 1
    filled = fill_missing_passengers(trips)
    assert filled.count() == 7
    assert filled.where(F.col("passenger_count") == 0).count() == 2
    assert filled.where(F.col("passenger_count").isNull()).count() == 0


def test_list_sum_edge_cases(spark):
    schema = T.StructType(
        [
            T.StructField("segment_id", T.LongType()),
            T.StructField("service_type", T.StringType()),
            T.StructField("pickup_datetime", T.TimestampNTZType()),
            T.StructField("list_column", T.ArrayType(T.IntegerType())),
        ]
    )
    rows = [(1, "yellow", D(2021, 1, 1, 5), [1, 2]), (2, "green", None, []), (3, "yellow", D(2021, 1, 2), [1, None]), (4, "green", D(2021, 1, 3), None)]
    got = {r.segment_id: (r.list_sum, r.pickup_date) for r in list_column_sum(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: (3, dt.date(2021, 1, 1)), 2: (0, None), 3: (None, dt.date(2021, 1, 2)), 4: (None, dt.date(2021, 1, 3))}


def test_profile_of_known_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    row = numeric_profile(df).collect()[0]
    assert (row["count"], row.mean, row["min"], row["max"]) == (4, 4.0, 1.0, 10.0)
    assert (row.p25, row.p50, row.p75) == (1.75, 2.5, 4.75)
    assert abs(row.std - 4.0824829046386) < 1e-12
    one = numeric_profile(spark.createDataFrame([(5.0,)], "x double")).collect()[0]
    assert one.std is None and one.p50 == 5.0
    approx = numeric_profile_approx(df).collect()[0]
    assert approx.p50 in (2.0, 3.0) and approx["count"] == 4


def test_profile_quartiles_match_pandas_on_many_partitions(spark):
    import numpy as np

    values = np.random.default_rng(7).integers(-50, 50, 5000).astype(float)
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(13)
    row = numeric_profile(df).collect()[0]
    expected = np.quantile(values, [0.25, 0.5, 0.75])
    assert [row.p25, row.p50, row.p75] == pytest.approx(list(expected), abs=1e-12)


def test_scoring_nulls_stay_null(spark, feeds):
    trips = harmonized_trips(*feeds).withColumn(
        "trip_distance", F.when(F.col("fare_amount") == 4.0, None).otherwise(F.col("trip_distance"))
    )
    rows = batch_fare_scoring(trips, 3.0, 2.5).collect()
    nulls = [r for r in rows if r.trip_distance is None]
    assert len(nulls) == 1 and nulls[0].predicted_fare is None and nulls[0].residual is None
    some = [r for r in rows if r.trip_distance == 2.0][0]
    assert some.predicted_fare == 3.0 + 2.5 * 2.0 and some.residual == 10.10 - 8.0


def test_time_filters_ignore_session_time_zone(spark, data_root):
    import os

    from triplake.plans import reports

    d = os.path.join(data_root, "sf0.001")
    start = D(2021, 3, 14, 2, 0, 0)
    base_hourly = sorted(tuple(r) for r in reports.hourly_zone_revenue(spark, d, start).collect())
    base_pending = sorted(tuple(r) for r in reports.pending(spark, d).collect())
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(tuple(r) for r in reports.hourly_zone_revenue(spark, d, start).collect()) == base_hourly
        assert sorted(tuple(r) for r in reports.pending(spark, d).collect()) == base_pending
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_fine_and_large_values_are_not_rounded(spark):
    rows = spark.createDataFrame([(0.004,), (0.004,), (0.004,), (None,)], "x double")
    profile = numeric_profile(rows).first()
    assert profile["mean"] == pytest.approx(0.004) and profile["std"] == pytest.approx(0, abs=1e-12)
    large = numeric_profile(spark.createDataFrame([(4e7,), (5e12,)], "x double")).first()
    assert large["mean"] == pytest.approx(2.50002e12) and large["std"] == pytest.approx(3.5355056e12, rel=1e-6)


def test_profile_quartiles_with_a_hot_value(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    # Made-up values for the test: one value holds a third of all rows.
    values = np.concatenate([np.full(4000, 7.25), rng.normal(20, 9, 8000).round(2)])
    rng.shuffle(values)
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(17)
    row = numeric_profile(df).collect()[0]
    assert [row.p25, row.p50, row.p75] == pytest.approx(list(np.quantile(values, [0.25, 0.5, 0.75])), abs=1e-9)
    assert row["count"] == len(values) and row["min"] == values.min() and row["max"] == values.max()


def test_profile_narrows_down_in_several_reads(spark):
    import numpy as np

    rng = np.random.default_rng(5)
    # Made-up columns for the test: fine values, a few frequent ones that border on each other, and odd numbers.
    fine, few = rng.normal(0, 1e6, 30_001), rng.choice([1.0, 2.0, 3.0, 4.0], 30_001, p=[0.25, 0.25, 0.3, 0.2])
    odd = [float("nan") if k % 3 == 0 else float("inf") if k % 3 == 1 else None for k in range(30_001)]
    df = spark.createDataFrame(list(zip(fine.tolist(), few.tolist(), odd)), "fine double, few double, odd double").repartition(9)
    rows = {r.column_name: r for r in numeric_profile(df, size=32).collect()}
    for name, values in (("fine", fine), ("few", few)):
        assert [rows[name][c] for c in ("p25", "p50", "p75")] == pytest.approx(np.quantile(values, [0.25, 0.5, 0.75]).tolist(), rel=1e-12)
    assert rows["odd"].p25 == float("inf") and np.isnan(rows["odd"].p75)
