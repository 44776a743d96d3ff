"""Operators checked against an alternative formulation, and the plans they
produce (pruned scans, pushed filters, one exchange, broadcast joins)."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from triplake.operators import market, quality, scoring
from triplake.operators.ledger import load_status, upsert_load_status
from triplake.plans import reports
from triplake.plans.lake import compact, files_per_period, load_periods, scan_periods
from triplake.sources.tables import read_table


def _plan(df) -> str:
    """The executed plan; for an adaptive plan, only its final form."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_supply_mix_join_equals_union(spark, tables_dir):
    feeds = [read_table(spark, tables_dir, t) for t in ("yellow_trips", "green_trips", "fhvhv_trips")]
    a = Counter(tuple(r) for r in market.zone_hour_supply_mix(*feeds).collect())
    b = Counter(tuple(r) for r in market.zone_hour_supply_mix_joined(*feeds).collect())
    assert a == b


def test_udf_list_sum_equals_builtin(spark, tables_dir):
    segments = read_table(spark, tables_dir, "trip_segments")
    builtin = {r.segment_id: r.list_sum for r in scoring.list_column_sum(segments).collect()}
    udf = {r.segment_id: r.s for r in segments.select("segment_id", scoring.list_sum_udf()("list_column").alias("s")).collect()}
    assert builtin == udf


def test_ledger_upsert_equals_full_recompute(spark, tables_dir):
    ledger = read_table(spark, tables_dir, "load_ledger")
    days = sorted(r[0] for r in ledger.select(F.to_date("loaded_at")).distinct().collect())
    status = load_status(ledger.where(F.to_date("loaded_at") == days[0]))
    for day in days[1:]:
        status = upsert_load_status(status, ledger.where(F.to_date("loaded_at") == day)).checkpoint()
    assert Counter(tuple(r) for r in status.collect()) == Counter(tuple(r) for r in load_status(ledger).collect())


def test_lake_period_replace_scan_and_compact(spark, data_root, tmp_root):
    trips = read_table(spark, os.path.join(data_root, "sf0.001"), "yellow_trips")
    root = os.path.join(tmp_root, "lake_ops")
    load_periods(trips, f"{root}/lake", files_per_period=5)
    jan = trips.where(F.col("source_file") == "yellow_tripdata_2021-01.parquet")
    load_periods(jan, f"{root}/lake")
    load_periods(jan.where(F.col("fare_amount") >= 0), f"{root}/lake")
    lake = spark.read.parquet(f"{root}/lake").drop("year", "month")
    expected = trips.where((F.col("source_file") != "yellow_tripdata_2021-01.parquet") | (F.col("fare_amount") >= 0))
    assert Counter(tuple(r) for r in lake.collect()) == Counter(tuple(r) for r in expected.collect())

    scanned = scan_periods(spark, f"{root}/lake", [2021], [1, 2])
    plan = _plan(scanned)
    partition_filters = plan[plan.index("PartitionFilters: ["):].split("]", 1)[0]
    assert "year" in partition_filters and "month" in partition_filters
    assert {r[0] for r in scanned.select("source_file").distinct().collect()} <= {
        "yellow_tripdata_2021-01.parquet", "yellow_tripdata_2021-02.parquet"}

    compact(spark, f"{root}/lake", f"{root}/compacted", max_files=2)
    counts = files_per_period(f"{root}/compacted")
    assert counts and max(counts.values()) <= 2
    assert os.path.exists(f"{root}/compacted/_SUCCESS")
    again = spark.read.parquet(f"{root}/compacted").drop("year", "month")
    assert Counter(tuple(r) for r in again.collect()) == Counter(tuple(r) for r in lake.collect())


def test_revenue_plan_prunes_and_shuffles_once(spark, data_root):
    df = reports.monthly_revenue(spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "airport_fee" not in plan and "source_file" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_enrichment_broadcasts_the_lookup(spark, data_root):
    df = reports.trip_zone_enrichment(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_filters_reach_the_scan(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    zero = reports.drop_zero_passenger_trips(spark, d)
    assert "PushedFilters: [Not(EqualNullSafe(passenger_count,0.0))]" in _plan(zero)
    hourly = reports.hourly_zone_revenue(spark, d, dt.datetime(2021, 1, 1))
    assert "GreaterThanOrEqual(lpep_pickup_datetime" in _plan(hourly)


def test_preview_is_a_top_k(spark, data_root):
    df = reports.trip_preview(spark, os.path.join(data_root, "sf0.001"), 5)
    assert "TakeOrderedAndProject" in _plan(df)


def test_backfill_records_attempts_and_status(spark, data_root, tmp_root):
    from triplake.plans.backfill import backfill_and_record

    lines = read_table(spark, os.path.join(data_root, "sf0.001"), "raw_csv_lines")
    root = os.path.join(tmp_root, "recorded")
    first = dt.datetime(2022, 1, 1, 8)
    backfill_and_record(lines, f"{root}/lake", f"{root}/q", f"{root}/ledger", f"{root}/status", first,
                        services=["yellow", "green"], years=[2021], months=[7, 8])
    backfill_and_record(lines, f"{root}/lake", f"{root}/q", f"{root}/ledger", f"{root}/status", first + dt.timedelta(hours=1),
                        services=["green"], years=[2021], months=[8])
    ledger = spark.read.parquet(f"{root}/ledger")
    status = {(r.service_type, r.month): r for r in spark.read.parquet(f"{root}/status").collect()}
    assert ledger.count() == 5
    assert status[("green", 8)].status == "skipped" and status[("green", 8)].attempts == 2
    assert status[("yellow", 7)].status == "success" and status[("yellow", 7)].attempts == 1
    assert Counter(tuple(r) for r in spark.read.parquet(f"{root}/status").collect()) == Counter(
        tuple(r) for r in load_status(ledger).collect()
    )


def test_pending_periods_window_bounds(spark):
    from triplake.operators.ledger import pending_periods

    now = dt.datetime(2022, 1, 10, 12, 0, 0)
    # Made-up manifest and ledger rows for the test.
    manifest = spark.createDataFrame(
        [("yellow", 2021, m, f"u{m}") for m in (1, 2, 3, 4, 5)] + [("yellow", 2021, 1, "u1"), ("Yellow", 2021, 6, "u6")],
        "service_type string, year int, month int, url string",
    )
    ledger = spark.createDataFrame(
        [
            ("yellow", 2021, 1, "success", 10, dt.datetime(2022, 1, 10, 12, 0, 0)),
            ("yellow", 2021, 2, "success", 10, dt.datetime(2022, 1, 9, 12, 0, 0)),
            ("yellow", 2021, 3, "success", 10, dt.datetime(2022, 1, 9, 12, 0, 1)),
            ("yellow", 2021, 4, "failed", None, dt.datetime(2022, 1, 10, 11, 0, 0)),
            ("yellow", 2021, 5, "success", 10, dt.datetime(2022, 1, 10, 12, 0, 1)),
            ("yellow", 2021, 6, "success", 10, dt.datetime(2022, 1, 10, 11, 0, 0)),
        ],
        "service_type string, year int, month int, status string, row_count bigint, loaded_at timestamp_ntz",
    )
    got = sorted((r.service_type, r.month) for r in pending_periods(manifest, ledger, now).collect())
    assert got == [("Yellow", 6), ("yellow", 2), ("yellow", 4), ("yellow", 5)]


def test_load_status_ties_and_repeats(spark):
    t = dt.datetime(2022, 1, 5, 8, 0, 0)
    # Made-up ledger rows for the test.
    ledger = spark.createDataFrame(
        [
            ("green", 2020, 1, "failed", None, t),
            ("green", 2020, 1, "success", 7, t),
            ("green", 2020, 1, "skipped", 0, t),
            ("green", 2020, 2, "success", 5, t),
            ("green", 2020, 2, "success", 5, t),
            ("green", 2020, 2, "failed", None, t + dt.timedelta(seconds=1)),
            ("green", 2020, 3, "skipped", 0, t),
        ],
        "service_type string, year int, month int, status string, row_count bigint, loaded_at timestamp_ntz",
    )
    got = {r.month: (r.status, r.row_count, r.attempts) for r in load_status(ledger).collect()}
    assert got == {1: ("success", 7, 3), 2: ("failed", None, 2), 3: ("skipped", 0, 1)}


def test_outcomes_become_ledger_attempts(spark):
    from triplake.operators.ledger import attempts_from_outcomes
    from triplake.plans.ingest import period_of_url

    outcomes = spark.createDataFrame(
        [("yellow", 2021, 1, "loaded", 12, 0), ("green", 2021, 8, "missing", None, None), ("green", 2021, 9, "failed", None, None)],
        "service_type string, year int, month int, status string, rows_loaded bigint, rows_rejected bigint",
    )
    at = dt.datetime(2022, 1, 3, 4, 5, 6)
    got = {r.month: (r.status, r.row_count, r.loaded_at) for r in attempts_from_outcomes(outcomes, at).collect()}
    assert got == {1: ("success", 12, at), 8: ("skipped", 0, at), 9: ("failed", None, at)}
    assert period_of_url("https://host/releases/green/green_tripdata_2021-08.csv.gz") == (2021, 8)
    assert period_of_url("https://host/other.csv") == (0, 0)


def test_travel_times_interpolate_and_skip_trips_without_duration(spark):
    rows = [(1, 2, s) for s in (100, 200, 300, 1000, 0, -60)] + [(None, 2, 50)]
    table = spark.createDataFrame(rows, "PULocationID int, DOLocationID int, s int").selectExpr(
        "PULocationID", "DOLocationID", "timestamp_ntz'2021-03-14 01:59:00' AS pickup_datetime",
        "timestamp_ntz'2021-03-14 01:59:00' + make_dt_interval(0, 0, 0, s) AS dropoff_datetime",
    )
    none = table.limit(0)
    named = lambda p: none.withColumnsRenamed({c: f"{p}_{c}" for c in ("pickup_datetime", "dropoff_datetime")})
    got = {r[0]: tuple(r)[1:] for r in market.zone_pair_travel_times(named("tpep"), named("lpep"), table).collect()}
    assert got == {1: pytest.approx((2, 4, 250.0, 790.0)), None: (2, 1, 50.0, 50.0)}


def test_fare_model_fit_without_a_line(spark):
    rows = [("line", 1.0, 5.0), ("line", 3.0, 9.0), ("line", 0.0, 99.0), ("line", None, 9.0), ("flat", 1.0, 5.0), ("flat", 2.0, 5.0)]
    rows += [("point", 0.1, 5.0), ("point", 0.1, 7.0), ("none", -1.0, 5.0)]
    trips = spark.createDataFrame(rows, "service_type string, trip_distance double, fare_amount double")
    got = {r[0]: tuple(r)[1:] for r in scoring.fit_fare_model(trips).collect()}
    assert got["line"] == pytest.approx((2, 3.0, 2.0, 1.0))
    assert got["flat"] == (2, 5.0, 0.0, None)
    assert got["point"] == (2, None, None, None)
    assert got["none"] == (0, None, None, None)


def test_reconciled_loads_compare_copies_of_rows(spark):
    schema = "a int, source_file string"
    lake = spark.createDataFrame([(1, "x"), (1, "x"), (None, "x"), (2, "x"), (5, "z")], schema)
    loaded = spark.createDataFrame([("x", 1), ("x", None), ("x", None), ("x", 2), ("y", 9)], "source_file string, a int")
    got = {tuple(r) for r in quality.reconcile_loads(lake, loaded).collect()}
    assert got == {("x", 4, 4, 1, 1), ("y", 0, 1, 0, 1), ("z", 1, 0, 1, 0)}
