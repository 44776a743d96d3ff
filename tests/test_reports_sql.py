"""Each table report against its SQL statement, run in DuckDB over the same
tables; exact equality of the row multisets."""

from __future__ import annotations

import os

import pytest

from compare import compare, duckdb_views
from triplake.plans import raw, reports

CASES = [
    ("monthly_revenue", reports.monthly_revenue, reports.MONTHLY_REVENUE_SQL),
    ("harmonized", reports.harmonized, reports.HARMONIZED_SQL),
    ("common_columns", reports.common_columns, reports.COMMON_COLUMNS_UNION_SQL),
    ("service_trip_counts", reports.service_trip_counts, reports.SERVICE_TRIP_COUNTS_SQL),
    ("revenue_with_zones", reports.monthly_revenue_with_zones, reports.MONTHLY_REVENUE_WITH_ZONES_SQL),
    ("borough_monthly_revenue", reports.borough_monthly_revenue, reports.BOROUGH_MONTHLY_REVENUE_SQL),
    ("hourly_zone_revenue", reports.hourly_zone_revenue, reports.HOURLY_ZONE_REVENUE_SQL),
    ("daily_trip_counts", reports.daily_trip_counts, reports.DAILY_TRIP_COUNTS_SQL),
    ("trip_zone_enrichment", reports.trip_zone_enrichment, reports.TRIP_ZONE_ENRICHMENT_SQL),
    ("zone_pair_trip_counts", reports.zone_pair_trip_counts, reports.ZONE_PAIR_TRIP_COUNTS_SQL),
    ("zone_hour_supply_mix", reports.zone_hour_supply_mix, reports.ZONE_HOUR_SUPPLY_MIX_SQL),
    ("zone_monthly_market_share", reports.zone_monthly_market_share, reports.ZONE_MONTHLY_MARKET_SHARE_SQL),
    ("fhvhv_monthly_base_counts", reports.fhvhv_monthly_base_counts, reports.FHVHV_MONTHLY_BASE_COUNTS_SQL),
    ("list_column_sum", reports.list_column_sum, reports.LIST_COLUMN_SUM_SQL),
    ("batch_fare_scoring", reports.batch_fare_scoring, reports.BATCH_FARE_SCORING_SQL),
    ("drop_zero_passenger_trips", reports.drop_zero_passenger_trips, reports.DROP_ZERO_PASSENGER_TRIPS_SQL),
    ("fill_missing_passengers", reports.fill_missing_passenger_counts, reports.FILL_MISSING_PASSENGERS_SQL),
    ("passenger_quality_counts", reports.passenger_quality_counts, reports.PASSENGER_QUALITY_COUNTS_SQL),
    ("load_audit", reports.load_audit, reports.LOAD_AUDIT_SQL),
    ("trip_hour_supply", reports.trip_hour_supply, reports.TRIP_HOUR_SUPPLY_SQL),
    ("trip_demand_context", reports.trip_demand_context, reports.TRIP_DEMAND_CONTEXT_SQL),
    ("numeric_profile", reports.numeric_profile, reports.NUMERIC_PROFILE_SQL),
    ("out_of_period_trips", reports.out_of_period_trips, reports.OUT_OF_PERIOD_TRIPS_SQL),
    ("pending_periods", reports.pending, reports.PENDING_PERIODS_SQL),
    ("period_load_status", reports.period_load_status, reports.PERIOD_LOAD_STATUS_SQL),
    ("raw_file_headers", raw.raw_file_headers_report, raw.RAW_FILE_HEADERS_SQL),
    ("trip_anomalies", reports.trip_anomalies, reports.TRIP_ANOMALIES_SQL),
    ("repeated_trip_rows", reports.repeated_trip_rows, reports.REPEATED_TRIP_ROWS_SQL),
    ("monthly_revenue_sql", reports.monthly_revenue_sql, reports.MONTHLY_REVENUE_SQL),
    ("deduplicated_trips", reports.deduplicated_trips, reports.DEDUPLICATED_TRIPS_SQL),
    ("monthly_tip_share", reports.monthly_tip_share, reports.MONTHLY_TIP_SHARE_SQL),
    ("zone_hour_supply_mix_joined", reports.zone_hour_supply_mix_joined, reports.ZONE_HOUR_SUPPLY_MIX_SQL),
    ("list_column_sum_udf", reports.list_column_sum_udf, reports.LIST_COLUMN_SUM_UDF_SQL),
    ("revenue_year_comparison", reports.revenue_year_comparison, reports.REVENUE_YEAR_COMPARISON_SQL),
    ("zone_pair_travel_times", reports.zone_pair_travel_times, reports.ZONE_PAIR_TRAVEL_TIMES_SQL),
    ("fare_model_fit", reports.fare_model_fit, reports.FARE_MODEL_FIT_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duckdb_views(path)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, tables, name, query, sql):
    path, con = tables
    ok, msg = compare(query(spark, path), con, sql)
    assert ok, msg


def test_bucketed_tables_join_without_a_shuffle(spark, data_root):
    joined = reports.trip_hour_supply(spark, os.path.join(data_root, "sf0.001"))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
