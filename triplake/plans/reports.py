"""Reports over the trip tables of one folder (``{dir}/{table}.parquet``).

Each function takes a session and the folder holding the tables and returns
the report as a lazy DataFrame; nothing runs until the caller acts on it.
The ``*_SQL`` constants state the same reports in plain SQL over views named
after the tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from triplake.operators import enrich, forecast, market, quality, revenue, scoring
from triplake.operators import profile as profiles
from triplake.operators.clean import drop_zero_passengers, fill_missing_passengers
from triplake.operators.harmonize import common_columns_union, harmonized_trips
from triplake.operators.ledger import pending_periods, record_attempts
from triplake.functions.columns import hour_start
from triplake.schemas import GREEN, YELLOW
from triplake.session import fresh_dir
from triplake.sinks.tables import write_bucketed
from triplake.sources.tables import read_table


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return harmonized_trips(read_table(spark, tables_dir, "yellow_trips"), read_table(spark, tables_dir, "green_trips"))


# The harmonised trip union in SQL, shared by the statements below.
HARMONIZED_TRIPS_SQL = """
SELECT VendorID, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, CAST(RatecodeID AS DOUBLE) AS RatecodeID, PULocationID, DOLocationID,
       CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount, payment_type, congestion_surcharge,
       'yellow' AS service_type
FROM yellow_trips
UNION ALL
SELECT VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
       store_and_fwd_flag, CAST(RatecodeID AS DOUBLE), PULocationID, DOLocationID,
       CAST(passenger_count AS DOUBLE), trip_distance, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount, payment_type, congestion_surcharge,
       'green'
FROM green_trips
"""


MONTHLY_REVENUE_SQL = f"""
WITH trips AS ({HARMONIZED_TRIPS_SQL})
SELECT PULocationID AS revenue_zone,
       CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month,
       service_type,
       {", ".join(f"SUM({src}) AS {dst}" for src, dst in revenue.REVENUE_SUMS)},
       {", ".join(f"AVG({src}) AS {dst}" for src, dst in revenue.REVENUE_MEANS)}
FROM trips
GROUP BY 1, 2, 3
"""

HARMONIZED_SQL = HARMONIZED_TRIPS_SQL

COMMON_COLUMNS_UNION_SQL = """
SELECT VendorID, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, PULocationID, DOLocationID, CAST(RatecodeID AS DOUBLE) AS RatecodeID,
       CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance, payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       source_file, 'yellow' AS service_type
FROM yellow_trips
UNION ALL
SELECT VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
       store_and_fwd_flag, PULocationID, DOLocationID, CAST(RatecodeID AS DOUBLE),
       CAST(passenger_count AS DOUBLE), trip_distance, payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       source_file, 'green'
FROM green_trips
"""

SERVICE_TRIP_COUNTS_SQL = f"""
WITH trips AS ({HARMONIZED_TRIPS_SQL})
SELECT service_type, COUNT(*) AS count FROM trips GROUP BY 1
"""

MONTHLY_REVENUE_WITH_ZONES_SQL = f"""
WITH report AS ({MONTHLY_REVENUE_SQL})
SELECT r.*, z.Borough, z.Zone, z.service_zone
FROM report r LEFT JOIN taxi_zones z ON r.revenue_zone = z.LocationID
"""

BOROUGH_MONTHLY_REVENUE_SQL = f"""
WITH trips AS ({HARMONIZED_TRIPS_SQL})
SELECT z.Borough AS borough,
       CAST(date_trunc('month', t.pickup_datetime) AS TIMESTAMP) AS month,
       t.service_type,
       COUNT(*) AS trips,
       SUM(t.fare_amount) AS fare,
       SUM(t.total_amount) AS total
FROM trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY 1, 2, 3
"""

HOURLY_ZONE_REVENUE_SQL = f"""
SELECT CAST(date_trunc('hour', lpep_pickup_datetime) AS TIMESTAMP) AS hour,
       PULocationID AS zone,
       SUM(total_amount) AS amount,
       COUNT(*) AS number_records
FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00'
GROUP BY 1, 2
"""

DAILY_TRIP_COUNTS_SQL = f"""
WITH trips AS ({HARMONIZED_TRIPS_SQL})
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, service_type,
       COUNT(*) AS trips, SUM(total_amount) AS total_amount_sum
FROM trips GROUP BY 1, 2
"""

TRIP_ZONE_ENRICHMENT_SQL = f"""
WITH trips AS ({HARMONIZED_TRIPS_SQL})
SELECT t.service_type, t.pickup_datetime, t.PULocationID, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone,
       t.DOLocationID, dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone, t.total_amount
FROM trips t
LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
"""

ZONE_PAIR_TRIP_COUNTS_SQL = f"""
WITH trips AS ({HARMONIZED_TRIPS_SQL}),
pairs AS (
  SELECT PULocationID, DOLocationID, COUNT(*) AS trips,
         SUM(total_amount) AS total_amount_sum,
         AVG(trip_distance) AS avg_trip_distance
  FROM trips GROUP BY 1, 2)
SELECT p.PULocationID, p.DOLocationID, pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone,
       p.trips, p.total_amount_sum, p.avg_trip_distance
FROM pairs p
LEFT JOIN taxi_zones pz ON p.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON p.DOLocationID = dz.LocationID
"""

_TAGGED_PICKUPS_SQL = """
SELECT PULocationID, tpep_pickup_datetime AS ts, 'yellow' AS src FROM yellow_trips
UNION ALL SELECT PULocationID, lpep_pickup_datetime, 'green' FROM green_trips
UNION ALL SELECT PULocationID, pickup_datetime, 'fhvhv' FROM fhvhv_trips
"""

ZONE_HOUR_SUPPLY_MIX_SQL = f"""
WITH p AS ({_TAGGED_PICKUPS_SQL}),
c AS (
  SELECT PULocationID, CAST(date_trunc('hour', ts) AS TIMESTAMP) AS hour,
         CAST(COUNT(*) FILTER (WHERE src <> 'fhvhv') AS BIGINT) AS taxi_trips,
         CAST(COUNT(*) FILTER (WHERE src = 'fhvhv') AS BIGINT) AS fhvhv_trips
  FROM p GROUP BY 1, 2)
SELECT *, CAST(fhvhv_trips AS DOUBLE) / CAST(taxi_trips + fhvhv_trips AS DOUBLE) AS fhvhv_share FROM c
"""

ZONE_MONTHLY_MARKET_SHARE_SQL = f"""
WITH p AS ({_TAGGED_PICKUPS_SQL}),
c AS (
  SELECT PULocationID, CAST(date_trunc('month', ts) AS TIMESTAMP) AS month,
         CAST(COUNT(*) FILTER (WHERE src = 'yellow') AS BIGINT) AS yellow_count,
         CAST(COUNT(*) FILTER (WHERE src = 'green') AS BIGINT) AS green_count,
         CAST(COUNT(*) FILTER (WHERE src = 'fhvhv') AS BIGINT) AS fhvhv_count
  FROM p GROUP BY 1, 2)
SELECT *, yellow_count / CAST(yellow_count + green_count + fhvhv_count AS DOUBLE) AS yellow_share,
       green_count / CAST(yellow_count + green_count + fhvhv_count AS DOUBLE) AS green_share,
       fhvhv_count / CAST(yellow_count + green_count + fhvhv_count AS DOUBLE) AS fhvhv_share
FROM c
"""

FHVHV_MONTHLY_BASE_COUNTS_SQL = """
SELECT dispatching_base_num, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS month,
       COUNT(*) AS trips, CAST(COUNT(*) FILTER (WHERE SR_Flag = 1) AS BIGINT) AS shared_requests
FROM fhvhv_trips GROUP BY 1, 2
"""

LIST_COLUMN_SUM_SQL = """
SELECT segment_id,
       CASE WHEN list_column IS NULL OR list_count(list_column) <> len(list_column) THEN NULL
            ELSE CAST(COALESCE(list_sum(list_column), 0) AS INTEGER) END AS list_sum,
       CAST(pickup_datetime AS DATE) AS pickup_date
FROM trip_segments
"""

# Parameters of the fixed linear fare model used by the scoring report.
FARE_MODEL_A = 3.0
FARE_MODEL_B = 2.5

BATCH_FARE_SCORING_SQL = f"""
WITH trips AS ({HARMONIZED_TRIPS_SQL})
SELECT service_type, pickup_datetime, PULocationID, trip_distance, fare_amount,
       CAST({FARE_MODEL_A} AS DOUBLE) + CAST({FARE_MODEL_B} AS DOUBLE) * trip_distance AS predicted_fare,
       fare_amount - (CAST({FARE_MODEL_A} AS DOUBLE) + CAST({FARE_MODEL_B} AS DOUBLE) * trip_distance) AS residual
FROM trips
"""

DROP_ZERO_PASSENGER_TRIPS_SQL = """
SELECT * FROM yellow_trips WHERE passenger_count IS DISTINCT FROM 0
"""

FILL_MISSING_PASSENGERS_SQL = """
SELECT * REPLACE (COALESCE(passenger_count, 0.0) AS passenger_count) FROM yellow_trips
"""

PASSENGER_QUALITY_COUNTS_SQL = """
WITH t AS (
  SELECT 'yellow' AS service_type, source_file, CAST(passenger_count AS DOUBLE) AS p FROM yellow_trips
  UNION ALL SELECT 'green', source_file, CAST(passenger_count AS DOUBLE) FROM green_trips)
SELECT service_type, source_file, COUNT(*) AS trips,
       CAST(COUNT(*) FILTER (WHERE p IS NULL) AS BIGINT) AS missing_passengers,
       CAST(COUNT(*) FILTER (WHERE p = 0) AS BIGINT) AS zero_passengers
FROM t GROUP BY 1, 2
"""

OUT_OF_PERIOD_TRIPS_SQL = """
WITH t AS (
  SELECT 'yellow' AS service_type, source_file, tpep_pickup_datetime AS ts FROM yellow_trips
  UNION ALL SELECT 'green', source_file, lpep_pickup_datetime FROM green_trips),
m AS (
  SELECT service_type, source_file,
         make_date(CAST(regexp_extract(source_file, '_tripdata_(\\d{4})[-_](\\d{2})', 1) AS INTEGER),
                   CAST(regexp_extract(source_file, '_tripdata_(\\d{4})[-_](\\d{2})', 2) AS INTEGER), 1) AS file_month,
         CAST(date_trunc('month', ts) AS TIMESTAMP) AS pickup_month
  FROM t)
SELECT service_type, source_file, file_month, pickup_month, COUNT(*) AS trips
FROM m
WHERE pickup_month IS NULL OR pickup_month <> CAST(file_month AS TIMESTAMP)
GROUP BY 1, 2, 3, 4
"""

# Default "now" of the pending-periods report: inside the ledger's loads.
PENDING_NOW = dt.datetime(2022, 1, 10, 12, 0, 0)

PENDING_PERIODS_SQL = """
SELECT DISTINCT m.service_type, m.year, m.month, m.url
FROM period_manifest m
WHERE NOT EXISTS (
  SELECT 1 FROM load_ledger l
  WHERE l.service_type = m.service_type AND l.year = m.year AND l.month = m.month
    AND l.status = 'success'
    AND l.loaded_at > TIMESTAMP '2022-01-10 12:00:00' - INTERVAL 1 DAY
    AND l.loaded_at <= TIMESTAMP '2022-01-10 12:00:00')
"""

PERIOD_LOAD_STATUS_SQL = """
WITH d AS (SELECT DISTINCT service_type, year, month, status, row_count, CAST(loaded_at AS TIMESTAMP) AS loaded_at
           FROM load_ledger),
r AS (
  SELECT *, row_number() OVER (
      PARTITION BY service_type, year, month
      ORDER BY loaded_at DESC,
               CASE status WHEN 'success' THEN 3 WHEN 'failed' THEN 2 WHEN 'skipped' THEN 1 ELSE 0 END DESC,
               COALESCE(row_count, -1) DESC) AS rn,
    COUNT(*) OVER (PARTITION BY service_type, year, month) AS attempts
  FROM d)
SELECT service_type, year, month, status, row_count, loaded_at, attempts FROM r WHERE rn = 1
"""

LOAD_AUDIT_SQL = """
WITH c AS (SELECT source_file, COUNT(*) AS row_count FROM yellow_trips GROUP BY 1),
cols AS (
  SELECT * FROM (VALUES
    (1, 'VendorID', 'int'), (2, 'tpep_pickup_datetime', 'timestamp_ntz'),
    (3, 'tpep_dropoff_datetime', 'timestamp_ntz'), (4, 'passenger_count', 'double'),
    (5, 'trip_distance', 'double'), (6, 'RatecodeID', 'double'), (7, 'store_and_fwd_flag', 'string'),
    (8, 'PULocationID', 'int'), (9, 'DOLocationID', 'int'), (10, 'payment_type', 'int'),
    (11, 'fare_amount', 'double'), (12, 'extra', 'double'), (13, 'mta_tax', 'double'),
    (14, 'tip_amount', 'double'), (15, 'tolls_amount', 'double'), (16, 'improvement_surcharge', 'double'),
    (17, 'total_amount', 'double'), (18, 'congestion_surcharge', 'double'), (19, 'airport_fee', 'double'),
    (20, 'source_file', 'string')) AS v(position, column_name, data_type))
SELECT c.source_file, cols.position, cols.column_name, cols.data_type, c.row_count
FROM c, cols
"""

YELLOW_NUMERIC_COLUMNS = [
    "VendorID", "passenger_count", "trip_distance", "RatecodeID", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
]


def _profile_sql_one(c: str) -> str:
    return f"""
SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG({c}) AS mean, stddev_samp({c}) AS std,
       CAST(MIN({c}) AS DOUBLE) AS min,
       quantile_cont(CAST({c} AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST({c} AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST({c} AS DOUBLE), 0.75) AS p75,
       CAST(MAX({c}) AS DOUBLE) AS max
FROM yellow_trips"""


NUMERIC_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql_one(c) for c in YELLOW_NUMERIC_COLUMNS)


# ---------------------------------------------------------------- reports


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per pickup zone and service from the yellow and green tables."""
    return revenue.monthly_revenue(_trips(spark, tables_dir))


def harmonized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow and green trips in the shared schema, tagged by service."""
    return _trips(spark, tables_dir)


def common_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow and green trips over exactly the columns both feeds share."""
    return common_columns_union(read_table(spark, tables_dir, "yellow_trips"), read_table(spark, tables_dir, "green_trips"))


def service_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per service after harmonising and uniting both feeds."""
    return revenue.trips_per_service(_trips(spark, tables_dir))


def monthly_revenue_with_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly revenue report with the pickup zone's borough and names."""
    return enrich.revenue_with_zones(monthly_revenue(spark, tables_dir), read_table(spark, tables_dir, "taxi_zones"))


def borough_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, fares and totals per pickup borough, month and service."""
    return enrich.borough_monthly_revenue(_trips(spark, tables_dir), read_table(spark, tables_dir, "taxi_zones"))


def hourly_zone_revenue(spark: SparkSession, tables_dir: str, start: dt.datetime = revenue.DEFAULT_HOURLY_START) -> DataFrame:
    """Green revenue and trip count per pickup hour and zone from ``start`` on."""
    return revenue.hourly_zone_revenue(read_table(spark, tables_dir, "green_trips"), "lpep_pickup_datetime", start)


def daily_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and total charged per pickup date and service."""
    return revenue.daily_trip_counts(_trips(spark, tables_dir))


def trip_zone_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every harmonised trip with pickup and dropoff borough and zone names."""
    return enrich.trip_zone_enrichment(_trips(spark, tables_dir), read_table(spark, tables_dir, "taxi_zones"))


def zone_pair_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and mean distance per pickup-dropoff zone pair, named."""
    return enrich.zone_pair_trip_counts(_trips(spark, tables_dir), read_table(spark, tables_dir, "taxi_zones"))


def _three_feeds(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "yellow_trips"),
        read_table(spark, tables_dir, "green_trips"),
        read_table(spark, tables_dir, "fhvhv_trips"),
    )


def zone_hour_supply_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxi versus for-hire trips per pickup zone and hour."""
    return market.zone_hour_supply_mix(*_three_feeds(spark, tables_dir))


def zone_monthly_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trips per pickup zone for each service, with shares."""
    return market.zone_monthly_market_share(*_three_feeds(spark, tables_dir))


def fhvhv_monthly_base_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For-hire trips and shared-ride requests per dispatching base and month."""
    return market.fhvhv_monthly_base_counts(read_table(spark, tables_dir, "fhvhv_trips"))


def list_column_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of each segment's meter increments and its pickup date."""
    return scoring.list_column_sum(read_table(spark, tables_dir, "trip_segments"))


def batch_fare_scoring(spark: SparkSession, tables_dir: str, a: float = FARE_MODEL_A, b: float = FARE_MODEL_B) -> DataFrame:
    """Every harmonised trip scored with the linear fare model in Arrow batches."""
    return scoring.batch_fare_scoring(_trips(spark, tables_dir), a, b)


def drop_zero_passenger_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow trips without zero-passenger rows (lazy; the audited job is in ``trip_tables``)."""
    return drop_zero_passengers(read_table(spark, tables_dir, "yellow_trips"))


def fill_missing_passenger_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow trips with missing passenger counts set to 0 (lazy; see ``trip_tables``)."""
    return fill_missing_passengers(read_table(spark, tables_dir, "yellow_trips"))


def passenger_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, missing and zero passenger counts per service and source file."""
    return quality.passenger_quality_counts(
        {"yellow": read_table(spark, tables_dir, "yellow_trips"), "green": read_table(spark, tables_dir, "green_trips")}
    )


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and column types per loaded yellow file."""
    return quality.load_audit(read_table(spark, tables_dir, "yellow_trips"))


def numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact profile of every numeric yellow column."""
    return profiles.numeric_profile(read_table(spark, tables_dir, "yellow_trips"))


def numeric_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every numeric yellow column with approximate quartiles."""
    return profiles.numeric_profile_approx(read_table(spark, tables_dir, "yellow_trips"))


def out_of_period_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose pickup month differs from their file's month."""
    return quality.out_of_period_trips(
        {
            "yellow": (read_table(spark, tables_dir, "yellow_trips"), "tpep_pickup_datetime"),
            "green": (read_table(spark, tables_dir, "green_trips"), "lpep_pickup_datetime"),
        }
    )


def trip_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` earliest harmonised trips by pickup time, nulls last.

    ``orderBy(...).limit(n)`` plans as a top-k: every task keeps only its own
    ``n`` earliest rows, so the final merge sees at most ``n`` rows per task.
    """
    from pyspark.sql import functions as F

    return _trips(spark, tables_dir).orderBy(F.col("pickup_datetime").asc_nulls_last()).limit(n)


def pending(spark: SparkSession, tables_dir: str, now: dt.datetime = PENDING_NOW) -> DataFrame:
    """Manifest periods still to load at ``now`` (no success within a day)."""
    return pending_periods(read_table(spark, tables_dir, "period_manifest"), read_table(spark, tables_dir, "load_ledger"), now)


def period_load_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest load outcome and attempt count per period, from a status table that the
    ledger's attempts were recorded in."""
    root = fresh_dir(spark, "period_load_status")
    record_attempts(spark, f"{root}/ledger", f"{root}/status", read_table(spark, tables_dir, "load_ledger"))
    return spark.read.parquet(f"{root}/status")


def trip_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of implausible trips per service and source file."""
    return quality.trip_anomalies(
        {
            "yellow": (read_table(spark, tables_dir, "yellow_trips"), "tpep_pickup_datetime", "tpep_dropoff_datetime"),
            "green": (read_table(spark, tables_dir, "green_trips"), "lpep_pickup_datetime", "lpep_dropoff_datetime"),
        }
    )


def repeated_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows per service and source file."""
    return quality.repeated_rows(
        {"yellow": read_table(spark, tables_dir, "yellow_trips"), "green": read_table(spark, tables_dir, "green_trips")}
    )


TRIP_ANOMALIES_SQL = """
WITH t AS (
  SELECT 'yellow' AS service_type, source_file, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
         trip_distance AS distance, total_amount AS total FROM yellow_trips
  UNION ALL
  SELECT 'green', source_file, lpep_pickup_datetime, lpep_dropoff_datetime, trip_distance, total_amount FROM green_trips)
SELECT service_type, source_file, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE dropoff <= pickup) AS dropoff_not_after_pickup,
       COUNT(*) FILTER (WHERE dropoff > pickup + INTERVAL 1 DAY) AS longer_than_a_day,
       COUNT(*) FILTER (WHERE distance = 0) AS zero_distance,
       COUNT(*) FILTER (WHERE distance > 500.0) AS long_distance,
       COUNT(*) FILTER (WHERE total < 0) AS refunds,
       COUNT(*) FILTER (WHERE year(pickup) < 2019 OR year(pickup) > 2022) AS outside_years
FROM t GROUP BY 1, 2
"""

REPEATED_TRIP_ROWS_SQL = """
WITH y AS (SELECT source_file, COUNT(*) AS c FROM yellow_trips GROUP BY ALL_COLUMNS_Y),
g AS (SELECT source_file, COUNT(*) AS c FROM green_trips GROUP BY ALL_COLUMNS_G)
SELECT 'yellow' AS service_type, source_file, CAST(SUM(c) AS BIGINT) AS trips,
       CAST(SUM(CASE WHEN c > 1 THEN c - 1 ELSE 0 END) AS BIGINT) AS repeated_rows,
       COUNT(*) FILTER (WHERE c > 1) AS distinct_repeated
FROM y GROUP BY source_file
UNION ALL
SELECT 'green', source_file, CAST(SUM(c) AS BIGINT),
       CAST(SUM(CASE WHEN c > 1 THEN c - 1 ELSE 0 END) AS BIGINT),
       COUNT(*) FILTER (WHERE c > 1)
FROM g GROUP BY source_file
""".replace("ALL_COLUMNS_Y", ", ".join(YELLOW.column_names)).replace("ALL_COLUMNS_G", ", ".join(GREEN.column_names))


def monthly_revenue_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly revenue report through a temporary view and Spark SQL."""
    return revenue.monthly_revenue_sql(_trips(spark, tables_dir))


def deduplicated_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harmonised trips with exact repeats within a file kept once, with the
    file each trip came from."""
    from triplake.operators.harmonize import harmonize_feed, union_feeds

    return union_feeds(
        [
            harmonize_feed(quality.deduplicated(read_table(spark, tables_dir, "yellow_trips")), YELLOW, keep=["source_file"]),
            harmonize_feed(quality.deduplicated(read_table(spark, tables_dir, "green_trips")), GREEN, keep=["source_file"]),
        ]
    )


def monthly_tip_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tips against fares per service, pickup month and payment type."""
    return revenue.monthly_tip_share(_trips(spark, tables_dir))


DEDUPLICATED_TRIPS_SQL = f"""
WITH y AS (SELECT DISTINCT * FROM yellow_trips), g AS (SELECT DISTINCT * FROM green_trips)
{HARMONIZED_TRIPS_SQL.replace("FROM yellow_trips", "FROM y").replace("FROM green_trips", "FROM g").replace("'yellow' AS service_type", "'yellow' AS service_type, source_file").replace("'green'", "'green', source_file")}
"""

MONTHLY_TIP_SHARE_SQL = f"""
WITH trips AS ({HARMONIZED_TRIPS_SQL}),
c AS (
  SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS month, payment_type,
         COUNT(*) AS trips, SUM(fare_amount) AS fare, SUM(tip_amount) AS tips
  FROM trips GROUP BY 1, 2, 3)
SELECT *, CASE WHEN fare <> 0 THEN tips / fare END AS tip_share FROM c
"""


def zone_hour_supply_mix_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxi versus for-hire trips per zone and hour, as a sort-merge join of both counts."""
    return market.zone_hour_supply_mix_joined(*_three_feeds(spark, tables_dir))


def list_column_sum_udf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each segment's increments summed by a Python function in Arrow batches."""
    segments = read_table(spark, tables_dir, "trip_segments")
    return segments.select("segment_id", scoring.list_sum_udf()("list_column").alias("list_sum"))


LIST_COLUMN_SUM_UDF_SQL = f"SELECT segment_id, list_sum FROM ({LIST_COLUMN_SUM_SQL})"


def revenue_year_comparison(spark: SparkSession, tables_dir: str, year: int = 2021) -> DataFrame:
    """Trips and revenue per zone, month and service against the year before."""
    return revenue.year_comparison(_trips(spark, tables_dir), year)


REVENUE_YEAR_COMPARISON_SQL = f"""
WITH trips AS ({HARMONIZED_TRIPS_SQL}),
c AS (
  SELECT PULocationID AS revenue_zone, CAST(month(pickup_datetime) AS INTEGER) AS month, service_type,
         COUNT(*) FILTER (WHERE year(pickup_datetime) = 2020) AS trips_before,
         COUNT(*) FILTER (WHERE year(pickup_datetime) = 2021) AS trips_after,
         SUM(total_amount) FILTER (WHERE year(pickup_datetime) = 2020) AS total_before,
         SUM(total_amount) FILTER (WHERE year(pickup_datetime) = 2021) AS total_after
  FROM trips WHERE year(pickup_datetime) IN (2020, 2021) GROUP BY 1, 2, 3)
SELECT *, CASE WHEN total_before <> 0 THEN total_after / total_before END AS total_ratio FROM c
"""


def zone_pair_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical and slow travel times between zones over all taxi and for-hire trips."""
    return market.zone_pair_travel_times(*_three_feeds(spark, tables_dir))


ZONE_PAIR_TRAVEL_TIMES_SQL = """
WITH t AS (
  SELECT PULocationID, DOLocationID, tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM yellow_trips
  UNION ALL SELECT PULocationID, DOLocationID, lpep_pickup_datetime, lpep_dropoff_datetime FROM green_trips
  UNION ALL SELECT PULocationID, DOLocationID, pickup_datetime, dropoff_datetime FROM fhvhv_trips),
s AS (SELECT PULocationID, DOLocationID, epoch(b) - epoch(a) AS seconds FROM t WHERE b > a)
SELECT PULocationID, DOLocationID, COUNT(*) AS trips,
       quantile_cont(CAST(seconds AS DOUBLE), 0.5) AS median_seconds,
       quantile_cont(CAST(seconds AS DOUBLE), 0.9) AS p90_seconds
FROM s GROUP BY 1, 2
"""


def fare_model_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The linear fare model of each service, fitted on all its plausible trips."""
    return scoring.fit_fare_model(_trips(spark, tables_dir))


FARE_MODEL_FIT_SQL = f"""
WITH trips AS ({HARMONIZED_TRIPS_SQL}),
u AS (
  SELECT service_type, trip_distance > 0 AND trip_distance <= 500 AND fare_amount > 0 AS used, trip_distance AS x, fare_amount AS y
  FROM trips)
SELECT service_type, COUNT(*) FILTER (WHERE used) AS trips,
       regr_intercept(y, x) FILTER (WHERE used) AS a, regr_slope(y, x) FILTER (WHERE used) AS b,
       regr_r2(y, x) FILTER (WHERE used) AS r2
FROM u GROUP BY 1
"""


CONTEXT_COLUMNS = ["service_type", "pickup_datetime", "PULocationID", "DOLocationID", "trip_distance", "fare_amount", "tip_amount", "taxi_pickups", "fhvhv_pickups", "taxi_dropoffs"]


def trip_demand_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every taxi trip with the pickups and freed cabs in its zone during the hour before."""
    return market.demand_context(_trips(spark, tables_dir), read_table(spark, tables_dir, "fhvhv_trips")).select(*CONTEXT_COLUMNS)


TRIP_DEMAND_CONTEXT_SQL = """
WITH trips AS (
    SELECT 'yellow' AS service_type, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
           PULocationID, DOLocationID, trip_distance, fare_amount, tip_amount FROM yellow_trips
    UNION ALL
    SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance, fare_amount, tip_amount FROM green_trips),
events AS (
    SELECT *, PULocationID AS zone, pickup_datetime AS t, true AS own, 1 AS p, 0 AS f, 0 AS d FROM trips
    UNION ALL BY NAME
    SELECT PULocationID AS zone, pickup_datetime AS t, false AS own, 0 AS p, 1 AS f, 0 AS d FROM fhvhv_trips
    UNION ALL BY NAME
    SELECT DOLocationID AS zone, dropoff_datetime AS t, false AS own, 0 AS p, 0 AS f, 1 AS d FROM trips),
counted AS (
    SELECT *, sum(p) OVER w AS a, sum(f) OVER w AS b, sum(d) OVER w AS c FROM events
    WINDOW w AS (PARTITION BY zone ORDER BY t RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
SELECT service_type, pickup_datetime, PULocationID, DOLocationID, trip_distance, fare_amount, tip_amount,
       CASE WHEN zone IS NOT NULL THEN CAST(COALESCE(a, 0) AS BIGINT) END AS taxi_pickups,
       CASE WHEN zone IS NOT NULL THEN CAST(COALESCE(b, 0) AS BIGINT) END AS fhvhv_pickups,
       CASE WHEN zone IS NOT NULL THEN CAST(COALESCE(c, 0) AS BIGINT) END AS taxi_dropoffs
FROM counted WHERE own
"""


SUPPLY_COLUMNS = ["service_type", "pickup_datetime", "PULocationID", "hour", "total_amount", "taxi_trips", "fhvhv_trips", "fhvhv_share"]


def trip_hour_supply(spark: SparkSession, tables_dir: str, buckets: int = 16) -> DataFrame:
    """Every taxi trip with the taxi and for-hire trips of its pickup zone and hour, joined from two bucketed tables."""
    root, name = fresh_dir(spark, "trip_hour_supply"), f"supply_{uuid.uuid4().hex[:8]}"
    trips = _trips(spark, tables_dir).withColumn("hour", hour_start("pickup_datetime"))
    tables = {"trips": trips, "mix": market.zone_hour_supply_mix(*_three_feeds(spark, tables_dir))}
    for part, rows in tables.items():
        write_bucketed(rows, f"{name}_{part}", market.SUPPLY_KEYS, buckets, f"{root}/{part}")
    return market.trips_with_supply(spark.table(f"{name}_trips"), spark.table(f"{name}_mix")).select(*SUPPLY_COLUMNS)


TRIP_HOUR_SUPPLY_SQL = """
WITH taxi AS (
    SELECT 'yellow' AS service_type, tpep_pickup_datetime AS pickup_datetime, PULocationID, total_amount FROM yellow_trips
    UNION ALL SELECT 'green', lpep_pickup_datetime, PULocationID, total_amount FROM green_trips),
taxis AS (SELECT PULocationID, date_trunc('hour', pickup_datetime) AS hour, count(*) AS n FROM taxi GROUP BY ALL),
hired AS (SELECT PULocationID, date_trunc('hour', pickup_datetime) AS hour, count(*) AS n FROM fhvhv_trips GROUP BY ALL)
SELECT t.service_type, t.pickup_datetime, t.PULocationID, date_trunc('hour', t.pickup_datetime) AS hour, t.total_amount,
       a.n AS taxi_trips, CASE WHEN a.n IS NOT NULL THEN COALESCE(h.n, 0) END AS fhvhv_trips,
       COALESCE(h.n, 0) / CAST(COALESCE(h.n, 0) + a.n AS DOUBLE) AS fhvhv_share
FROM taxi t
LEFT JOIN taxis a ON a.PULocationID = t.PULocationID AND a.hour = date_trunc('hour', t.pickup_datetime)
LEFT JOIN hired h ON h.PULocationID = t.PULocationID AND h.hour = date_trunc('hour', t.pickup_datetime)
"""


def zone_demand_forecast(
    spark: SparkSession, tables_dir: str, start: dt.datetime = dt.datetime(2021, 12, 1), end: dt.datetime = dt.datetime(2022, 1, 1)
) -> DataFrame:
    """Pickups of all services per zone and hour of a month, forecast from the four weeks before it."""
    feeds = zip(_three_feeds(spark, tables_dir), ("tpep_pickup_datetime", "lpep_pickup_datetime", "pickup_datetime"))
    return forecast.demand_forecast(list(feeds), read_table(spark, tables_dir, "taxi_zones"), start, end)


ZONE_DEMAND_FORECAST_SQL = """
WITH zones AS (SELECT DISTINCT LocationID AS zone FROM taxi_zones WHERE LocationID IS NOT NULL),
pickups AS (
    SELECT PULocationID AS zone, tpep_pickup_datetime AS t FROM yellow_trips
    UNION ALL SELECT PULocationID, lpep_pickup_datetime FROM green_trips
    UNION ALL SELECT PULocationID, pickup_datetime FROM fhvhv_trips),
counts AS (SELECT zone, date_trunc('hour', t) AS hour, count(*) AS n FROM pickups SEMI JOIN zones USING (zone) GROUP BY ALL),
past AS (
    SELECT zone, dayofweek(hour) AS d, hour(hour) AS h, sum(n) AS k FROM counts
    WHERE hour >= TIMESTAMP '2021-11-03' AND hour < TIMESTAMP '2021-12-01' GROUP BY ALL),
cells AS (
    SELECT zone, d, h, COALESCE(k, 0) AS k,
           sum(COALESCE(k, 0)) OVER (PARTITION BY zone) * sum(COALESCE(k, 0)) OVER (PARTITION BY d, h)
               / CAST((SELECT sum(k) FROM past) AS DOUBLE) AS e
    FROM zones CROSS JOIN range(7) days(d) CROSS JOIN range(24) hours(h) LEFT JOIN past USING (zone, d, h)),
spread AS (SELECT sum(e * e) AS squares, sum((k - e) * (k - e) - e) AS excess FROM cells),
rates AS (
    SELECT zone, d, h, k / 4.0 AS usual,
           CASE WHEN excess > 0 THEN e * (k + squares / excess) / (e + squares / excess) ELSE e END / 4 AS forecast
    FROM cells CROSS JOIN spread)
SELECT zone, CAST(s.hour AS TIMESTAMP) AS hour, COALESCE(n, 0) AS trips, CAST(usual AS DOUBLE) AS usual, forecast
FROM rates
JOIN range(TIMESTAMP '2021-12-01', TIMESTAMP '2022-01-01', INTERVAL 1 HOUR) s(hour) ON d = dayofweek(s.hour) AND h = hour(s.hour)
LEFT JOIN counts USING (zone, hour)
"""
