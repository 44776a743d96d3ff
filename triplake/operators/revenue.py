"""Revenue and volume reports over harmonised trips.

Every report is one ``groupBy`` whose partial aggregates are combined after a
single shuffle, so a hot key (one pickup zone holds about a tenth of all
trips) is pre-aggregated on each task before anything moves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.functions.columns import date_of, hour_start, month_start, ntz_literal

# Output name of each summed money column in the monthly revenue report.
REVENUE_SUMS = [
    ("fare_amount", "revenue_monthly_fare"),
    ("extra", "revenue_monthly_extra"),
    ("mta_tax", "revenue_monthly_mta_tax"),
    ("tip_amount", "revenue_monthly_tip_amount"),
    ("tolls_amount", "revenue_monthly_tolls_amount"),
    ("improvement_surcharge", "revenue_monthly_improvement_surcharge"),
    ("total_amount", "revenue_monthly_total_amount"),
    ("congestion_surcharge", "revenue_monthly_congestion_surcharge"),
]

# The two mean columns keep the report's published (misspelt) names so that
# downstream readers of the report find them.
REVENUE_MEANS = [
    ("passenger_count", "avg_montly_passenger_count"),
    ("trip_distance", "avg_montly_trip_distance"),
]

REVENUE_COLUMNS = (
    ["revenue_zone", "revenue_month", "service_type"]
    + [name for _, name in REVENUE_SUMS]
    + [name for _, name in REVENUE_MEANS]
)


def revenue_aggregates() -> list:
    return [F.sum(src).alias(dst) for src, dst in REVENUE_SUMS] + [
        F.avg(src).alias(dst) for src, dst in REVENUE_MEANS
    ]


def monthly_revenue(trips: DataFrame) -> DataFrame:
    """Monthly revenue per pickup zone and service.

    No filter: repeats, refunds and late pickups all count, and the month comes
    from the pickup time.  Null keys form their own groups.
    """
    return trips.groupBy(
        F.col("PULocationID").alias("revenue_zone"),
        month_start("pickup_datetime").alias("revenue_month"),
        F.col("service_type"),
    ).agg(*revenue_aggregates())


def trips_per_service(trips: DataFrame) -> DataFrame:
    """Number of trips per service, repeats counted each time."""
    return trips.groupBy("service_type").agg(F.count(F.lit(1)).alias("count"))


def daily_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips and total charged per pickup calendar date and service."""
    return trips.groupBy(
        date_of("pickup_datetime").alias("pickup_date"), F.col("service_type")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("total_amount_sum"),
    )


DEFAULT_HOURLY_START = dt.datetime(2020, 1, 1)


def hourly_zone_revenue(
    trips: DataFrame,
    pickup: str = "lpep_pickup_datetime",
    start: dt.datetime = DEFAULT_HOURLY_START,
) -> DataFrame:
    """Revenue and trip count per pickup hour and pickup zone.

    Trips before ``start`` and trips without a pickup time are left out.  The
    start filter is a plain comparison on the scanned column, so it reaches the
    Parquet reader as a pushed filter.  This is the classic key-value reduce:
    map each trip to ``((hour, zone), (amount, 1))`` and reduce by key.
    """
    return (
        trips.where(F.col(pickup) >= ntz_literal(start))
        .groupBy(hour_start(pickup).alias("hour"), F.col("PULocationID").alias("zone"))
        .agg(
            F.sum("total_amount").alias("amount"),
            F.count(F.lit(1)).alias("number_records"),
        )
    )


def _revenue_sql(view: str) -> str:
    sums = ",\n       ".join(
        f"SUM({src}) AS {dst}" for src, dst in REVENUE_SUMS
    )
    means = ",\n       ".join(
        f"AVG({src}) AS {dst}" for src, dst in REVENUE_MEANS
    )
    return f"""
SELECT PULocationID AS revenue_zone,
       CAST(trunc(CAST(pickup_datetime AS DATE), 'MM') AS TIMESTAMP_NTZ) AS revenue_month,
       service_type,
       {sums},
       {means}
FROM {view}
GROUP BY 1, 2, 3
"""


def monthly_revenue_sql(trips: DataFrame, view: str = "trips_data") -> DataFrame:
    """The monthly revenue report written in Spark SQL over a session view.

    Registers ``trips`` as the temporary view ``view`` and runs the report as
    SQL text; Catalyst plans it exactly like the DataFrame version.
    """
    trips.createOrReplaceTempView(view)
    return trips.sparkSession.sql(_revenue_sql(view))


def monthly_tip_share(trips: DataFrame) -> DataFrame:
    """Tips against fares per service, pickup month and payment type.

    ``tip_share`` is the summed tips over the summed fares, null when the
    fares sum to zero or are all missing.
    """
    out = trips.groupBy(
        "service_type", month_start("pickup_datetime").alias("month"), "payment_type"
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("fare"),
        F.sum("tip_amount").alias("tips"),
    )
    return out.withColumn("tip_share", F.when(F.col("fare") != 0, F.col("tips") / F.col("fare")))


def year_comparison(trips: DataFrame, year: int) -> DataFrame:
    """Trips and revenue per zone, calendar month and service in ``year`` against the year before.

    The pickup decides the year.  Both years are read in one pass and summed side by
    side, so the years are never joined; the range of pickups reaches the scan.
    ``total_ratio`` is null where there is no total to compare with.
    """
    first, middle, end = (ntz_literal(dt.datetime(y, 1, 1)) for y in (year - 1, year, year + 1))
    pickup = F.col("pickup_datetime")
    before, after = pickup < middle, pickup >= middle
    out = trips.where((pickup >= first) & (pickup < end)).groupBy(
        F.col("PULocationID").alias("revenue_zone"), F.month(pickup).alias("month"), "service_type"
    ).agg(
        F.count_if(before).alias("trips_before"),
        F.count_if(after).alias("trips_after"),
        F.sum(F.when(before, F.col("total_amount"))).alias("total_before"),
        F.sum(F.when(after, F.col("total_amount"))).alias("total_after"),
    )
    return out.withColumn("total_ratio", F.when(F.col("total_before") != 0, F.col("total_after") / F.col("total_before")))
