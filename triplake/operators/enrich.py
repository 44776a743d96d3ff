"""Attach zone names to trips and reports.

The zone lookup is a small dimension (one row per taxi zone).  It is broadcast
only after its size has been checked; if a lookup ever grows beyond the bound,
the join falls back to a shuffle join that adaptive execution can still turn
into a broadcast or split for skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.functions.columns import month_start
from triplake.operators.joins import is_small

def _names(zones: DataFrame, prefix: str, columns: dict[str, str]) -> DataFrame:
    return zones.select(
        F.col("LocationID").alias(f"{prefix}_id"),
        *[F.col(src).alias(dst) for src, dst in columns.items()],
    )


def attach_zone_names(
    df: DataFrame,
    zones: DataFrame,
    key: str,
    columns: dict[str, str],
    small: bool | None = None,
) -> DataFrame:
    """Left-join the lookup columns ``columns`` (source name to output name)
    onto ``df`` where ``df[key]`` equals ``LocationID``.

    ``small`` is the result of ``is_small(zones)`` when the caller has already
    checked the lookup; otherwise it is checked here.  A null or unmatched key
    keeps its row with null names; lookup ids are unique, so no row is
    repeated.
    """
    prefix = f"_zone_{key}"
    lookup = _names(zones, prefix, columns)
    if small is None:
        small = is_small(zones)
    if small:
        lookup = F.broadcast(lookup)
    joined = df.join(lookup, df[key] == lookup[f"{prefix}_id"], "left")
    return joined.drop(f"{prefix}_id")


def trip_zone_enrichment(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickup and dropoff borough and zone names for every harmonised trip."""
    small = is_small(zones)
    out = attach_zone_names(trips, zones, "PULocationID", {"Borough": "pickup_borough", "Zone": "pickup_zone"}, small)
    out = attach_zone_names(out, zones, "DOLocationID", {"Borough": "dropoff_borough", "Zone": "dropoff_zone"}, small)
    return out.select(
        "service_type",
        "pickup_datetime",
        "PULocationID",
        "pickup_borough",
        "pickup_zone",
        "DOLocationID",
        "dropoff_borough",
        "dropoff_zone",
        "total_amount",
    )


def zone_pair_trip_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per pickup-dropoff zone pair, named.

    Pairs are aggregated first; names are attached to the (much smaller)
    aggregate.
    """
    pairs = trips.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("total_amount_sum"),
        F.avg("trip_distance").alias("avg_trip_distance"),
    )
    small = is_small(zones)
    out = attach_zone_names(pairs, zones, "PULocationID", {"Zone": "pickup_zone"}, small)
    out = attach_zone_names(out, zones, "DOLocationID", {"Zone": "dropoff_zone"}, small)
    return out.select(
        "PULocationID", "DOLocationID", "pickup_zone", "dropoff_zone",
        "trips", "total_amount_sum", "avg_trip_distance",
    )


def revenue_with_zones(report: DataFrame, zones: DataFrame) -> DataFrame:
    """The monthly revenue report with the pickup zone's borough and names."""
    cols = report.columns
    out = attach_zone_names(
        report, zones, "revenue_zone",
        {"Borough": "Borough", "Zone": "Zone", "service_zone": "service_zone"},
    )
    return out.select(*cols, "Borough", "Zone", "service_zone")


def borough_monthly_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, fares and totals per pickup borough, pickup month and service.

    Null, unmatched and borough-less zones share one null borough group.
    """
    named = attach_zone_names(
        trips.select("PULocationID", "pickup_datetime", "service_type", "fare_amount", "total_amount"),
        zones, "PULocationID", {"Borough": "borough"},
    )
    return named.groupBy(
        "borough", month_start("pickup_datetime").alias("month"), "service_type"
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("fare"),
        F.sum("total_amount").alias("total"),
    )
