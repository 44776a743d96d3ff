"""Demand across services: taxi versus for-hire trips by zone and time.

Matching several large trip sets on (zone, time bucket) is done as one union
followed by one conditional aggregate, not as a join of per-set aggregates:
one shuffle instead of three, and partial aggregation on every task absorbs
hot zones before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions.columns import hour_start, month_start, seconds_between


def _tagged(df: DataFrame, pickup: str, bucket, source: str) -> DataFrame:
    return df.select(
        F.col("PULocationID").cast("int").alias("PULocationID"),
        bucket(pickup).alias("bucket"),
        F.lit(source).alias("source"),
    )


def _count_of(source: str | list[str]) -> Column:
    sources = [source] if isinstance(source, str) else source
    return F.count_if(F.col("source").isin(*sources)).cast("bigint")


def zone_hour_supply_mix(yellow: DataFrame, green: DataFrame, fhvhv: DataFrame) -> DataFrame:
    """Taxi and for-hire trips per pickup zone and pickup hour, with the
    for-hire share.  A side with no trips in a (zone, hour) counts 0."""
    rows = reduce(
        DataFrame.unionByName,
        [
            _tagged(yellow, "tpep_pickup_datetime", hour_start, "yellow"),
            _tagged(green, "lpep_pickup_datetime", hour_start, "green"),
            _tagged(fhvhv, "pickup_datetime", hour_start, "fhvhv"),
        ],
    )
    counts = rows.groupBy("PULocationID", F.col("bucket").alias("hour")).agg(
        _count_of(["yellow", "green"]).alias("taxi_trips"),
        _count_of("fhvhv").alias("fhvhv_trips"),
    )
    return counts.withColumn(
        "fhvhv_share",
        F.col("fhvhv_trips").cast("double") / (F.col("taxi_trips") + F.col("fhvhv_trips")).cast("double"),
    )


def zone_monthly_market_share(yellow: DataFrame, green: DataFrame, fhvhv: DataFrame) -> DataFrame:
    """Monthly trips per pickup zone for each service and each service's share."""
    rows = reduce(
        DataFrame.unionByName,
        [
            _tagged(yellow, "tpep_pickup_datetime", month_start, "yellow"),
            _tagged(green, "lpep_pickup_datetime", month_start, "green"),
            _tagged(fhvhv, "pickup_datetime", month_start, "fhvhv"),
        ],
    )
    counts = rows.groupBy("PULocationID", F.col("bucket").alias("month")).agg(
        _count_of("yellow").alias("yellow_count"),
        _count_of("green").alias("green_count"),
        _count_of("fhvhv").alias("fhvhv_count"),
    )
    total = (F.col("yellow_count") + F.col("green_count") + F.col("fhvhv_count")).cast("double")
    return counts.select(
        "PULocationID", "month", "yellow_count", "green_count", "fhvhv_count",
        (F.col("yellow_count") / total).alias("yellow_share"),
        (F.col("green_count") / total).alias("green_share"),
        (F.col("fhvhv_count") / total).alias("fhvhv_share"),
    )


def fhvhv_monthly_base_counts(fhvhv: DataFrame) -> DataFrame:
    """For-hire trips and shared-ride requests per dispatching base and month.

    Base codes are grouped exactly as stored (case and spaces matter)."""
    return fhvhv.groupBy(
        "dispatching_base_num", month_start("pickup_datetime").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("SR_Flag") == 1).cast("bigint").alias("shared_requests"),
    )


def zone_hour_supply_mix_joined(yellow: DataFrame, green: DataFrame, fhvhv: DataFrame) -> DataFrame:
    """The same report as ``zone_hour_supply_mix``, built as a full outer
    sort-merge join of the taxi and for-hire aggregates on (zone, hour).

    Kept for comparison and for callers that already hold the two aggregates:
    it shuffles both sides on the join keys, where the union form needs one
    shuffle in total.  Null zones are matched null-safely.
    """
    taxi = reduce(
        DataFrame.unionByName,
        [
            _tagged(yellow, "tpep_pickup_datetime", hour_start, "yellow"),
            _tagged(green, "lpep_pickup_datetime", hour_start, "green"),
        ],
    ).groupBy("PULocationID", "bucket").agg(F.count(F.lit(1)).alias("taxi_trips"))
    fhv = (
        _tagged(fhvhv, "pickup_datetime", hour_start, "fhvhv")
        .groupBy("PULocationID", "bucket")
        .agg(F.count(F.lit(1)).alias("fhvhv_trips"))
    )
    t, f = taxi.alias("t"), fhv.hint("merge").alias("f")
    joined = t.join(
        f,
        F.col("t.PULocationID").eqNullSafe(F.col("f.PULocationID")) & (F.col("t.bucket") == F.col("f.bucket")),
        "full_outer",
    )
    counts = joined.select(
        F.coalesce("t.PULocationID", "f.PULocationID").alias("PULocationID"),
        F.coalesce("t.bucket", "f.bucket").alias("hour"),
        F.coalesce("taxi_trips", F.lit(0)).cast("bigint").alias("taxi_trips"),
        F.coalesce("fhvhv_trips", F.lit(0)).cast("bigint").alias("fhvhv_trips"),
    )
    return counts.withColumn(
        "fhvhv_share",
        F.col("fhvhv_trips").cast("double") / (F.col("taxi_trips") + F.col("fhvhv_trips")).cast("double"),
    )


def zone_pair_travel_times(yellow: DataFrame, green: DataFrame, fhvhv: DataFrame) -> DataFrame:
    """Trips, median and 90th percentile of the travel time between each pair of zones.

    Trips that do not end after they began are left out.  The percentiles are exact:
    each task counts equal travel times of a pair before the shuffle, so what a
    busy pair sends grows with its different times and not with its trips.
    """
    columns = [(yellow, "tpep_pickup_datetime", "tpep_dropoff_datetime"), (green, "lpep_pickup_datetime", "lpep_dropoff_datetime")]
    rows = reduce(
        DataFrame.unionByName,
        [
            df.where(F.col(dropoff) > F.col(pickup)).select(
                F.col("PULocationID").cast("int").alias("PULocationID"),
                F.col("DOLocationID").cast("int").alias("DOLocationID"),
                seconds_between(pickup, dropoff).alias("seconds"),
            )
            for df, pickup, dropoff in [*columns, (fhvhv, "pickup_datetime", "dropoff_datetime")]
        ],
    )
    return rows.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile("seconds", 0.5).alias("median_seconds"),
        F.percentile("seconds", 0.9).alias("p90_seconds"),
    )


def demand_context(trips: DataFrame, fhvhv: DataFrame, minutes: int = 60) -> DataFrame:
    """Each harmonised trip with what happened in its pickup zone during the time before it.

    ``taxi_pickups``, ``fhvhv_pickups`` and ``taxi_dropoffs`` are counted from ``minutes`` before the pickup until just before it,
    so trips of the same second do not count for each other.  Without a zone they are null.

    Zones are cut into stretches of ``minutes``, and every event is counted in its own stretch and the next.  A busy
    zone is thus spread over as many tasks as it has stretches, and all counts come from one window.
    """
    second = lambda c: F.datediff(F.to_date(c), F.lit("1970-01-01")).cast("long") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)
    span = minutes * 60
    event = lambda df, zone, time, kind: df.select(F.col(zone).cast("int").alias("zone"), second(F.col(time)).alias("at"), F.lit(kind).alias("kind"))
    events = event(trips, "PULocationID", "pickup_datetime", "taxi_pickups").unionByName(event(fhvhv, "PULocationID", "pickup_datetime", "fhvhv_pickups"))
    events = events.unionByName(event(trips, "DOLocationID", "dropoff_datetime", "taxi_dropoffs")).where("zone IS NOT NULL AND at IS NOT NULL")
    kinds = ["taxi_pickups", "fhvhv_pickups", "taxi_dropoffs"]
    counts = events.groupBy("zone", "at").agg(*(F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds))
    stretch = F.floor(F.col("at") / span)
    counts = counts.withColumn("stretch", F.explode(F.array(stretch, stretch + 1)))
    rows = trips.select("*", F.col("PULocationID").cast("int").alias("zone"), second(F.col("pickup_datetime")).alias("at"), F.lit(True).alias("trip"))
    # Trips without zone or time have nothing before them; they are spread out instead of meeting in one task.
    rows = rows.withColumn("stretch", F.coalesce(F.when(F.col("zone").isNotNull(), stretch), F.xxhash64(*trips.columns)))
    before = Window.partitionBy("zone", "stretch").orderBy("at").rangeBetween(-span, -1)
    counted = rows.unionByName(counts, allowMissingColumns=True).select(
        *trips.columns, "trip", *(F.when(F.col("zone").isNotNull(), F.coalesce(F.sum(kind).over(before), F.lit(0))).alias(kind) for kind in kinds)
    )
    return counted.where("trip").drop("trip")


SUPPLY_KEYS = ["PULocationID", "hour"]


def trips_with_supply(trips: DataFrame, supply: DataFrame) -> DataFrame:
    """Each trip with the row of :func:`zone_hour_supply_mix` for its pickup zone and hour.

    ``trips`` have the column ``hour``.  If both are tables bucketed by zone and hour, the join needs no shuffle.
    Trips without a zone keep nulls.
    """
    return trips.join(supply.hint("merge"), SUPPLY_KEYS, "left")
