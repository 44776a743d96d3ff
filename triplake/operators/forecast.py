"""Hourly demand per zone, forecast from the weeks before.

A zone's own count for one hour of the week rests on a few weeks and is mostly
chance where trips are few.  The share of all trips that the zone takes, and the
share that the hour takes, are known far better; together they give an expected
count.  The forecast lies between the two: the more the counts of all zones
stray from what is expected, beyond chance, the more a zone's own count weighs.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions.columns import hour_start, ntz_literal, seconds_between
from triplake.session import shared_root

WEEK_HOURS = 168


def hourly_pickups(feeds: list[tuple[DataFrame, str]], start: dt.datetime, end: dt.datetime) -> DataFrame:
    """``(zone, hour, trips)`` over feeds given with their pickup column, for pickups from ``start`` until before ``end``."""
    within = lambda time: (F.col(time) >= ntz_literal(start)) & (F.col(time) < ntz_literal(end))
    rows = [df.where(within(time)).select(F.col("PULocationID").cast("int").alias("zone"), hour_start(time).alias("hour")) for df, time in feeds]
    return reduce(DataFrame.unionByName, rows).groupBy("zone", "hour").agg(F.count(F.lit(1)).alias("trips"))


def own_weight(cells: DataFrame) -> float:
    """How many expected trips weigh as much as the expectation itself, from ``(found, expected)`` rows.

    Counts are taken as Poisson around rates that are gamma distributed around the expected ones; the
    variance beyond that of a Poisson count gives the gamma's shape.  Infinite if there is none.
    """
    sums = cells.agg(
        F.sum(F.col("expected") * F.col("expected")).alias("squares"),
        F.sum(F.pow(F.col("found") - F.col("expected"), F.lit(2.0)) - F.col("expected")).alias("excess"),
    ).first()
    return sums["squares"] / sums["excess"] if (sums["excess"] or 0) > 0 else float("inf")


def demand_forecast(
    feeds: list[tuple[DataFrame, str]], zones: DataFrame, start: dt.datetime, end: dt.datetime, weeks: int = 4
) -> DataFrame:
    """``(zone, hour, trips, usual, forecast)`` for every ``LocationID`` of ``zones`` and hour from ``start`` until before ``end``.

    ``usual`` is the zone's mean at the same weekday and hour over the ``weeks`` before ``start``.  ``forecast`` depends on
    those weeks only; ``trips`` is what then happened, as far as the feeds know.  Trips without a zone, or of zones
    not listed, are left out.  A zone without trips in those weeks is forecast as 0.

    The trip tables are read once, for the hours needed, and shrink to hourly counts before the shuffle; all else works on
    the stored counts, which grow with zones and hours and not with trips.
    """
    if any((t.minute, t.second, t.microsecond) != (0, 0, 0) for t in (start, end)):
        raise ValueError("start and end must be whole hours")
    shared_root(zones.sparkSession)
    zones = zones.where("LocationID IS NOT NULL").select(F.col("LocationID").cast("int").alias("zone")).distinct()
    counts = hourly_pickups(feeds, start - dt.timedelta(weeks=weeks), end).join(zones, "zone", "left_semi").checkpoint()

    slot = F.pmod(F.round(seconds_between(ntz_literal(start), F.col("hour")) / 3600).cast("int"), F.lit(WEEK_HOURS))
    found = counts.where(F.col("hour") < ntz_literal(start)).groupBy("zone", slot.alias("slot")).agg(F.sum("trips").alias("found"))
    week = zones.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))))
    cells = week.join(found, ["zone", "slot"], "left").withColumn("found", F.coalesce("found", F.lit(0)))
    total = found.agg(F.sum("found")).first()[0] or 1
    over = lambda key: F.sum("found").over(Window.partitionBy(key))
    cells = cells.withColumn("expected", over("zone") * over("slot") / F.lit(float(total))).checkpoint()
    rates = cells.select("zone", "slot", (F.col("found") / weeks).alias("usual"), (between(own_weight(cells)) / weeks).alias("forecast"))

    last = end - dt.timedelta(hours=1)
    hours = zones.withColumn("hour", F.explode(F.sequence(ntz_literal(start), ntz_literal(last), F.expr("INTERVAL 1 HOUR"))))
    known = hours.join(counts, ["zone", "hour"], "left").withColumn("slot", slot).join(rates, ["zone", "slot"])
    return known.select("zone", "hour", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"), "usual", "forecast")


def between(weight: float) -> Column:
    """The mean of a rate's gamma distribution after its count was found."""
    if weight == float("inf"):
        return F.col("expected")
    return F.col("expected") * (F.col("found") + weight) / (F.col("expected") + weight)
