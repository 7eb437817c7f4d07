"""How many trips are under way, from their starts and ends in order of time.

Each trip is two events, +1 at its start and -1 at its end. Their running sum is
the number of trips under way. It is taken hour by hour; what earlier hours leave
over is carried in from totals per hour and per month, so no task sees all of time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.time import time_bucket
from strata.util import col_of


def _changes(trips: DataFrame, names: list[str], *events: tuple[Column, int, list[Column]]) -> DataFrame:
    """One row per event of each trip: its ``instant``, ``change`` and the given columns."""
    rows = [F.struct(at.alias("instant"), F.lit(change).cast("long").alias("change"),
                     *[v.alias(n) for n, v in zip(names, own, strict=True)]) for at, change, own in events]
    return trips.select(F.explode(F.array(*rows)).alias("event")).select("event.*")


def peak_under_way(trips: DataFrame, start: str, end: str) -> DataFrame:
    """For each clock hour in which a trip starts: ``pickup_hour``, ``trips_started``
    and ``peak_trips``, the most trips under way at one instant of it.

    A trip counts from ``start``, included, to ``end``, excluded, however long it
    lasts. Trips that don't end after their start are left out.
    """
    begun, ended = col_of(trips, start), col_of(trips, end)
    # Each hour's first instant is an event too: trips may only have begun before it.
    rows = _changes(trips.where(ended > begun), ["started"], (begun, 1, [F.lit(1)]), (ended, -1, [F.lit(0)]),
                    (time_bucket(begun, "hour"), 0, [F.lit(0)]))
    instants = (rows.groupBy("instant").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
                .withColumn("pickup_hour", time_bucket("instant", "hour")))
    hours = (instants.groupBy("pickup_hour").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
             .withColumn("month", time_bucket("pickup_hour", "month")))
    # One row per calendar month: few enough for a window over all of them.
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = (hours.groupBy("month").agg(F.sum("change").alias("change"))
               .select("month", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("from_months")))
    before = Window.partitionBy("month").orderBy("pickup_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (hours.withColumn("from_hours", F.coalesce(F.sum("change").over(before), F.lit(0))).where("started > 0").join(carried, "month")
             .select("pickup_hour", F.col("started").alias("trips_started"), (F.col("from_months") + F.col("from_hours")).alias("carried")))
    upto = Window.partitionBy("pickup_hour").orderBy("instant").rowsBetween(Window.unboundedPreceding, 0)
    peaks = instants.withColumn("under_way", F.sum("change").over(upto)).groupBy("pickup_hour").agg(F.max("under_way").alias("peak"))
    return hours.join(peaks, "pickup_hour").select("pickup_hour", "trips_started", (F.col("carried") + F.col("peak")).alias("peak_trips"))


def vehicles_needed(trips: DataFrame, start: str, end: str, from_zone: str, to_zone: str) -> DataFrame:
    """For each zone and day with a start or end: ``zone_id``, ``day``,
    ``trips_started``, ``trips_ended`` and ``taxis_needed``, the fewest empty
    vehicles at the day's start with which no trip of the day lacks one.

    A trip takes a vehicle from ``from_zone`` and leaves it in ``to_zone``, where it
    can serve a start at the same instant. Trips with an unknown zone, or that
    don't end after their start, are left out.
    """
    begun, ended, source, target = (col_of(trips, c) for c in (start, end, from_zone, to_zone))
    whole = trips.where((ended > begun) & source.isNotNull() & target.isNotNull())
    rows = _changes(whole, ["zone_id", "started"], (begun, 1, [source, F.lit(1)]), (ended, -1, [target, F.lit(0)]))
    instants = (rows.withColumn("day", F.col("instant").cast("date")).groupBy("zone_id", "day", "instant")
                .agg(F.sum("change").alias("change"), F.sum("started").alias("started")))
    upto = Window.partitionBy("zone_id", "day").orderBy("instant").rowsBetween(Window.unboundedPreceding, 0)
    return (instants.withColumn("lacking", F.sum("change").over(upto)).groupBy("zone_id", "day")
            .agg(F.sum("started").alias("trips_started"), F.sum(F.col("started") - F.col("change")).alias("trips_ended"),
                 F.greatest(F.max("lacking"), F.lit(0)).alias("taxis_needed")))
