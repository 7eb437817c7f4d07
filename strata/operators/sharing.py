"""Trips grouped for outsiders, so that no row stands for only a few rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.time import time_bucket

# From fine to coarse: whether the drop-off zone is told, and the span of pickup times.
LEVELS = ((True, "hour"), (True, "day"), (False, "day"), (False, "month"))


def shareable_groups(trips: DataFrame, pickup: str, from_zone: str, to_zone: str, amount: str, least: int = 10) -> DataFrame:
    """Release every trip in the finest group that has ``least`` trips left.

    Level by level, groups of at least ``least`` trips are released and the other
    trips go on to the next level; those left after the last are withheld. So each
    trip counts in at most one row. NULLs are values like any other. Returns
    ``level``, both zones (the drop-off zone NULL where it isn't told),
    ``pickup_from``, ``trips`` and ``total_amount``.

    Rows are aggregated to the finest groups once; the levels then work on these.
    """
    groups = (trips.groupBy(from_zone, to_zone, time_bucket(pickup, "hour").alias("hour"))
              .agg(F.count("*").alias("trips"), F.sum(amount).alias("total_amount"))
              .withColumn("level", F.lit(None).cast("int")))
    told, since = F.lit(None), F.lit(None)
    for level, (with_zone, grain) in enumerate(LEVELS, 1):
        same = Window.partitionBy(from_zone, *[to_zone] * with_zone, time_bucket("hour", grain))
        left = F.sum(F.when(F.col("level").isNull(), F.col("trips"))).over(same)
        groups = groups.withColumn("level", F.when(F.col("level").isNull() & (left >= least), level).otherwise(F.col("level")))
        told = F.when(F.col("level") == level, F.col(to_zone) if with_zone else None).otherwise(told)
        since = F.when(F.col("level") == level, time_bucket("hour", grain)).otherwise(since)
    return (groups.where("level IS NOT NULL").groupBy("level", from_zone, told.alias(to_zone), since.alias("pickup_from"))
            .agg(F.sum("trips").alias("trips"), F.sum("total_amount").alias("total_amount")))
