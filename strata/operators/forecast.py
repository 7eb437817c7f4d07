"""A seasonal forecast of events per place and hour.

A place's expected events in an hour are its mean for that hour of the day, moved
towards its mean for that hour of the week. How far they are moved is learned from
the last weeks of the training time, which the means of the time before them have
to predict. Hours without events count as zero: sums are divided by the number of
such hours in the calendar, so no grid of places and past hours is built.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.time import time_bucket
from strata.util import col_of


def _weekdays(first: dt.date, end: dt.date) -> Column:
    """How many days from ``first`` to before ``end`` fall on each day of the week
    (from 1, Sunday), looked up by ``weekday``."""
    days = [(first + dt.timedelta(d)).isoweekday() % 7 + 1 for d in range((end - first).days)]
    return F.element_at(F.array(*[F.lit(days.count(w)) for w in range(1, 8)]), F.col("weekday"))


def _between(ts: str, first: dt.date, end: dt.date) -> Column:
    return (F.col(ts) >= F.lit(first).cast("timestamp_ntz")) & (F.col(ts) < F.lit(end).cast("timestamp_ntz"))


def _seasons(hourly: DataFrame, first: dt.date, end: dt.date) -> DataFrame:
    """For every ``place`` of ``hourly`` and hour of the week: its ``events`` from
    ``first`` to before ``end``, their mean, and the mean for that hour of the day."""
    slots = hourly.select("place").distinct().withColumn("weekday", F.explode(F.sequence(F.lit(1), F.lit(7)))).withColumn(
        "hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    counted = (hourly.where(_between("at", first, end)).groupBy("place", F.dayofweek("at").alias("weekday"), F.hour("at").alias("hour"))
               .agg(F.sum("events").alias("events")))
    filled = slots.join(counted, ["place", "weekday", "hour"], "left").withColumn("events", F.coalesce("events", F.lit(0)))
    by_day = F.sum("events").over(Window.partitionBy("place", "hour")) / (end - first).days
    return filled.withColumn("by_day", by_day).withColumn("by_week", F.try_divide("events", _weekdays(first, end)))


def forecast_hourly(events: DataFrame, place: str, ts: str, learn: tuple[dt.date, dt.date], predict: tuple[dt.date, dt.date],
                    held_out_days: int = 28) -> DataFrame:
    """Expected and actual events of each place in each hour of ``predict``.

    Both spans are a first day and the day after the last. Only events within
    ``learn`` influence the expectation. Places without any there, and events
    without a place, are left out. Returns ``place``, ``at``, ``expected`` and
    ``actual``.
    """
    hourly = (events.select(col_of(events, place).alias("place"), time_bucket(col_of(events, ts), "hour").alias("at"))
              .where(F.col("place").isNotNull() & (_between("at", *learn) | _between("at", *predict)))
              .groupBy("place", "at").agg(F.count("*").alias("events")))
    past = hourly.where(_between("at", *learn))
    cut = learn[1] - dt.timedelta(held_out_days)
    before, after = _seasons(past, learn[0], cut), _seasons(past, cut, learn[1])
    move, days = F.col("by_week") - F.col("by_day"), _weekdays(cut, learn[1])
    # Least squares: the share of the move that predicts the held-out hours best.
    fit = before.join(after.select("place", "weekday", "hour", F.col("events").alias("seen")), ["place", "weekday", "hour"]).agg(
        F.sum(move * (F.col("seen") - days * F.col("by_day"))).alias("gain"), F.sum(days * move * move).alias("spread")).first()
    share = min(1.0, max(0.0, fit.gain / fit.spread)) if fit.spread else 0.0

    hours = int((predict[1] - predict[0]).total_seconds()) // 3600
    grid = (past.select("place").distinct().withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))))
            .withColumn("at", F.timestamp_add("HOUR", F.col("step"), F.lit(predict[0]).cast("timestamp_ntz")))
            .withColumn("weekday", F.dayofweek("at")).withColumn("hour", F.hour("at")))
    expected = _seasons(past, *learn).select("place", "weekday", "hour", (F.col("by_day") + F.lit(share) * F.coalesce(move, F.lit(0.0))).alias("expected"))
    return (grid.join(expected, ["place", "weekday", "hour"]).join(hourly.where(_between("at", *predict)), ["place", "at"], "left")
            .select("place", "at", "expected", F.coalesce("events", F.lit(0)).cast("long").alias("actual")))
