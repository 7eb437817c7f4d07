"""Calendar dimension: day and hour spines, the date-by-hour grid, surrogate
keys and the fact-to-calendar join."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.time import (
    calendar_hash_key,
    calendar_ordinal_key,
    calendar_parts,
    time_bucket,
)
from strata.util import as_column

# A dimension this small is broadcast to every task of a join; beyond it the
# join shuffles (about 114 years of hours).
BROADCAST_MAX_ROWS = 1_000_000


def date_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date,
               column: str = "data") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    ``start`` after ``end`` is an error. The days are generated from a
    distributed ``range``, so a long span does not sit in one task.
    """
    s, e = _as_date(start), _as_date(end)
    if s > e:
        raise ValueError(f"date spine start {s} is after end {e}")
    n = (e - s).days + 1
    return (spark.range(n)
            .select(F.date_add(F.lit(s), F.col("id").cast("int")).alias(column)))


def date_spine_of(df: DataFrame, ts: Column | str, column: str = "data") -> DataFrame:
    """Day spine over the observed span of ``ts``: from the date of its earliest
    to the date of its latest non-NULL value. No value gives no rows.

    The bounds are one aggregate row; the spine is then generated lazily with
    ``sequence``, whose size is the span in days (tens of thousands of rows per
    century), never the size of ``df``.
    """
    c = as_column(ts)
    bounds = df.agg(F.min(c).cast("date").alias("lo"), F.max(c).cast("date").alias("hi"))
    guard = F.when(F.col("lo") > F.col("hi"), F.raise_error(F.lit("date spine start is after end")))
    return (bounds.where(F.col("lo").isNotNull())
            .select(F.explode(F.sequence(F.col("lo"), F.coalesce(guard.cast("date"), F.col("hi")),
                                         F.expr("INTERVAL 1 DAY"))).alias(column)))


def hour_spine(spark: SparkSession, column: str = "hour") -> DataFrame:
    """The 24 hours of a day as ints 0 to 23."""
    return spark.range(24).select(F.col("id").cast("int").alias(column))


def date_hour_grid(days: DataFrame, hours: Iterable[int] = range(24), hour: str = "hour") -> DataFrame:
    """Every day with every hour of ``hours`` (by default 0 to 23).

    The hours are generated next to each day (``explode`` of a literal list),
    so the grid needs no join and the days are never shuffled.
    """
    return days.select("*", F.explode(F.array(*[F.lit(int(h)) for h in hours])).alias(hour))


def _as_date(v: str | dt.date) -> dt.date:
    return v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v))


def calendar_key(year: Column | str, month: Column | str, day: Column | str,
                 hour: Column | str, style: str = "hash") -> Column:
    """Surrogate hourly key: ``hash`` (the 31-bit Murmur3 key) or ``ordinal``
    (collision-free ``yyyyMMddHH``)."""
    if style == "hash":
        return calendar_hash_key(year, month, day, hour)
    if style == "ordinal":
        return calendar_ordinal_key(year, month, day, hour)
    raise ValueError(f"unknown key style {style!r}; expected 'hash' or 'ordinal'")


def hourly_calendar(days: DataFrame, day: str = "data", key_style: str = "hash") -> DataFrame:
    """Hourly calendar ``(SK_CALENDAR, HOUR, DAY, MONTH, YEAR)`` over a day spine."""
    grid = date_hour_grid(days)
    parts = calendar_parts(day)
    return grid.select(
        calendar_key(parts["YEAR"], parts["MONTH"], parts["DAY"], F.col("hour"), key_style)
        .alias("SK_CALENDAR"),
        F.col("hour").cast("int").alias("HOUR"),
        parts["DAY"].alias("DAY"), parts["MONTH"].alias("MONTH"), parts["YEAR"].alias("YEAR"))


def calendar_rows(start: str | dt.date, end: str | dt.date) -> int:
    """Row count of the hourly calendar between two days, known without a job."""
    return ((_as_date(end) - _as_date(start)).days + 1) * 24


def pickup_calendar_key(ts: Column | str, style: str = "hash") -> Column:
    """The calendar key of the hour a timestamp falls in (NULL for NULL)."""
    p = calendar_parts(ts)
    return calendar_key(p["YEAR"], p["MONTH"], p["DAY"], p["HOUR"], style)


def fact_calendar_join(fact: DataFrame, ts: Column | str, calendar: DataFrame,
                       calendar_size: int | None = None, key_style: str = "hash",
                       key: str = "SK_CALENDAR") -> DataFrame:
    """Attach the calendar row of each fact row's hour; every fact row is kept.

    The key is derived from ``ts``; a fact row whose hour has no calendar row
    gets NULL parts. ``calendar_size`` is the calendar's known row bound: when
    it is small enough the calendar is broadcast and the fact is never
    shuffled, otherwise the join is left to the planner.
    """
    keyed = fact.withColumn(key, pickup_calendar_key(ts, key_style))
    dim = calendar
    if calendar_size is not None and calendar_size <= BROADCAST_MAX_ROWS:
        dim = F.broadcast(calendar)
    return keyed.join(dim, on=key, how="left")


def hour_key_collisions(hours: DataFrame, style: str = "hash") -> DataFrame:
    """Hours whose surrogate key is shared with another hour.

    ``hours`` has int ``YEAR, MONTH, DAY, HOUR``. Returns ``ordinal_key``,
    ``SK_CALENDAR`` and ``hours_sharing`` (at least 2) for every colliding hour.
    """
    keyed = hours.select(
        calendar_ordinal_key("YEAR", "MONTH", "DAY", "HOUR").alias("ordinal_key"),
        calendar_key("YEAR", "MONTH", "DAY", "HOUR", style).alias("SK_CALENDAR"))
    shared = F.count(F.lit(1)).over(Window.partitionBy("SK_CALENDAR"))
    return (keyed.withColumn("hours_sharing", shared)
            .where(F.col("hours_sharing") >= 2))


def hours_of(days: DataFrame, day: str = "data") -> DataFrame:
    """Calendar parts of every hour of a day spine."""
    grid = date_hour_grid(days)
    p = calendar_parts(day)
    return grid.select(p["YEAR"].alias("YEAR"), p["MONTH"].alias("MONTH"),
                       p["DAY"].alias("DAY"), F.col("hour").cast("int").alias("HOUR"))


def hourly_totals_on_calendar(df: DataFrame, ts: Column | str, measure: Column | str,
                              calendar: DataFrame) -> DataFrame:
    """Trips and summed measure for every calendar hour, empty hours included.

    The facts are aggregated to one row per hour first (map-side partial
    aggregation), so the join sees at most one row per hour on each side.
    Hours are matched on their calendar parts, not on the surrogate key, so a
    fact outside the calendar never lands on a colliding key; such facts are
    not reported.
    """
    hour = time_bucket(ts, "hour")
    totals = (df.groupBy(hour.alias("__h"))
              .agg(F.count(F.lit(1)).alias("TRIPS"), F.sum(as_column(measure)).alias("PASSENGERS"))
              .where(F.col("__h").isNotNull()))
    p = calendar_parts("__h")
    totals = totals.select(*[p[k].alias(k) for k in ("YEAR", "MONTH", "DAY", "HOUR")],
                           "TRIPS", "PASSENGERS")
    out = calendar.join(totals, on=["YEAR", "MONTH", "DAY", "HOUR"], how="left")
    return out.select("SK_CALENDAR", "YEAR", "MONTH", "DAY", "HOUR",
                      F.coalesce(F.col("TRIPS"), F.lit(0)).cast("long").alias("TRIPS"),
                      F.col("PASSENGERS").cast("long").alias("PASSENGERS"))
