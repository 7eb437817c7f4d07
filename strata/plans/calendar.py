"""Calendar spines, keys and the fact-to-calendar reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.contract import PASSENGERS, PICKUP
from strata.functions.time import calendar_parts as parts_of
from strata.operators import calendar as cal
from strata.plans.inputs import read_table
from strata.plans.jobs import project_fact

YEAR_2023 = ("2023-01-01", "2023-12-31")


def date_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day from the earliest to the latest order date."""
    return cal.date_spine_of(read_table(spark, tables_dir, "orders"), "o_orderdate")


def hour_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 24 hours of a day, the spine that completes hourly buckets."""
    return cal.hour_spine(spark)


def date_hour_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day of the events' span crossed with the 24 hours."""
    days = cal.date_spine_of(read_table(spark, tables_dir, "events"), "ts")
    return cal.date_hour_grid(days)


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each silver pickup with its year, month, day of month and hour."""
    p = parts_of(PICKUP)
    return read_table(spark, tables_dir, "silver_trips").select(
        PICKUP, *[p[k].alias(k) for k in ("YEAR", "MONTH", "DAY", "HOUR")])


def calendar_ordinal_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly calendar over the whole span of silver pickups with the
    collision-free ``yyyyMMddHH`` key, so stray years still join."""
    days = cal.date_spine_of(read_table(spark, tables_dir, "silver_trips"), PICKUP)
    return cal.hourly_calendar(days, key_style="ordinal")


def calendar_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours of the silver pickup span whose hashed calendar key is shared with
    another hour."""
    days = cal.date_spine_of(read_table(spark, tables_dir, "silver_trips"), PICKUP)
    return cal.hour_key_collisions(cal.hours_of(days), "hash").select(
        "ordinal_key", "SK_CALENDAR", F.col("hours_sharing").cast("long"))


def calendar_2023(spark: SparkSession) -> DataFrame:
    return cal.hourly_calendar(cal.date_spine(spark, *YEAR_2023), key_style="hash")


def fact_calendar_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact row with the 2023 calendar row of its pickup hour (NULL parts
    when there is none)."""
    fact = project_fact(read_table(spark, tables_dir, "silver_trips"))
    joined = cal.fact_calendar_join(fact, PICKUP, calendar_2023(spark),
                                    calendar_size=cal.calendar_rows(*YEAR_2023))
    return joined.select("VENDORID", "PASSENGER_COUNT", "TOTAL_AMOUNT", PICKUP,
                         "TPEP_DROPOFF_DATETIME", "SK_CALENDAR", "HOUR", "DAY", "MONTH", "YEAR")


def hourly_passengers_on_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and passengers for every hour of 2023, empty hours included."""
    fact = read_table(spark, tables_dir, "silver_trips")
    lo, hi = YEAR_2023
    in_year = fact.where((F.col(PICKUP) >= F.lit(lo).cast("timestamp_ntz"))
                         & (F.col(PICKUP) < F.lit("2024-01-01").cast("timestamp_ntz")))
    return cal.hourly_totals_on_calendar(in_year, PICKUP, PASSENGERS, calendar_2023(spark))
