"""Bucket averages, time buckets and the calendar dimension."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions.time import format_epoch_ms, time_bucket
from strata.operators.aggregate import avg_bucket_total, bucket_totals
from strata.operators.calendar import (
    date_spine,
    date_spine_of,
    fact_calendar_join,
    hour_key_collisions,
    hourly_calendar,
    hours_of,
)

TRIPS = [
    (dt.datetime(2023, 1, 1, 10, 5), 1, 10.0),
    (dt.datetime(2023, 1, 1, 10, 55), 2, 20.0),
    (dt.datetime(2023, 1, 1, 11, 0), 3, -5.0),
    (dt.datetime(2023, 1, 2, 10, 0), 4, 15.0),
    (dt.datetime(2023, 2, 1, 0, 0), None, 50.0),
    (dt.datetime(2008, 12, 31, 23, 59, 59), 2, 6.0),
]
SCHEMA = "ts timestamp_ntz, pax int, amount double"


def test_bucket_average_fixture(spark):
    df = spark.createDataFrame(TRIPS, SCHEMA)
    assert avg_bucket_total(df, "ts", "amount", "month").collect()[0][0] == pytest.approx(32.0)
    assert avg_bucket_total(df, "ts", "pax", "day").collect()[0][0] == pytest.approx(4.0)
    assert avg_bucket_total(df, "ts", "pax", "hour").collect()[0][0] == pytest.approx(3.0)


def test_null_timestamps_are_one_bucket_and_empty_input_gives_null(spark):
    df = spark.createDataFrame([(None, 1, 1.0), (None, 3, 2.0), (dt.datetime(2023, 1, 1), 5, 3.0)], SCHEMA)
    totals = {r[0]: r[1] for r in bucket_totals(df, "ts", "pax", "day").collect()}
    assert totals == {None: 4, dt.datetime(2023, 1, 1): 5}
    empty = spark.createDataFrame([], SCHEMA)
    assert avg_bucket_total(empty, "ts", "amount", "month").collect()[0][0] is None


def test_buckets_do_not_move_with_the_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 3, 12, 2, 30),)], "ts timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(time_bucket("ts", "hour"), time_bucket("ts", "day"), time_bucket("ts", "month")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(got) == (dt.datetime(2023, 3, 12, 2), dt.datetime(2023, 3, 12), dt.datetime(2023, 3, 1))


@pytest.mark.parametrize("start,end,rows", [("2023-01-01", "2023-12-31", 8760), ("2024-01-01", "2024-12-31", 8784)])
def test_calendar_sizes_and_unique_keys(spark, start, end, rows):
    cal = hourly_calendar(date_spine(spark, start, end))
    stats = cal.agg(F.count(F.lit(1)), F.count_distinct("SK_CALENDAR")).collect()[0]
    assert tuple(stats) == (rows, rows)


def test_calendar_key_values(spark):
    cal = hourly_calendar(date_spine(spark, "2023-01-01", "2023-12-31"))
    ordinal = hourly_calendar(date_spine(spark, "2023-01-01", "2023-12-31"), key_style="ordinal")
    first = cal.where("DAY = 1 AND MONTH = 1 AND HOUR = 0").collect()[0]
    last = cal.where("DAY = 31 AND MONTH = 12 AND HOUR = 23").collect()[0]
    assert (first.SK_CALENDAR, last.SK_CALENDAR) == (322657602, 1979951490)
    keys = {r.SK_CALENDAR for r in ordinal.where("(DAY = 1 AND MONTH = 1 AND HOUR = 0) OR (DAY = 31 AND MONTH = 12 AND HOUR = 23)").collect()}
    assert keys == {2023010100, 2023123123}


def test_hashed_key_collides_over_seven_years_but_ordinal_does_not(spark):
    days = date_spine(spark, "1995-01-01", "2001-12-31")
    hashed = hourly_calendar(days)
    ordinal = hourly_calendar(days, key_style="ordinal")
    assert hashed.count() == 61368
    assert hashed.select("SK_CALENDAR").distinct().count() == 61367
    assert ordinal.select("SK_CALENDAR").distinct().count() == 61368
    assert hour_key_collisions(hours_of(days)).count() == 2


def test_date_spine_bounds(spark):
    assert date_spine(spark, "2023-05-05", "2023-05-05").count() == 1
    with pytest.raises(ValueError):
        date_spine(spark, "2023-05-06", "2023-05-05")
    empty = spark.createDataFrame([(None,)], "ts timestamp_ntz")
    assert date_spine_of(empty, "ts").count() == 0


def test_fact_calendar_join_keeps_every_fact_row(spark):
    fact = spark.createDataFrame(TRIPS + [(None, 1, 1.0)], SCHEMA)
    cal = hourly_calendar(date_spine(spark, "2023-01-01", "2023-12-31"))
    out = fact_calendar_join(fact, "ts", cal, calendar_size=8760)
    assert out.count() == fact.count()
    stray = out.where(F.col("ts") == dt.datetime(2008, 12, 31, 23, 59, 59)).collect()[0]
    assert stray.YEAR is None and stray.SK_CALENDAR is not None
    assert out.where(F.col("ts").isNull()).collect()[0].SK_CALENDAR is None


def test_epoch_rendering_is_utc(spark):
    got = spark.range(1).select(format_epoch_ms(F.lit(1700000000000))).collect()[0][0]
    assert got == "20231114221320"
