"""Forecasts against the simple mean that they must keep up with, and trips under
way against counting them one by one."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators.forecast import forecast_hourly
from strata.operators.timeline import peak_under_way, vehicles_needed
from strata.plans import demand
from tests.conftest import data_dir

MARCH, APRIL, MAY = dt.date(2023, 3, 1), dt.date(2023, 4, 1), dt.date(2023, 5, 1)


@pytest.mark.parametrize("tables", ["sf0.01", "odd", "sf0.1"])
def test_forecast_keeps_up_with_the_hourly_mean(spark, tables):
    found = demand.forecast_zone_demand(spark, data_dir(tables)).toPandas()
    zones = found.PULocationID.nunique()
    assert len(found) == zones * 744 and found.predicted_trips.min() >= 0
    rows = demand.conform_landing(demand.landing_frames(spark, data_dir(tables)), keep=())
    trips = rows.select(*demand.key_partition_columns(rows, demand.TRIP_KEY)).distinct()
    past = (trips.where("tpep_pickup_datetime >= '2023-01-01' AND tpep_pickup_datetime < '2023-05-01'")
            .groupBy("PULocationID", F.hour("tpep_pickup_datetime").alias("hour")).count().toPandas())
    means = {(r.PULocationID, r.hour): r["count"] / 120 for _, r in past.iterrows()}
    plain = [means.get((z, h.hour), 0) for z, h in zip(found.PULocationID, found.pickup_hour, strict=True)]
    assert ((found.predicted_trips - found.actual_trips) ** 2).mean() <= 1.1 * ((plain - found.actual_trips) ** 2).mean()


def test_forecast_learns_the_week_and_ignores_the_future(spark):
    """Made-up events: ten at noon on weekdays, none on weekends, and more in the time to predict."""
    days = [MARCH + dt.timedelta(d) for d in range(61)]
    rows = [(7, dt.datetime.combine(d, dt.time(12, i))) for d in days if d.weekday() < 5 or d >= APRIL for i in range(10)]
    rows += [(None, dt.datetime(2023, 3, 3, 3)), (8, dt.datetime(2023, 4, 3, 3))]
    found = forecast_hourly(spark.createDataFrame(rows, "zone int, ts timestamp_ntz"), "zone", "ts", (MARCH, APRIL), (APRIL, MAY), 14)
    noon = {r.at.date(): (round(r.expected, 6), r.actual) for r in found.collect() if r.at.hour == 12}
    assert len(noon) == 30 and found.count() == 720
    assert noon == {d: (0.0 if d.weekday() > 4 else 10.0, 10) for d in noon}


def test_peaks_and_needs_equal_counting(spark):
    """Made-up trips: short ones, some for days, back to back at the same instant, none or less than no time."""
    random.seed(9)
    start = dt.datetime(2023, 1, 30, 22)
    rows = []
    for _ in range(300):
        begin = start + dt.timedelta(minutes=10 * random.randrange(400))
        rows.append((begin, begin + dt.timedelta(minutes=10 * random.choice([-3, 0, 1, 1, 2, 5, 300])),
                     random.choice([1, 2, None]), random.choice([1, 2, 3])))
    frame = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, p int, q int")
    trips = [r for r in rows if r[1] > r[0]]
    expected = {}
    for hour in {a.replace(minute=0) for a, *_ in trips}:
        instants = [hour + dt.timedelta(minutes=m) for m in range(60)]
        expected[hour] = (sum(a.replace(minute=0) == hour for a, *_ in trips), max(sum(a <= i < b for a, b, *_ in trips) for i in instants))
    assert {r.pickup_hour: (r.trips_started, r.peak_trips) for r in peak_under_way(frame, "a", "b").collect()} == expected

    for r in vehicles_needed(frame, "a", "b", "p", "q").collect():
        known = [t for t in trips if t[2] is not None]
        takes = sorted(a for a, _, p, _ in known if p == r.zone_id and a.date() == r.day)
        gives = [b for _, b, _, q in known if q == r.zone_id and b.date() == r.day]
        lacking = [sum(t <= at for t in takes) - sum(g <= at for g in gives) for at in takes]
        assert (r.trips_started, r.trips_ended, r.taxis_needed) == (len(takes), len(gives), max([0, *lacking]))


@pytest.mark.parametrize("tables", ["sf0.01", "odd", "sf0.1"])
def test_durations_are_told_better_than_by_their_mean(spark, tables):
    found = demand.estimate_trip_duration(spark, data_dir(tables)).toPandas()
    assert (found.predicted_seconds > 0).all()
    trips = demand.read_table(spark, data_dir(tables), "silver_trips").where("TPEP_PICKUP_DATETIME < '2023-02-01'")
    seconds = F.expr("timestampdiff(SECOND, TPEP_PICKUP_DATETIME, TPEP_DROPOFF_DATETIME)")
    mean = trips.where((seconds > 0) & (seconds <= 86400)).agg(F.avg(F.log(seconds))).first()[0]
    actual = np.log(found.actual_seconds)
    assert ((np.log(found.predicted_seconds) - actual) ** 2).mean() <= 0.5 * ((mean - actual) ** 2).mean()


def test_a_stored_duration_model_reads_only_what_is_known_at_pickup(spark, tmp_dir):
    """Made-up trips: two minutes a mile, and odd ones to estimate."""
    start = dt.datetime(2023, 1, 2, 8)
    known = [(start + dt.timedelta(hours=i), 1, 2, float(1 + i % 8), 120.0 * (1 + i % 8)) for i in range(400)]
    columns = "TPEP_PICKUP_DATETIME timestamp_ntz, PULOCATIONID int, DOLOCATIONID int, TRIP_DISTANCE double"
    demand.learn_trip_durations(spark.createDataFrame(known, f"{columns}, seconds double"), f"{tmp_dir}/model")
    new = [(start, 1, 2, 4.0), (start, None, 9, 4.0), (None, None, None, None), (start, 1, 2, 0.0), (start, 1, 2, -1e9), (start, 1, 2, 1e300)]
    found = demand.predict_trip_durations(spark.createDataFrame(new, columns), f"{tmp_dir}/model").collect()
    assert len(found) == 6 and all(r.predicted_seconds > 0 for r in found)
    assert [r.predicted_seconds for r in found if r.TRIP_DISTANCE == 4] == pytest.approx([480, 480], rel=0.2)
    demand.learn_trip_durations(spark.createDataFrame([], f"{columns}, seconds double"), f"{tmp_dir}/none")
    assert demand.predict_trip_durations(spark.createDataFrame(new, columns), f"{tmp_dir}/none").where("predicted_seconds > 0").count() == 6
