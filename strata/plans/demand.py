"""Fleet demand and how revenue figures came about."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.contract import AMOUNT, LINEAGE_COLUMNS, PICKUP, STAMP, TRIP_KEY
from strata.functions.time import time_bucket
from strata.operators import effects, forecast, timeline
from strata.operators.dedup import key_partition_columns
from strata.operators.sharing import shareable_groups
from strata.plans.inputs import landing_frames, landing_frames_with_lineage, read_table
from strata.plans.jobs import conform_landing
from strata.session import workspace

DROPOFF = "TPEP_DROPOFF_DATETIME"
LEARN = (dt.date(2023, 1, 1), dt.date(2023, 5, 1))
PREDICT = (dt.date(2023, 5, 1), dt.date(2023, 6, 1))
FEBRUARY = (dt.date(2023, 2, 1), dt.date(2023, 3, 1))
LONGEST_WAY = 200  # miles; what is farther is taken as unknown
DURATION_FACTORS = (("band",), ("band", "weekend", "hour"), ("PULOCATIONID", "DOLOCATIONID"))


def peak_trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most trips under way at once in each hour in which one starts."""
    return timeline.peak_under_way(read_table(spark, tables_dir, "silver_trips"), PICKUP, DROPOFF)


def taxis_needed_per_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty taxis that each zone needs at the start of each day."""
    return timeline.vehicles_needed(read_table(spark, tables_dir, "silver_trips"), PICKUP, DROPOFF, "PULOCATIONID", "DOLOCATIONID")


def forecast_zone_demand(spark: SparkSession, tables_dir: str, learn: tuple[dt.date, dt.date] = LEARN,
                         predict: tuple[dt.date, dt.date] = PREDICT) -> DataFrame:
    """Trips expected to start in each zone in every hour of May 2023, learned
    from January to April, beside those that did. A trip delivered several times
    counts once."""
    rows = conform_landing(landing_frames(spark, tables_dir), keep=())
    trips = rows.select(*key_partition_columns(rows, TRIP_KEY)).distinct()
    found = forecast.forecast_hourly(trips, "PULocationID", "tpep_pickup_datetime", learn, predict)
    return found.toDF("PULocationID", "pickup_hour", "predicted_trips", "actual_trips")


def monthly_revenue_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's revenue as it stood after every delivery that brought new trips of it.

    A trip counts from the earliest listed file that holds it; later copies of it
    change nothing. Trips of unlisted files only don't count.
    """
    rows = conform_landing(landing_frames_with_lineage(spark, tables_dir))
    arrived = rows.groupBy(*key_partition_columns(rows, TRIP_KEY)).agg(F.min(LINEAGE_COLUMNS[1]).alias("delivered_at"))
    steps = (arrived.where(F.col("delivered_at").isNotNull())
             .groupBy(time_bucket("tpep_pickup_datetime", "month").alias("pickup_month"), "delivered_at")
             .agg(F.count("*").alias("new_trips"), F.sum("total_amount").alias("added")))
    upto = Window.partitionBy("pickup_month").orderBy("delivered_at").rowsBetween(Window.unboundedPreceding, 0)
    return steps.select("pickup_month", "delivered_at", "new_trips", F.sum("new_trips").over(upto).alias("trips"),
                        F.sum("added").over(upto).alias("total_amount"))


def with_pickup_facts(trips: DataFrame) -> DataFrame:
    """Add what tells a trip's duration and is known at its pickup: the ``band`` of
    its distance (each a fifth longer than the one before; NULL if unknown, zero or
    absurd), the ``hour``, and whether it is ``weekend``."""
    way = F.col("TRIP_DISTANCE")
    return trips.withColumns({
        "band": F.when((way > 0) & (way <= LONGEST_WAY), F.floor(F.log(way) / F.log(F.lit(1.2)))).cast("int"),
        "hour": F.hour(PICKUP), "weekend": F.weekday(PICKUP) > 4})


def learn_trip_durations(trips: DataFrame, path: str) -> None:
    """Store a model of trip durations under ``path``, learned from ``trips`` with ``seconds``."""
    learned = with_pickup_facts(trips).withColumn("log_seconds", F.log("seconds"))
    effects.fit_effects(learned, "log_seconds", DURATION_FACTORS, path)


def predict_trip_durations(trips: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_seconds`` to trips, of which only facts known at pickup are read."""
    found = effects.predict_effects(with_pickup_facts(trips), DURATION_FACTORS, path, "log_seconds")
    return found.withColumn("predicted_seconds", F.exp("log_seconds")).drop("band", "hour", "weekend", "log_seconds")


def estimate_trip_duration(spark: SparkSession, tables_dir: str, predict: tuple[dt.date, dt.date] = FEBRUARY) -> DataFrame:
    """How long each trip of February 2023 was expected to take at its pickup, from
    earlier trips, beside how long it took. Trips of no time or over a day are left out."""
    seconds = (F.unix_micros(F.col(DROPOFF).cast("timestamp")) - F.unix_micros(F.col(PICKUP).cast("timestamp"))) / 1e6
    trips = read_table(spark, tables_dir, "silver_trips").withColumn("seconds", seconds).where("seconds > 0 AND seconds <= 86400")
    model, (start, end) = workspace(spark, "trip-durations"), (F.lit(d).cast("timestamp_ntz") for d in predict)
    learn_trip_durations(trips.where(F.col(PICKUP) < start), model)
    found = predict_trip_durations(trips.where((F.col(PICKUP) >= start) & (F.col(PICKUP) < end)), model)
    return found.select("VENDORID", PICKUP, "PULOCATIONID", "DOLOCATIONID", "TRIP_DISTANCE",
                        F.col("seconds").alias("actual_seconds"), "predicted_seconds")


def share_trips_safely(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips by zones and pickup time for outside analysts, as finely as groups of ten
    trips allow. Repeated rows count once."""
    trips = read_table(spark, tables_dir, "silver_trips").drop(STAMP)
    return shareable_groups(trips.select(*key_partition_columns(trips, trips.columns)).distinct(),
                            PICKUP, "PULOCATIONID", "DOLOCATIONID", AMOUNT)
