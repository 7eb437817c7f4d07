"""Business questions and time-bucketed reports over the trip fact.

The fact columns come from silver (``silver_trips``), which has the fact's
grain. Every report is aggregate-first: one partial aggregation per task,
one shuffle by bucket, then (for the averages) a global aggregate of at most
one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.contract import AMOUNT, PASSENGERS, PICKUP, TRIP_KEY
from strata.functions.time import calendar_parts, time_bucket
from strata.operators import aggregate, approx
from strata.operators.calendar import calendar_key
from strata.plans.inputs import read_table
from strata.plans.jobs import conform_landing
from strata.plans.inputs import landing_frames

# Parts of a trip's total.
CHARGES = ["FARE_AMOUNT", "EXTRA", "MTA_TAX", "TIP_AMOUNT", "TOLLS_AMOUNT", "IMPROVEMENT_SURCHARGE",
           "CONGESTION_SURCHARGE", "AIRPORT_FEE"]


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "silver_trips")


def avg_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean over observed pickup months of the monthly revenue: the first
    business question and the flagship query."""
    return aggregate.avg_bucket_total(_fact(spark, tables_dir), PICKUP, AMOUNT, "month",
                                      "avg_monthly_total")


def avg_daily_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean over observed pickup days of the daily passenger total."""
    return aggregate.avg_bucket_total(_fact(spark, tables_dir), PICKUP, PASSENGERS, "day",
                                      "avg_daily_passengers")


def avg_hourly_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean over observed pickup hours (date and hour) of the hourly passenger
    total."""
    return aggregate.avg_bucket_total(_fact(spark, tables_dir), PICKUP, PASSENGERS, "hour",
                                      "avg_hourly_passengers")


def monthly_revenue_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per observed pickup month."""
    return aggregate.bucket_totals(_fact(spark, tables_dir), PICKUP, AMOUNT, "month",
                                   "pickup_month", "total_amount")


def daily_passenger_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers per observed pickup day."""
    return aggregate.bucket_totals(_fact(spark, tables_dir), PICKUP, PASSENGERS, "day",
                                   "pickup_day", "tt_passenger")


def hourly_passenger_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers per observed pickup hour, with the hour's date."""
    totals = aggregate.bucket_totals(_fact(spark, tables_dir), PICKUP, PASSENGERS, "hour",
                                     "pickup_hour", "tt_passenger")
    return totals.select(F.col("pickup_hour").cast("date").alias("pickup_day"),
                         "pickup_hour", "tt_passenger")


def ordered_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue in ascending month order, a NULL month last."""
    return aggregate.ordered_bucket_totals(monthly_revenue_totals(spark, tables_dir), "pickup_month")


def time_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bronze pickup with its month, day and hour buckets and its date."""
    ts = "tpep_pickup_datetime"
    return read_table(spark, tables_dir, "bronze_trips").select(
        ts,
        time_bucket(ts, "month").alias("month_bucket"),
        time_bucket(ts, "day").alias("day_bucket"),
        F.col(ts).cast("date").alias("day_date"),
        time_bucket(ts, "hour").alias("hour_bucket"))


def vendor_hourly_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, passengers and revenue per vendor and pickup hour, with the
    hour's calendar key."""
    hour = time_bucket(PICKUP, "hour")
    agg = (_fact(spark, tables_dir).groupBy(F.col("VENDORID"), hour.alias("PICKUP_HOUR"))
           .agg(F.count(F.lit(1)).alias("TRIPS"),
                F.sum(PASSENGERS).cast("long").alias("PASSENGERS"),
                F.sum(AMOUNT).alias("TOTAL_AMOUNT")))
    p = calendar_parts("PICKUP_HOUR")
    return agg.select("VENDORID", "PICKUP_HOUR",
                      calendar_key(p["YEAR"], p["MONTH"], p["DAY"], p["HOUR"]).alias("SK_CALENDAR"),
                      "TRIPS", "PASSENGERS", "TOTAL_AMOUNT")


def approx_distinct_trip_keys_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct trip keys per pickup month of the conformed landing
    rows, to size deduplication."""
    rows = conform_landing(landing_frames(spark, tables_dir))
    return approx.approx_distinct_keys(rows, "tpep_pickup_datetime", TRIP_KEY, "month",
                                       "pickup_month", "distinct_keys_est")


def approx_total_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the trip total per
    pickup month."""
    return approx.approx_quantiles(_fact(spark, tables_dir), PICKUP, AMOUNT, (0.5, 0.9, 0.99),
                                   "month", "pickup_month", ("p50", "p90", "p99"))


def sampled_avg_monthly_revenue(spark: SparkSession, tables_dir: str,
                                fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """The flagship mean estimated from a Bernoulli sample of trips, scaled up."""
    return approx.sampled_avg_bucket_total(_fact(spark, tables_dir), PICKUP, AMOUNT, fraction,
                                           "month", seed, "avg_monthly_total")


def zone_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, passengers and revenue per pickup zone and pickup month.

    A few zones hold a large share of the trips; the aggregation is partial
    per task before the shuffle, so a hot zone reaches the shuffle as one row
    per task and month.
    """
    month = time_bucket(PICKUP, "month")
    return (_fact(spark, tables_dir)
            .groupBy(F.col("PULOCATIONID"), month.alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum(PASSENGERS).cast("long").alias("passengers"),
                 F.sum(AMOUNT).alias("total_amount")))


def zone_pair_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue per pickup zone, drop-off zone and pickup month: the
    demand matrix of a fleet plan. A NULL zone is a group of its own."""
    month = time_bucket(PICKUP, "month")
    return (_fact(spark, tables_dir)
            .groupBy("PULOCATIONID", "DOLOCATIONID", month.alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum(AMOUNT).alias("total_amount")))


def refund_trips_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds and their total per pickup month, to tell revenue without refunds.

    A refund has a total below zero and no charge above zero. Charges that are
    NULL don't matter; one that is NaN compares as above zero.
    """
    month = time_bucket(PICKUP, "month")
    largest = F.coalesce(F.greatest(*CHARGES), F.lit(0.0))
    return (_fact(spark, tables_dir)
            .where((F.col(AMOUNT) < 0) & (largest <= 0))
            .groupBy(month.alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("refund_trips"), F.sum(AMOUNT).alias("refund_amount")))
