"""Time-bucketed totals and the averages of those totals.

The three business questions are averages of per-bucket sums over the buckets
that actually hold rows:

* a bucket with no rows is not in the denominator;
* NULL measures are ignored, and a bucket whose measures are all NULL sums to
  NULL and is left out of the mean;
* NULL timestamps form one bucket of their own;
* empty input gives one row holding NULL.

The plan is two hash aggregations (per bucket, then global), each with a
partial map-side step, so no task ever holds more than one row per bucket.
Nothing is sorted inside the averages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.time import time_bucket
from strata.util import as_column


def bucket_totals(df: DataFrame, ts: Column | str, measure: Column | str, grain: str,
                  bucket: str = "bucket", total: str = "total") -> DataFrame:
    """Sum of ``measure`` per observed ``grain`` bucket of ``ts`` (month, day or
    hour); bucket values keep the ``timestamp_ntz`` type."""
    return (df.groupBy(time_bucket(ts, grain).alias(bucket))
            .agg(F.sum(as_column(measure)).alias(total)))


def avg_bucket_total(df: DataFrame, ts: Column | str, measure: Column | str, grain: str,
                     name: str = "avg_total") -> DataFrame:
    """Mean over observed buckets of the per-bucket sum; one row."""
    totals = bucket_totals(df, ts, measure, grain)
    return totals.agg(F.avg("total").cast("double").alias(name))


def ordered_bucket_totals(totals: DataFrame, bucket: str) -> DataFrame:
    """Totals in ascending bucket order with a NULL bucket last."""
    return totals.orderBy(F.col(bucket).asc_nulls_last())
