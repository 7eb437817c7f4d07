"""Running hourly and monthly totals over a stream of trips.

The aggregation state lives in the query's checkpoint, so it survives a
restart. No watermark is set: a late trip for an old hour or month still
updates it and no row is dropped; the state holds one row per observed
bucket, which grows with the calendar span, not with the trips. Each
micro-batch emits only the buckets it changed (update mode) and upserts them
into a totals table, so a replayed batch writes the same values again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.time import time_bucket
from strata.operators.merge import merge_upsert
from strata.sinks.tables import LakeTable
from strata.util import as_column


def running_bucket_totals(stream: DataFrame, ts: Column | str, grain: str, bucket: str,
                          aggregates: dict[str, Column]) -> DataFrame:
    """Streaming aggregation of ``aggregates`` per time bucket of ``ts``."""
    return (stream.groupBy(time_bucket(as_column(ts), grain).alias(bucket))
            .agg(*[c.alias(n) for n, c in aggregates.items()]))


def upsert_totals(totals: DataFrame, table: LakeTable, bucket: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` equal to the running totals: each micro-batch's changed
    buckets are merged on the bucket (NULL bucket included)."""

    def sink(batch: DataFrame, epoch_id: int) -> None:
        table.create_or_merge(batch, [bucket], combine=merge_upsert, preserve=(), null_safe=True)

    writer = (totals.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def hourly_trip_totals(stream: DataFrame, ts: str, passengers: str) -> DataFrame:
    """Trips and passengers per pickup hour of a trip stream."""
    return running_bucket_totals(stream, ts, "hour", "pickup_hour", {
        "trips": F.count(F.lit(1)),
        "tt_passenger": F.sum(F.col(passengers)).cast("long"),
    })


def monthly_revenue(stream: DataFrame, ts: str, amount: str) -> DataFrame:
    """Revenue per pickup month of a trip stream."""
    return running_bucket_totals(stream, ts, "month", "pickup_month", {
        "total_amount": F.sum(F.col(amount)),
    })


def with_mean_of_totals(totals: DataFrame, total: str, name: str) -> DataFrame:
    """Attach the mean of the non-NULL bucket totals to every bucket row.

    The mean is one scalar aggregate over the totals table, whose size is the
    number of observed buckets.
    """
    mean = totals.agg(F.avg(total).cast("double")).first()[0]
    return totals.withColumn(name, F.lit(mean).cast("double"))
