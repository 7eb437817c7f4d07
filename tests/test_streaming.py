"""Streaming loads and running totals: restarts from the checkpoint read no
file twice and skip none, and the final state equals the batch result."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from strata.contract import TRIP_KEY
from strata.operators.aggregate import bucket_totals
from strata.plans import jobs
from strata.sinks.tables import Lake
from strata.streaming import aggregates, loads, repeats
from strata.streaming.loads import file_stream
from tests import trips


def _lake(spark, root):
    return Lake(spark, root, namespace=f"st{uuid.uuid4().hex[:8]}_")


def _arrive(df, folder, name):
    """Write ``df`` beside ``folder``, then rename its Parquet files into it,
    as a delivery arrives: whole files appear at once."""
    side = f"{folder}-{name}-incoming"
    df.coalesce(1).write.parquet(side)
    os.makedirs(folder, exist_ok=True)
    for f in os.listdir(side):
        if f.endswith(".parquet"):
            os.rename(os.path.join(side, f), os.path.join(folder, f"{name}-{f}"))


def test_landing_stream_survives_a_restart(spark, tmp_dir):
    f1, f2 = trips.landed(spark)
    arriving1, arriving2 = os.path.join(tmp_dir, "in1"), os.path.join(tmp_dir, "in2")
    _arrive(f1.where(F.col("source_file") == trips.JAN), arriving1, "jan")
    _arrive(f2, arriving2, "mar")
    lake, ckpt = _lake(spark, os.path.join(tmp_dir, "lake")), os.path.join(tmp_dir, "ckpt")
    sources = [(arriving1, f1.schema), (arriving2, f2.schema)]
    clock = iter(range(1000, 2000)).__next__
    loads.stream_landing_to_bronze(spark, sources, lake, ckpt, clock=clock).awaitTermination()
    first = loads.read_stream_bronze(spark, lake).count()
    assert first == f1.where(F.col("source_file") == trips.JAN).count() + f2.count()

    loads.stream_landing_to_bronze(spark, sources, lake, ckpt, clock=clock).awaitTermination()
    assert loads.read_stream_bronze(spark, lake).count() == first

    _arrive(f1.where(F.col("source_file") != trips.JAN), arriving1, "feb")
    loads.stream_landing_to_bronze(spark, sources, lake, ckpt, clock=clock).awaitTermination()
    bronze = loads.read_stream_bronze(spark, lake)
    assert bronze.count() == f1.count() + f2.count()
    batches = loads.read_stream_bronze_control(spark, lake).count()
    assert bronze.select("_timestamp").distinct().count() == batches
    silver = jobs.incremental_silver_load(lake, lake.bronze.read(lineage=True), 3000)
    keys = [F.col(k) + F.lit(0.0) if dict(bronze.dtypes)[k] == "double" else F.col(k) for k in TRIP_KEY]
    assert silver.count() == bronze.select(*keys).distinct().count()


def test_bronze_to_silver_stream_gives_one_row_per_key(spark, tmp_dir):
    rows = jobs.conform_landing(trips.landed(spark), keep=["source_file"])
    bronze = (rows.withColumnRenamed("source_file", "_file_path")
              .withColumn("_file_modification_time", F.lit(None).cast("timestamp_ntz"))
              .withColumn("_timestamp", F.lit(1).cast("long")))
    folder = os.path.join(tmp_dir, "bronze")
    _arrive(bronze.where(F.col("_file_path") == trips.JAN), folder, "a")
    lake, ckpt = _lake(spark, os.path.join(tmp_dir, "lake")), os.path.join(tmp_dir, "ckpt")
    loads.stream_bronze_to_silver(spark, folder, bronze.schema, lake, ckpt).awaitTermination()
    _arrive(bronze.where(F.col("_file_path") != trips.JAN), folder, "b")
    loads.stream_bronze_to_silver(spark, folder, bronze.schema, lake, ckpt).awaitTermination()
    silver = lake.silver.read()
    keys = [F.col(k) + F.lit(0.0) if dict(rows.dtypes)[k] == "double" else F.col(k) for k in TRIP_KEY]
    assert silver.count() == rows.select(*keys).distinct().count()


def test_running_hourly_totals_equal_batch_totals(spark, tmp_dir):
    rows = jobs.conform_landing(trips.landed(spark)).toDF(*[c.upper() for c in jobs.CONTRACT_NAMES])
    folder = os.path.join(tmp_dir, "silver")
    _arrive(rows.where(F.col("VENDORID") == 1), folder, "a")
    table = _lake(spark, os.path.join(tmp_dir, "lake")).table("gold", "hourly", "hourly")
    ckpt = os.path.join(tmp_dir, "ckpt")

    def run():
        stream = loads.file_stream(spark, folder, rows.schema, 1)
        totals = aggregates.hourly_trip_totals(stream, "TPEP_PICKUP_DATETIME", "PASSENGER_COUNT")
        aggregates.upsert_totals(totals, table, "pickup_hour", ckpt).awaitTermination()

    run()
    _arrive(rows.where(~(F.col("VENDORID") == 1) | F.col("VENDORID").isNull()), folder, "b")
    run()
    got = sorted((tuple(r) for r in table.read().select("pickup_hour", "tt_passenger").collect()), key=repr)
    want = sorted((tuple(r) for r in bucket_totals(rows, "TPEP_PICKUP_DATETIME", "PASSENGER_COUNT", "hour").collect()),
                  key=repr)
    assert got == want
    trips_total = table.read().agg(F.sum("trips")).collect()[0][0]
    assert trips_total == rows.count()


def test_replayed_micro_batches_change_nothing(spark, tmp_dir):
    rows = jobs.conform_landing(trips.landed(spark), keep=["source_file"])
    lake = _lake(spark, os.path.join(tmp_dir, "lake"))
    clock = iter(range(1000, 2000)).__next__

    bronze_sink = loads.bronze_batch_sink(spark, lake, "/in", clock)
    batch = rows.drop("source_file")
    bronze_sink(batch, 0)
    bronze_sink(batch, 0)
    assert loads.read_stream_bronze(spark, lake).count() == batch.count()
    assert loads.read_stream_bronze_control(spark, lake).count() == 1

    bronze = (rows.withColumnRenamed("source_file", "_file_path")
              .withColumn("_file_modification_time", F.lit(None).cast("timestamp_ntz"))
              .withColumn("_timestamp", F.lit(1).cast("long")))
    silver_sink = loads.silver_batch_sink(spark, lake, "/in", clock)
    silver_sink(bronze, 0)
    first = sorted(map(repr, lake.silver.read().collect()))
    silver_sink(bronze, 0)
    assert sorted(map(repr, lake.silver.read().collect())) == first


def test_resent_trips_survive_restarts_in_any_order(spark, tmp_dir):
    """Made-up trips 1 to 4 in four files, one of them unlisted; the stream restarts after every file."""
    held = {"b": [1, 2, 2, None], "d": [1, 3], "a": [1, 2, 3, None], "c": [4, 4], "x": [1, 4]}
    day = dt.datetime(2023, 1, 1)
    listing = spark.createDataFrame([("a", day), ("b", day), ("c", day), ("d", day - dt.timedelta(1)), ("a", day + dt.timedelta(3))],
                                    "path string, modified_at timestamp_ntz")
    expected = {(1, "a", "d"), (1, "b", "d"), (2, "b", "a"), (3, "a", "d"), (None, "b", "a")}
    for run, order in enumerate(["bdacx", "xcadb"]):
        work = f"{tmp_dir}/{run}"
        for name in order:
            rows = spark.createDataFrame([(trip, name) for trip in held[name]], "trip int, source_file string")
            rows.coalesce(1).write.mode("append").parquet(f"{work}/arriving")
            files = repeats.files_of_trips(file_stream(spark, f"{work}/arriving", rows.schema), listing, ["trip"])
            repeats.report_resent_trips(files, f"{work}/out", f"{work}/checkpoint").awaitTermination()
        found = repeats.read_resent_trips(spark, f"{work}/out", ["trip"]).collect()
        assert len(found) == len(expected) and set(map(tuple, found)) == expected
