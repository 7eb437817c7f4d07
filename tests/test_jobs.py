"""Rerun, restart and equivalence laws of the load jobs."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from strata.contract import FACT_COLUMNS, STAMP, TRIP_KEY, upper_key
from strata.plans import jobs
from strata.sinks import tables
from strata.sinks.audit import read_load_audit, seed_load_audit
from strata.sinks.tables import Lake
from strata.sources.files import attach_listing_lineage
from tests import trips
from tests.conftest import data_dir

KEY_UP = upper_key()


def _lake(spark, tmp_dir):
    return Lake(spark, tmp_dir, namespace=f"t{uuid.uuid4().hex[:8]}_")


def _business(df):
    cols = [c for c in df.columns if c != STAMP]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def _distinct_keys(df, keys):
    normalized = [F.col(k) + F.lit(0.0) if dict(df.dtypes)[k] == "double" else F.col(k) for k in keys]
    return df.select(*normalized).distinct().count()


def test_bronze_load_replaces_key_groups_and_reruns(spark, tmp_dir):
    lake = _lake(spark, tmp_dir)
    batch = jobs.conform_landing(trips.landed(spark))
    first = jobs.build_bronze(lake, batch, 1000, "/in")
    assert first.count() == len(trips.ROWS1) + len(trips.ROWS2)
    second = jobs.build_bronze(lake, batch, 2000, "/in")
    assert _business(second) == _business(first)
    assert {r[STAMP] for r in second.collect()} == {2000}
    assert read_load_audit(spark, lake.bronze.control).count() == 2


def test_silver_keeps_latest_file_and_reruns_without_change(spark, tmp_dir):
    lake = _lake(spark, tmp_dir)
    rows = jobs.conform_landing(trips.landed(spark), keep=["source_file"])
    with_lineage = attach_listing_lineage(rows, trips.listing(spark)).drop("source_file")
    first = jobs.build_silver(lake, with_lineage, 1000, "/in")
    assert first.count() == _distinct_keys(rows, TRIP_KEY)
    assert first.columns == [c.upper() for c in rows.columns if c != "source_file"] + [STAMP]
    late_jan = first.where((F.col("TPEP_PICKUP_DATETIME") == dt.datetime(2023, 1, 1, 10)))
    assert [r.CONGESTION_SURCHARGE for r in late_jan.collect()] == [None]
    flags = {r.STORE_AND_FWD_FLAG for r in first.collect()}
    assert "" not in flags and " " in flags
    second = jobs.build_silver(lake, with_lineage, 2000, "/in")
    assert _business(second) == _business(first)
    assert {r[STAMP] for r in second.collect()} == {1000}


def test_refresh_reruns_and_picks_up_late_files(spark, tmp_dir):
    lake = _lake(spark, tmp_dir)
    early = trips.landed(spark, trips.ROWS1, trips.ROWS2[:2])
    fact1 = jobs.refresh_lakehouse(lake, early, 1000)
    conformed = jobs.conform_landing(early)
    assert fact1.count() == _distinct_keys(conformed, TRIP_KEY)
    assert fact1.columns == FACT_COLUMNS + [STAMP]
    fact2 = jobs.refresh_lakehouse(lake, early, 2000)
    assert _business(fact2) == _business(fact1)
    everything = trips.landed(spark)
    fact3 = jobs.refresh_lakehouse(lake, everything, 3000)
    assert fact3.count() == _distinct_keys(jobs.conform_landing(everything), TRIP_KEY)
    assert lake.calendar.read().count() == 8760
    for name in ("bronze.yellow_taxi", "silver.yellow_taxi", "gold.f_yellow_taxi", "gold.d_calendar"):
        assert spark.catalog.tableExists(name)
    assert spark.table("gold.f_yellow_taxi").count() == fact3.count()
    assert spark.table("silver.yellow_taxi").count() == lake.silver.read().count()
    before = {r[0]: r for r in spark.sql(f"SHOW PARTITIONS {lake.fact.identifier}").collect()}
    late_only = trips.landed(spark, trips.ROWS1[:0], trips.ROWS2[2:])
    fact4 = jobs.refresh_lakehouse(lake, late_only, 4000)
    assert _business(fact4) == _business(fact3)
    stamps = {r.TPEP_PICKUP_DATETIME.strftime("%Y-%m"): r._timestamp for r in fact4.collect()
              if r.TPEP_PICKUP_DATETIME is not None}
    assert stamps["2023-01"] == 4000 and stamps["2023-03"] == 3000
    assert set(before) == {r[0] for r in spark.sql(f"SHOW PARTITIONS {lake.fact.identifier}").collect()}
    published = sorted((r.schema_name, r.table_name) for r in jobs.publish_lake(lake).collect())
    assert published == [("bronze", "yellow_taxi"), ("gold", "d_calendar"), ("gold", "f_yellow_taxi"),
                         ("silver", "yellow_taxi")]


def test_backfill_equals_one_full_load_and_restarts(spark, tmp_dir):
    lst, frames = trips.listing(spark), trips.landed(spark)
    folder = "/lake/landing/yellow_taxi_files/"
    by_period = _lake(spark, tmp_dir + "/a")
    silver = jobs.monthly_backfill(by_period, lst, frames, folder, 1000)
    full = _lake(spark, tmp_dir + "/b")
    rows = jobs.conform_landing(frames, keep=["source_file"])
    one = jobs.build_silver(full, attach_listing_lineage(rows, lst).drop("source_file"), 1000, "/in")
    assert sorted(map(repr, silver.select(*KEY_UP).collect())) == sorted(map(repr, one.select(*KEY_UP).collect()))
    assert read_load_audit(spark, by_period.silver.control).count() == 3

    resumed = _lake(spark, tmp_dir + "/c")
    jobs.monthly_backfill(resumed, lst.where(F.col("period") == "2023-01"), frames, folder, 1000)
    assert read_load_audit(spark, resumed.silver.control).count() == 1
    again = jobs.monthly_backfill(resumed, lst, frames, folder, 5000)
    assert read_load_audit(spark, resumed.silver.control).count() == 3
    assert sorted(map(repr, again.select(*KEY_UP).collect())) == sorted(map(repr, one.select(*KEY_UP).collect()))


def test_incremental_load_takes_only_newer_rows(spark, tmp_dir):
    lake = _lake(spark, tmp_dir)
    rows = jobs.conform_landing(trips.landed(spark), keep=["source_file"])
    base = attach_listing_lineage(rows, trips.listing(spark)).drop("source_file")
    old = base.where(F.col("tpep_pickup_datetime") < dt.datetime(2023, 2, 1)).withColumn(STAMP, F.lit(100).cast("long"))
    new = base.where(F.col("tpep_pickup_datetime") >= dt.datetime(2023, 2, 1)).withColumn(STAMP, F.lit(300).cast("long"))
    nulls = old.limit(1).withColumn(STAMP, F.lit(None).cast("long"))
    bronze = old.unionByName(new).unionByName(nulls)
    jobs.build_silver(lake, old, 150, "/in", audit_instant=200)
    before = lake.silver.read().count()
    after = jobs.incremental_silver_load(lake, bronze, 400)
    assert after.count() == before + _distinct_keys(new, TRIP_KEY)
    log = read_load_audit(spark, lake.silver.control)
    assert max(r.last_update for r in log.collect()) == 300
    rerun = jobs.incremental_silver_load(lake, bronze, 500)
    assert _business(rerun) == _business(after)
    assert read_load_audit(spark, lake.silver.control).count() == log.count()


def test_incremental_load_without_log_reads_everything(spark, tmp_dir):
    lake = _lake(spark, tmp_dir)
    rows = jobs.conform_landing(trips.landed(spark), keep=["source_file"])
    bronze = (attach_listing_lineage(rows, trips.listing(spark)).drop("source_file")
              .withColumn(STAMP, F.lit(None).cast("long")))
    seed_load_audit(spark.createDataFrame([], "input_path string, input_name string, last_update bigint, "
                                              "last_update_human string, control_path string"), lake.silver.control)
    out = jobs.incremental_silver_load(lake, bronze, 400)
    assert out.count() == _distinct_keys(rows, TRIP_KEY)


def test_refresh_from_a_landing_folder_of_two_formats(spark, tmp_dir):
    import os
    folder = os.path.join(tmp_dir, "landing")
    os.makedirs(folder)
    for name, frame in zip(("format1", "format2"), trips.landed(spark)):
        side = os.path.join(tmp_dir, name)
        frame.drop("source_file").coalesce(1).write.parquet(side)
        part = [f for f in os.listdir(side) if f.endswith(".parquet")][0]
        os.rename(os.path.join(side, part), os.path.join(folder, f"{name}.parquet"))
    lake = _lake(spark, os.path.join(tmp_dir, "lake"))
    fact = jobs.refresh_from_folder(lake, folder, 1000)
    assert fact.count() == _distinct_keys(jobs.conform_landing(trips.landed(spark)), TRIP_KEY)


def test_backfill_without_data_files_gives_an_empty_silver(spark, tmp_dir):
    lake = _lake(spark, tmp_dir)
    listing = trips.listing(spark).where(F.col("period").isNull())
    out = jobs.monthly_backfill(lake, listing, trips.landed(spark), "/lake/landing/yellow_taxi_files/", 1)
    assert out.count() == 0
    assert out.columns == [c.upper() for c in jobs.CONTRACT_NAMES] + [STAMP]


def test_silver_load_bounds_what_a_task_sorts(spark, tmp_dir, monkeypatch):
    name, seen = "spark.sql.files.maxPartitionBytes", []
    before = spark.conf.get(name)
    load = tables.LakeTable.create_or_merge

    def watched(*args, **kwargs):
        seen.append(spark.conf.get(name))
        return load(*args, **kwargs)

    monkeypatch.setattr(tables.LakeTable, "create_or_merge", watched)
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/bronze_trips.parquet")
    jobs.build_silver(_lake(spark, tmp_dir), rows, 1000, "/landing")
    assert seen == [f"{16 << 20}b"]
    assert spark.conf.get(name) == before
    for size in ("1m", "1024k", str(1 << 20)):  # a smaller setting of the session stays
        spark.conf.set(name, size)
        with tables.small_scans(spark):
            assert spark.conf.get(name) == f"{1 << 20}b"
        assert spark.conf.get(name) == size
    spark.conf.set(name, before)


def test_cleaning_reads_file_names_only_where_they_decide(spark, tmp_dir):
    t = "timestamp_ntz'2023-01-05'"
    rows = spark.sql(f"""SELECT * FROM VALUES (1, 'x', 'b', {t}), (1, 'x', 'a', {t}), (1, 'w', 'c', {t}), (2, NULL, NULL, NULL),
                         (2, NULL, 'a', NULL), (NULL, 'y', 'a', {t}), (NULL, 'z', 'a', NULL) AS v(k, v, _file_path, _file_modification_time)""")
    rows.write.parquet(f"{tmp_dir}/rows")
    stored = spark.read.parquet(f"{tmp_dir}/rows")
    last = jobs.sanitize_trips(stored, ["k"])
    assert sorted(map(tuple, last.collect()), key=repr) == [(1, "x"), (2, None), (None, "y")]
    assert "_file_path" not in last._jdf.queryExecution().executedPlan().toString()
    first = jobs.sanitize_trips(stored.select("k", "_file_path", "v", "_file_modification_time"), ["k"])
    assert sorted(map(tuple, first.collect()), key=repr) == [(1, "w"), (2, None), (None, "y")]
