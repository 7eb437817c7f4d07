"""Extracts, listings, the control log and versioned tables."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strata.sinks.audit import append_load_audit, last_load_per_input, load_time_agreement, read_load_audit
from strata.sinks.tables import Lake, by_month, publish_lake_table, publish_tables
from strata.sources.files import list_folder, manifest_from_listing, with_file_lineage
from strata.sources.tables import TableNotFoundError, extract_full, extract_incremental


def test_incremental_thresholds(spark):
    df = spark.createDataFrame([(100,), (200,), (300,), (None,)], "_timestamp bigint")
    assert [r[0] for r in extract_incremental(df, 200).collect()] == [300]
    assert extract_incremental(df, 0).count() == 3
    assert extract_incremental(df, None).count() == 4


def test_incremental_filter_reaches_the_scan(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t")
    spark.range(10).select(F.col("id").alias("_timestamp")).write.parquet(path)
    plan = extract_incremental(spark.read.parquet(path), 5)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(_timestamp), GreaterThan(_timestamp,5)]" in plan


def test_missing_table_is_a_clear_error_or_nothing(spark, tmp_dir):
    missing = os.path.join(tmp_dir, "nope")
    with pytest.raises(TableNotFoundError, match="nope"):
        extract_full(spark, missing)
    assert extract_full(spark, missing, missing_ok=True) is None


def test_audit_row_and_cursor(spark, tmp_dir):
    control = os.path.join(tmp_dir, "_control_table")
    append_load_audit(spark, control, "/in", "trips", 1700000000000)
    append_load_audit(spark, control, "/in", "trips", 1700000000000)
    append_load_audit(spark, control, "/in", "trips", 1700000005000)
    log = read_load_audit(spark, control)
    assert log.count() == 3
    assert {r.last_update_human for r in log.collect()} == {"20231114221320", "20231114221325"}
    cur = last_load_per_input(log).collect()[0]
    assert (cur.last_update, cur.loads) == (1700000005000, 2)
    assert all(r.agrees for r in load_time_agreement(log).collect())


def test_listing_keeps_direct_children_only(spark):
    listing = spark.createDataFrame(
        [("/l/f/a.parquet",), ("/l/f/_SUCCESS",), ("/l/f/archive/b.parquet",), ("/l/g/c.parquet",), ("/L/f/d.parquet",)],
        "path string").withColumn("size_bytes", F.lit(1)).withColumn("modified_at", F.lit(None).cast("timestamp_ntz"))
    got = sorted(r.path for r in manifest_from_listing(listing, "/l/f/").collect())
    assert got == ["/l/f/_SUCCESS", "/l/f/a.parquet"]


def test_list_folder_and_file_lineage(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "landing")
    spark.range(3).coalesce(1).write.parquet(folder)
    spark.range(2).coalesce(1).write.parquet(os.path.join(folder, "nested"))
    listed = list_folder(spark, folder).collect()
    assert len(listed) == 1 and listed[0].path.endswith(".parquet") and "nested" not in listed[0].path
    rows = with_file_lineage(spark.read.parquet(listed[0].path)).collect()
    assert len(rows) == 3 and all(r._file_path == listed[0].path for r in rows)


def test_versioned_table_rewrites_never_touch_the_read_version(spark, tmp_dir):
    lake = Lake(spark, tmp_dir, namespace="t_versions_")
    table = lake.table("silver", "generic", "generic")
    assert not table.exists()
    table.create_or_merge(spark.createDataFrame([(1, "a", 1)], "k int, v string, _timestamp bigint"), ["k"])
    first = table.location()
    before = table.read()
    table.create_or_merge(spark.createDataFrame([(1, "b", 2), (2, "c", 2)], "k int, v string, _timestamp bigint"), ["k"])
    assert table.location() != first
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "b", 1), (2, "c", 2)]
    assert [tuple(r) for r in before.collect()] == [(1, "a", 1)]
    assert table.create_or_merge(None, ["k"]) is None


def test_publish_creates_external_tables(spark, tmp_dir):
    path = os.path.join(tmp_dir, "data")
    spark.range(4).write.parquet(path)
    out = publish_tables(spark, {"t_pub.numbers": path}, database_root=tmp_dir)
    assert [tuple(r) for r in out.collect()] == [("t_pub", "numbers", path)]
    assert spark.table("t_pub.numbers").count() == 4
    publish_tables(spark, {"t_pub.numbers": path}, database_root=tmp_dir)
    assert spark.table("t_pub.numbers").count() == 4
    assert os.path.exists(path)


def test_partitioned_merge_rewrites_only_touched_months(spark, tmp_dir):
    lake = Lake(spark, tmp_dir, namespace="t_parts_")
    table = lake.table("silver", "trips", "trips", partitioning=by_month("ts"))
    schema = "k int, ts timestamp_ntz, v string, _timestamp bigint"
    jan, feb = dt.datetime(2023, 1, 5), dt.datetime(2023, 2, 5)
    table.create_or_merge(spark.createDataFrame([(1, jan, "a", 1), (2, feb, "b", 1), (3, None, "n", 1)], schema),
                          ["k", "ts"])
    def locations():
        out = {}
        for r in spark.sql(f"SHOW PARTITIONS {table.identifier}").collect():
            spec = r[0].replace("=", " = '", 1) + "'"
            out[r[0]] = [x[1] for x in spark.sql(f"DESCRIBE TABLE EXTENDED {table.identifier} PARTITION ({spec})").collect()
                         if x[0] == "Location"][0]
        return out
    before = locations()
    assert set(before) == {"pickup_month=2023-01", "pickup_month=2023-02", "pickup_month=unknown"}
    table.create_or_merge(spark.createDataFrame([(2, feb, "B", 2), (4, dt.datetime(2023, 3, 1), "c", 2)], schema),
                          ["k", "ts"])
    after = locations()
    assert after["pickup_month=2023-01"] == before["pickup_month=2023-01"]
    assert after["pickup_month=unknown"] == before["pickup_month=unknown"]
    assert after["pickup_month=2023-02"] != before["pickup_month=2023-02"]
    assert "pickup_month=2023-03" in after
    rows = sorted((r.k, r.v, r._timestamp) for r in table.read().collect())
    assert rows == [(1, "a", 1), (2, "B", 1), (3, "n", 1), (4, "c", 2)]
    assert table.read().columns == ["k", "ts", "v", "_timestamp"]
    assert table.read(lineage=True).columns == ["k", "ts", "v", "_timestamp", "_file_path", "_file_modification_time"]


def test_publishing_a_table_under_its_own_name_keeps_it(spark, tmp_dir):
    table = Lake(spark, tmp_dir, namespace="t_own_").table("silver", "numbers", "numbers")
    table.overwrite(spark.range(3).toDF("n"))
    assert publish_lake_table(spark, table.identifier, table)[2] == table.location()
    assert table.read().count() == 3
    publish_lake_table(spark, "t_own_published.numbers", table, tmp_dir)
    assert spark.table("t_own_published.numbers").count() == table.read().count() == 3
