"""Taking back landing files, and going on with a lake known only by its folder."""

from __future__ import annotations

import glob
import uuid

import pytest
from pyspark.sql import functions as F

from strata.contract import LINEAGE_COLUMNS, STAMP
from strata.plans import jobs
from strata.sinks import tables
from strata.sinks.deliveries import LOADED, read_deliveries, record_deliveries
from strata.sinks.tables import Lake
from strata.sources.files import attach_listing_lineage
from tests import trips
from tests.compare import assert_same_rows

FILES = (trips.JAN, trips.FEB, trips.MAR, trips.JAN_LATE)


def _landed(spark, keep):
    """The made-up landing rows of the files that ``keep`` accepts, with lineage."""
    return [attach_listing_lineage(f.where(f.source_file.isin([p for p in FILES if keep(p)])), trips.listing(spark)).drop("source_file")
            for f in trips.landed(spark)]


def _lake(spark, root):
    return Lake(spark, root, namespace=f"t{uuid.uuid4().hex[:8]}_")


def _layers(lake):
    out = []
    for table in (lake.bronze, lake.silver, lake.fact):
        rows = table.read()
        out.append(sorted((tuple(r) for r in rows.drop(STAMP).collect()), key=repr))
    return out


def _named(spark, *files):
    return spark.createDataFrame([(f,) for f in files], f"{LINEAGE_COLUMNS[0]} string")


def test_withdrawn_files_leave_no_trace(spark, tmp_dir):
    lake = _lake(spark, f"{tmp_dir}/a")
    jobs.refresh_lakehouse(lake, _landed(spark, lambda p: p != trips.JAN_LATE), 1000)
    before = _layers(lake)
    jobs.refresh_lakehouse(lake, _landed(spark, lambda p: p == trips.JAN_LATE), 2000)
    assert _layers(lake) != before  # the late file replaced a trip of January
    jobs.withdraw_files(lake, _named(spark, trips.JAN_LATE), 3000)
    assert _layers(lake) == before

    # February's file alone holds a trip of 2008: that month is left empty.
    jobs.withdraw_files(lake, _named(spark, trips.FEB, "/never/loaded"), 4000)
    other = _lake(spark, f"{tmp_dir}/b")
    jobs.refresh_lakehouse(other, _landed(spark, lambda p: p in (trips.JAN, trips.MAR)), 1000)
    expected = _layers(other)
    assert _layers(lake) == expected
    jobs.withdraw_files(lake, _named(spark, trips.FEB, trips.JAN_LATE), 5000)
    assert _layers(lake) == expected
    jobs.refresh_lakehouse(lake, _landed(spark, lambda p: True), 6000)
    assert _layers(lake) == expected

    # Another application, whose catalog is empty, finds the same rows and goes on.
    again = _lake(spark, f"{tmp_dir}/a")
    assert _layers(again) == expected
    jobs.withdraw_files(again, _named(spark, trips.MAR), 7000)
    assert again.bronze.read().count() == sum(r[-1] == trips.JAN for r in trips.ROWS1)


def test_withdrawal_looks_for_vanished_trips_once(spark, tmp_dir, monkeypatch):
    """Silver's rows are joined with trips that are already known, not with a search for them."""
    lake, plans = _lake(spark, tmp_dir), {}
    jobs.refresh_lakehouse(lake, _landed(spark, lambda p: True), 1000)
    replace = tables.LakeTable.replace_partitions

    def watched(table, df, *args):
        plans[table.identifier] = df._jdf.queryExecution().optimizedPlan().toString()
        return replace(table, df, *args)

    monkeypatch.setattr(tables.LakeTable, "replace_partitions", watched)
    jobs.withdraw_files(lake, _named(spark, trips.FEB), 2000)
    assert plans[lake.silver.identifier].count("Join LeftAnti") == 3


def test_published_names_show_later_loads(spark, tmp_dir):
    lake = _lake(spark, tmp_dir)
    jobs.refresh_lakehouse(lake, _landed(spark, lambda p: p == trips.JAN), 1000)
    jobs.build_bronze(lake, jobs.conform_landing(_landed(spark, lambda p: p == trips.MAR)), 2000, "/in")
    assert spark.table("bronze.yellow_taxi").count() == lake.bronze.read().count() == 7


def test_backfill_goes_on_in_another_application(spark, tmp_dir):
    frames, listing, folder = trips.landed(spark), trips.listing(spark), "/lake/landing/yellow_taxi_files/"
    jobs.monthly_backfill(_lake(spark, f"{tmp_dir}/a"), listing.where(F.col("period") == "2023-01"), frames, folder, 1000)
    resumed = jobs.monthly_backfill(_lake(spark, f"{tmp_dir}/a"), listing, frames, folder, 2000)
    whole = jobs.monthly_backfill(_lake(spark, f"{tmp_dir}/b"), listing, frames, folder, 1000)
    assert_same_rows(resumed.drop(STAMP).collect(), whole.drop(STAMP).collect())
    third = jobs.monthly_backfill(_lake(spark, f"{tmp_dir}/a"), listing, frames, folder, 3000)
    assert third.count() == whole.count()


def test_compaction_keeps_rows_and_their_first_files(spark, tmp_dir):
    lake = _lake(spark, tmp_dir)
    jobs.refresh_lakehouse(lake, _landed(spark, lambda p: p != trips.JAN_LATE), 1000)
    rows = lake.bronze.read_stored()
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps the rows of a month in several files
    spread = lake.bronze.overwrite(rows.repartition(5))
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    jobs.refresh_lakehouse(lake, _landed(spark, lambda p: p == trips.JAN_LATE), 2000)
    before = [sorted(map(repr, lake.bronze.read_stored().collect())), _layers(lake)]
    with pytest.raises(RuntimeError), pytest.MonkeyPatch.context() as patch:
        patch.setattr(tables, "_content", lambda *_: object())
        lake.bronze.compact()
    assert sorted(map(repr, lake.bronze.read_stored().collect())) == before[0]
    report = jobs.compact_bronze(lake).collect()
    assert [sorted(map(repr, lake.bronze.read_stored().collect())), _layers(lake)] == before
    assert {r.files_after for r in report} == {1}
    assert not [f for month in glob.glob(f"{spread}/pickup_month=2023-0[23]") for f in glob.glob(f"{month}/*.parquet")][1:]
    places = lake.bronze.partition_locations()
    lake.bronze.compact()
    assert lake.bronze.partition_locations() == places
    jobs.withdraw_files(lake, _named(spark, trips.JAN_LATE), 3000)
    assert lake.bronze.read().count() == len(trips.ROWS1) + 2
    assert _layers(_lake(spark, tmp_dir)) == _layers(lake)


def _tasks_by_stage(spark, work):
    """Runs ``work`` and returns how many tasks each of its stages had."""
    context, group = spark.sparkContext, uuid.uuid4().hex
    context.setJobGroup(group, "counted")
    try:
        work()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = [stage for job in status.getJobIdsForGroup(group) for stage in status.getJobInfo(job).stageIds]
    return [status.getStageInfo(stage).numTasks for stage in stages if status.getStageInfo(stage)]


def test_recorded_deliveries_are_grouped_by_many_tasks(spark, tmp_dir):
    lake = _lake(spark, tmp_dir)
    rows = spark.range(0, 1000, 1, 2).selectExpr("concat('f', id % 50) AS _file_path", "timestamp_ntz'2023-01-01' AS _file_modification_time")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = _tasks_by_stage(spark, lambda: record_deliveries(lake, rows, LOADED, 1))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert 8 in tasks and 1 in tasks
    assert read_deliveries(lake).count() == 50


def test_replacing_partitions_computes_the_rows_once(spark, tmp_dir):
    table = _lake(spark, tmp_dir).table("gold", "t", "t", partitioning=tables.by_month("ts"))
    table.overwrite(spark.sql("SELECT 1 AS k, timestamp_ntz'2023-01-05' AS ts UNION ALL SELECT 2, timestamp_ntz'2023-02-05'"))
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.sql("SELECT 3 AS k, timestamp_ntz'2023-02-06' AS ts UNION ALL SELECT 4, timestamp_ntz'2023-03-06'")
    table.replace_partitions(rows.mapInArrow(count, rows.schema), ["2023-01"])
    assert computed.value == 2
    assert sorted(r.k for r in table.read().collect()) == [3, 4]


def test_partitioned_writes_are_not_sorted(spark, tmp_dir):
    """A sort would keep all rows of a task in memory; unsorted rows of one month stay as they come."""
    name, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    lake = _lake(spark, tmp_dir)
    rows = spark.sql("SELECT 1 AS k, timestamp_ntz'2023-01-05' AS ts")
    before = spark.conf.get(name, None)

    class Watched(tables.LakeTable):
        def _writer(self, df):
            seen.append(int(spark.conf.get(name)))
            return super()._writer(df)

    table = lake.table("gold", "w", "w", partitioning=tables.by_month("ts"))
    table.__class__ = Watched
    table.overwrite(rows)
    table.replace_partitions(rows.union(rows))
    table.compact()
    assert seen and min(seen) >= 60  # a few stray dates bring dozens of months into one task
    assert spark.conf.get(name, None) == before
