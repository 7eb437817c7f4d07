"""Physical plans: filters reach the scan, scans read only the needed
columns, small dimensions are broadcast and partitioned merges prune."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from strata.operators.history import add_versions
from strata.plans import analytics, calendar, jobs
from strata.sinks.tables import Lake, by_month
from strata.sources.files import attach_listing_lineage
from tests import trips
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_reads_two_columns(spark):
    plan = _plan(analytics.avg_monthly_revenue(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<TPEP_PICKUP_DATETIME:timestamp_ntz,TOTAL_AMOUNT:double>"]
    assert "Sort " not in plan


def test_calendar_report_pushes_the_year_to_the_scan(spark):
    plan = _plan(calendar.hourly_passengers_on_calendar(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(TPEP_PICKUP_DATETIME), GreaterThanOrEqual(TPEP_PICKUP_DATETIME" in plan


def test_fact_calendar_join_broadcasts_the_calendar(spark):
    plan = _plan(calendar.fact_calendar_join(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_partitioned_merge_reads_only_touched_months(spark, tmp_dir):
    lake = Lake(spark, tmp_dir, namespace="t_prune_")
    table = lake.table("silver", "trips", "trips", partitioning=by_month("ts"))
    schema = "k int, ts timestamp_ntz, v string"
    rows = [(i, dt.datetime(2023, 1 + i % 6, 3), "x") for i in range(30)]
    table.create_or_merge(spark.createDataFrame(rows, schema), ["k", "ts"])
    pruned = spark.table(table.identifier).where(F.col("pickup_month").isin(["2023-02"]))
    plan = _plan(pruned)
    assert "PartitionFilters: [isnotnull(pickup_month" in plan
    assert pruned.count() == 5


def test_merge_makes_no_filter_for_each_key_part(spark, tmp_dir, monkeypatch):
    """The made-up trips come from Python and have no known size, so Spark takes them for huge."""
    lake, plans = Lake(spark, tmp_dir, namespace="t_filters_"), []

    def combine(*args):
        merged = add_versions(*args)
        plans.append(merged._jdf.queryExecution().optimizedPlan().toString())
        return merged

    monkeypatch.setattr(jobs, "add_versions", combine)
    frames = [attach_listing_lineage(f, trips.listing(spark)).drop("source_file") for f in trips.landed(spark)]
    for _ in range(2):
        found = jobs.record_history(lake, frames)
    assert len(plans) == 1 and "bloom_filter_agg" not in plans[0]
    assert found.count() == 10
    assert spark.conf.get("spark.sql.optimizer.runtime.bloomFilter.enabled") == "true"
