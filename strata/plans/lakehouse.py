"""The lake's load jobs run over the given tables.

Each plan opens a fresh lake in the shared work area. Existing tables (the
stored bronze or silver) are attached as the current version of the lake's
table without copying; loads then write new versions next to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.contract import LANDING_INPUT_NAME, LINEAGE_COLUMNS, TRIP_KEY
from strata.operators import clean, merge
from strata.plans import jobs
from strata.plans.inputs import (
    LANDING_FOLDER,
    fresh_lake,
    landing_frames,
    landing_frames_with_lineage,
    load_instant,
    read_table,
    table_path,
)
from strata.sinks.audit import append_load_audit, seed_load_audit


def _bronze_merge(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    return merge.replace_key_groups(clean.drop_lineage_columns(target), batch, keys)


def build_bronze(spark: SparkSession, tables_dir: str, now_ms: int | None = None) -> DataFrame:
    """Bronze after loading both landing formats into the stored bronze table
    by replacing key groups; the load is logged."""
    now = load_instant() if now_ms is None else now_ms
    lake = fresh_lake(spark, "build_bronze")
    lake.bronze.attach(table_path(tables_dir, "bronze_trips"))
    batch = jobs.conform_landing(landing_frames(spark, tables_dir))
    stamped = clean.stamp_load_time(batch, now)
    table = lake.bronze
    table.create_or_merge(stamped, TRIP_KEY, combine=_bronze_merge, materialize=False)
    append_load_audit(spark, table.control, LANDING_FOLDER, LANDING_INPUT_NAME, now)
    return table.read()


def build_silver(spark: SparkSession, tables_dir: str, now_ms: int | None = None) -> DataFrame:
    """Silver after deduplicating, cleaning and merging the stored bronze rows
    into the stored silver table; the load is logged."""
    now = load_instant() if now_ms is None else now_ms
    lake = fresh_lake(spark, "build_silver")
    lake.silver.attach(table_path(tables_dir, "silver_trips"))
    return jobs.build_silver(lake, read_table(spark, tables_dir, "bronze_trips"), now, LANDING_FOLDER)


def build_calendar(spark: SparkSession, tables_dir: str, now_ms: int | None = None) -> DataFrame:
    """The hourly calendar of 2023 with its hashed key, loaded on that key."""
    now = load_instant() if now_ms is None else now_ms
    return jobs.build_calendar(fresh_lake(spark, "build_calendar"), now)


def build_fact(spark: SparkSession, tables_dir: str, now_ms: int | None = None) -> DataFrame:
    """The gold trip fact rebuilt from silver by overwrite."""
    now = load_instant() if now_ms is None else now_ms
    return jobs.build_fact(fresh_lake(spark, "build_fact"),
                           read_table(spark, tables_dir, "silver_trips"), now)


def refresh_lakehouse(spark: SparkSession, tables_dir: str, now_ms: int | None = None) -> DataFrame:
    """The daily refresh from the landed files to the published gold tables,
    starting from an empty lake; returns the gold fact."""
    now = load_instant() if now_ms is None else now_ms
    return jobs.refresh_lakehouse(fresh_lake(spark, "refresh"), landing_frames_with_lineage(spark, tables_dir), now)


def withdraw_landing_files(spark: SparkSession, tables_dir: str, now_ms: int | None = None) -> DataFrame:
    """Bronze after loading every landing file and then taking back the files of
    April 2023 and all first re-issues."""
    now = load_instant() if now_ms is None else now_ms
    lake = fresh_lake(spark, "withdraw")
    jobs.refresh_lakehouse(lake, landing_frames_with_lineage(spark, tables_dir), now)
    listing = read_table(spark, tables_dir, "landing_files")
    bad = listing.where((F.col("period") == "2023-04") | F.col("file_name").endswith("_r1.parquet"))
    return jobs.withdraw_files(lake, bad.select(F.col("path").alias(LINEAGE_COLUMNS[0])), now + 1).select(*jobs.CONTRACT_NAMES)


def silver_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each trip, with the time in which silver showed it."""
    return jobs.record_history(fresh_lake(spark, "history"), landing_frames_with_lineage(spark, tables_dir))


def resent_trips_between_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated trips of each listed file, and how many of them earlier files had brought."""
    found = jobs.summarize_deliveries(fresh_lake(spark, "summaries"), landing_frames_with_lineage(spark, tables_dir))
    return found.toDF("source_file", "delivered_at", "trips_est", "resent_est")


def publish_tables(spark: SparkSession, tables_dir: str, now_ms: int | None = None) -> DataFrame:
    """Register bronze, silver, the gold fact and the calendar by name over
    their locations."""
    now = load_instant() if now_ms is None else now_ms
    lake = fresh_lake(spark, "publish")
    lake.bronze.attach(table_path(tables_dir, "bronze_trips"))
    lake.silver.attach(table_path(tables_dir, "silver_trips"))
    jobs.build_fact(lake, lake.silver.read(), now)
    jobs.build_calendar(lake, now)
    return jobs.publish_lake(lake)


def incremental_silver_load(spark: SparkSession, tables_dir: str, now_ms: int | None = None) -> DataFrame:
    """Silver after merging only the bronze rows stamped after silver's last
    logged load."""
    now = load_instant() if now_ms is None else now_ms
    lake = fresh_lake(spark, "incremental")
    lake.silver.attach(table_path(tables_dir, "silver_trips"))
    log = read_table(spark, tables_dir, "load_audit")
    seed_load_audit(log.where(F.col("control_path").contains("/silver/")), lake.silver.control)
    seed_load_audit(log.where(~F.col("control_path").contains("/silver/")), lake.bronze.control)
    return jobs.incremental_silver_load(lake, read_table(spark, tables_dir, "bronze_trips"), now)


def monthly_backfill(spark: SparkSession, tables_dir: str, now_ms: int | None = None,
                     landing_folder: str = LANDING_FOLDER) -> DataFrame:
    """Silver after backfilling an empty lake one landing period at a time."""
    now = load_instant() if now_ms is None else now_ms
    lake = fresh_lake(spark, "backfill")
    return jobs.monthly_backfill(lake, read_table(spark, tables_dir, "landing_files"),
                                 landing_frames(spark, tables_dir), landing_folder, now)
