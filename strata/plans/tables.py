"""Merges, sinks and extracts over the stored bronze and silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.contract import LINEAGE_COLUMNS, STAMP, TRIP_KEY, upper_key
from strata.operators import clean, dedup, merge
from strata.plans.inputs import fresh_lake, load_instant, read_table, table_path
from strata.plans.jobs import conform_landing
from strata.sources import tables as sources


def latest_bronze_batch(bronze: DataFrame) -> DataFrame:
    """The rows of bronze's latest load (largest stamp), lineage dropped, names
    upper-cased, one row per trip key: the greatest in file path, then in the
    other columns in table order.

    The largest stamp is a one-row global aggregate joined back on the stamp,
    so the filter stays in the plan and the aggregate is broadcast.
    """
    top = bronze.agg(F.max(STAMP).alias("__top"))
    latest = bronze.join(F.broadcast(top), F.col(STAMP) == F.col("__top")).drop("__top")
    rest = [c for c in bronze.columns if c != LINEAGE_COLUMNS[0]]
    one = dedup.dedup_latest(latest, TRIP_KEY, [LINEAGE_COLUMNS[0]], rest)
    return clean.uppercase_columns(clean.drop_lineage_columns(one))


def merge_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver after a null-safe upsert of bronze's latest batch; matched rows
    keep their stamp."""
    target = read_table(spark, tables_dir, "silver_trips")
    source = latest_bronze_batch(read_table(spark, tables_dir, "bronze_trips"))
    return merge.merge_upsert(target, source, upper_key(), preserve=(STAMP,), null_safe=True)


def merge_upsert_strict_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same upsert with plain key equality: a key with a NULL part never
    matches, so its source row is inserted again on every run."""
    target = read_table(spark, tables_dir, "silver_trips")
    source = latest_bronze_batch(read_table(spark, tables_dir, "bronze_trips"))
    return merge.merge_upsert(target, source, upper_key(), preserve=(STAMP,), null_safe=False)


def replace_key_groups(spark: SparkSession, tables_dir: str, now_ms: int | None = None) -> DataFrame:
    """Bronze after loading the conformed second landing format by replacing
    whole key groups."""
    target = clean.drop_lineage_columns(read_table(spark, tables_dir, "bronze_trips"))
    batch = clean.stamp_load_time(
        conform_landing([read_table(spark, tables_dir, "landing_trips_drift")]),
        load_instant() if now_ms is None else now_ms)
    return merge.replace_key_groups(target, batch, TRIP_KEY)


def create_or_merge_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver after the create-or-merge sink loads bronze (lineage dropped,
    names upper-cased, one row per trip key)."""
    bronze = clean.uppercase_columns(clean.drop_lineage_columns(
        read_table(spark, tables_dir, "bronze_trips")))
    source = dedup.dedup_latest(bronze, upper_key(), [])
    lake = fresh_lake(spark, "create_or_merge")
    table = lake.silver.attach(table_path(tables_dir, "silver_trips"))
    table.create_or_merge(source, upper_key(), preserve=(STAMP,), null_safe=True)
    return table.read()


def overwrite_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze (lineage dropped) written as a table's new version and read back."""
    lake = fresh_lake(spark, "overwrite")
    table = lake.bronze
    table.overwrite(clean.drop_lineage_columns(read_table(spark, tables_dir, "bronze_trips")))
    return table.read()


def extract_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver's current snapshot as stored."""
    return sources.extract_full(spark, table_path(tables_dir, "silver_trips"))


def extract_incremental(spark: SparkSession, tables_dir: str, since: int | None = None) -> DataFrame:
    """Bronze rows stamped strictly after ``since``; by default the second
    smallest distinct stamp of the table."""
    bronze = read_table(spark, tables_dir, "bronze_trips")
    if since is None:
        lowest = bronze.agg(F.min(STAMP)).first()[0]
        second = (bronze.where(F.col(STAMP) > F.lit(lowest)).agg(F.min(STAMP)).first()[0]
                  if lowest is not None else None)
        since = second if second is not None else lowest
    return sources.extract_incremental(bronze, since)
