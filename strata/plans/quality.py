"""Data-quality reports over landing, bronze and silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.contract import LINEAGE_COLUMNS, TRIP_KEY, TRIP_SCHEMA, upper_key
from strata.operators import quality
from strata.plans.inputs import landing_frames, read_table


def landing_file_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed landing files against the files the trip rows name: rows per
    file, listed files without rows and rows from unlisted files."""
    return quality.reconcile_listing(read_table(spark, tables_dir, "landing_files"),
                                     landing_frames(spark, tables_dir))


def stray_pickup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file, trips picked up before or after the month the file is
    named for."""
    return quality.stray_pickups(landing_frames(spark, tables_dir))


def trip_key_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip keys stored more than once in bronze, with their rows, distinct
    versions, data files and latest file time."""
    return quality.key_versions(read_table(spark, tables_dir, "bronze_trips"), TRIP_KEY,
                                [f.name for f in TRIP_SCHEMA.fields],
                                LINEAGE_COLUMNS[0], LINEAGE_COLUMNS[1])


def silver_bronze_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip keys of bronze and silver side by side with row counts."""
    return quality.reconcile_keys(read_table(spark, tables_dir, "bronze_trips"),
                                  read_table(spark, tables_dir, "silver_trips"),
                                  TRIP_KEY, upper_key(), TRIP_KEY, "bronze", "silver")


def repeated_rows_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw landing file: rows, exact repeated rows and repeated trip keys."""
    parts = [quality.repeated_rows(f, TRIP_KEY, "source_file") for f in landing_frames(spark, tables_dir)]
    return parts[0].unionByName(parts[1])


def trip_duration_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup month of silver: trips, and those whose drop-off is before
    the pickup, equal to it, or more than a day after it."""
    return quality.duration_anomalies(read_table(spark, tables_dir, "silver_trips"),
                                      "TPEP_PICKUP_DATETIME", "TPEP_DROPOFF_DATETIME")


def late_rows_per_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file and earlier pickup month: trips that arrived in a later
    month's file."""
    return quality.late_rows(landing_frames(spark, tables_dir))


def silver_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows per load stamp, and whether silver's control log records
    that load."""
    return quality.rows_per_load(read_table(spark, tables_dir, "silver_trips"),
                                 read_table(spark, tables_dir, "load_audit"), "_timestamp", "/silver/")
