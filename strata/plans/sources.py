"""Landing listings, file lineage and the control log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans.inputs import LANDING_FOLDER, fresh_lake, load_instant, read_table
from strata.sinks import audit
from strata.sources import files


def file_manifest(spark: SparkSession, tables_dir: str, landing_folder: str = LANDING_FOLDER) -> DataFrame:
    """Files lying directly in the landing folder, from its listing."""
    return files.manifest_from_listing(read_table(spark, tables_dir, "landing_files"), landing_folder)


def with_file_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows with the path and modification time of their file."""
    return files.attach_listing_lineage(read_table(spark, tables_dir, "landing_trips"),
                                        read_table(spark, tables_dir, "landing_files"))


def append_load_audit(spark: SparkSession, tables_dir: str, now_ms: int | None = None) -> DataFrame:
    """The control log after appending the entry of one bronze load."""
    now = load_instant() if now_ms is None else now_ms
    lake = fresh_lake(spark, "audit")
    control = lake.bronze.control
    audit.seed_load_audit(read_table(spark, tables_dir, "load_audit"), control)
    audit.append_load_audit(spark, control, LANDING_FOLDER.rstrip("/"), "yellow_taxi_files", now,
                            control_path=control)
    return audit.read_load_audit(spark, control)


def last_load_per_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest recorded load per sink and input."""
    return audit.last_load_per_input(read_table(spark, tables_dir, "load_audit"))


def format_load_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged instant rendered in UTC and checked against its text."""
    return audit.load_time_agreement(read_table(spark, tables_dir, "load_audit"))
