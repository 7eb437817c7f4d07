"""Silver cleaning steps applied to the stored bronze rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.contract import LINEAGE_COLUMNS, TRIP_KEY
from strata.operators import clean, dedup
from strata.plans import jobs
from strata.plans.inputs import load_instant, read_table
from strata.sources.files import attach_listing_lineage


def blank_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze with zero-length strings turned into NULL."""
    return clean.blank_to_null(read_table(spark, tables_dir, "bronze_trips"))


def uppercase_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze with upper-cased column names."""
    return clean.uppercase_columns(read_table(spark, tables_dir, "bronze_trips"))


def stamp_load_time(spark: SparkSession, tables_dir: str, now_ms: int | None = None) -> DataFrame:
    """Bronze without lineage, restamped with one load instant."""
    bronze = clean.drop_lineage_columns(read_table(spark, tables_dir, "bronze_trips"))
    return clean.stamp_load_time(bronze, load_instant() if now_ms is None else now_ms)


def sanitize_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver cleaning step alone over bronze: latest-file row per trip
    key, blanks to NULL, lineage dropped, names upper-cased."""
    return jobs.sanitize_trips(read_table(spark, tables_dir, "bronze_trips"))


def project_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver narrowed to the five fact columns."""
    return jobs.project_fact(read_table(spark, tables_dir, "silver_trips"))


def dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows deduplicated on the trip key, keeping the row of the most
    recently modified file; ties go to the greatest file name, then the
    greatest remaining values."""
    rows = read_table(spark, tables_dir, "landing_trips")
    listing = read_table(spark, tables_dir, "landing_files")
    with_time = attach_listing_lineage(rows, listing, "source_file").drop(LINEAGE_COLUMNS[0])
    modified = LINEAGE_COLUMNS[1]
    rest = [c for c in rows.columns if c != "source_file"]
    kept = dedup.dedup_latest(with_time, TRIP_KEY, [modified], ["source_file"] + rest)
    return kept.drop(modified)
