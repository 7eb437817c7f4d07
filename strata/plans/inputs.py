"""Where the query plans find their input tables.

The plans read a folder holding one Parquet file (or folder) per table,
``<tables_dir>/<name>.parquet``. The tables are:

* ``landing_files``: listing of the landing folder (path, file_name, period,
  size_bytes, modified_at);
* ``landing_trips`` and ``landing_trips_drift``: rows of the two landing file
  formats, each with ``source_file``;
* ``bronze_trips``: the bronze table read with file lineage;
* ``silver_trips``: the silver table;
* ``load_audit``: the control log of loads;
* ``orders``, ``events``, ``lineitem``: general tables used for spines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.session import workspace
from strata.sinks.tables import Lake, now_ms
from strata.sources.files import attach_listing_lineage

# The landing folder the listing table describes; plans that filter by it take
# it as an argument with this default.
LANDING_FOLDER = "/lake/landing/yellow_taxi_files/"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def landing_frames(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    """The two landing formats, each read with its own physical schema."""
    return [read_table(spark, tables_dir, "landing_trips"),
            read_table(spark, tables_dir, "landing_trips_drift")]


def landing_frames_with_lineage(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    """The two landing formats, each row with its file and the file's listed time."""
    listing = read_table(spark, tables_dir, "landing_files")
    return [attach_listing_lineage(frame, listing).drop("source_file") for frame in landing_frames(spark, tables_dir)]


def fresh_lake(spark: SparkSession, label: str) -> Lake:
    """An empty lake in a fresh folder of the shared work area, with its own
    catalog namespace."""
    return Lake(spark, workspace(spark, label), namespace=f"s{uuid.uuid4().hex[:10]}_")


def load_instant() -> int:
    return now_ms()
