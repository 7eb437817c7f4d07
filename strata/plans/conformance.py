"""Conformance of the landing formats to the trip contract, and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.contract import DRIFT_ALIASES, TRIP_SCHEMA
from strata.operators import conform, quality
from strata.plans.inputs import landing_frames, read_table
from strata.plans.jobs import CONTRACT_NAMES, conform_landing


def rename_drifted_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The second landing format with its drifted spellings renamed."""
    return conform.rename_if_present(read_table(spark, tables_dir, "landing_trips_drift"),
                                     DRIFT_ALIASES)


def conform_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first landing format with every contract column cast to its type."""
    return conform.conform_cast(read_table(spark, tables_dir, "landing_trips"), TRIP_SCHEMA,
                                DRIFT_ALIASES)


def conform_fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An older-style file lacking the two newest surcharges gets them back as
    typed NULLs. The file is the second landing format without its congestion
    and airport columns."""
    drift = read_table(spark, tables_dir, "landing_trips_drift")
    older = drift.drop(*[c for c in drift.columns
                         if c.lower() in ("congestion_surcharge", "airport_fee")])
    return conform.conform_fill_missing(older, TRIP_SCHEMA, DRIFT_ALIASES)


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The second landing format conformed to exactly the 19 contract columns."""
    return conform.conform_schema(read_table(spark, tables_dir, "landing_trips_drift"),
                                  TRIP_SCHEMA, DRIFT_ALIASES)


def read_drifting_trip_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both landing formats, each read with its own schema, conformed and
    unioned by name with their source file."""
    return conform_landing(landing_frames(spark, tables_dir), keep=["source_file"])


def conform_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine report: per file, contract column and raw value, the rows
    whose value conformance turned to NULL."""
    parts = [conform.conform_rejects(f, TRIP_SCHEMA, ["source_file"], DRIFT_ALIASES)
             for f in landing_frames(spark, tables_dir)]
    return conform.union_by_name(parts)


def trip_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and NULL counts of each contract column after conformance."""
    return quality.null_profile(conform_landing(landing_frames(spark, tables_dir)), CONTRACT_NAMES)
