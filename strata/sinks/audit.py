"""The control log: one appended row per load.

Each row records the input path and name, the load instant in epoch
milliseconds and the same instant rendered as ``yyyyMMddHHmmss`` in UTC, and
the control folder of the sink (so logs of several sinks can be read
together). Both time fields come from one injected instant.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.time import format_epoch_ms

AUDIT_SCHEMA = ("input_path string, input_name string, last_update bigint, "
                "last_update_human string, control_path string")


def audit_row(spark: SparkSession, input_path: str, input_name: str, now_ms: int,
              control_path: str) -> DataFrame:
    """The one-row control entry of a load at ``now_ms``."""
    instant = F.lit(int(now_ms)).cast("long")
    return spark.range(1).select(
        F.lit(input_path).cast("string").alias("input_path"),
        F.lit(input_name).cast("string").alias("input_name"),
        instant.alias("last_update"),
        format_epoch_ms(instant).alias("last_update_human"),
        F.lit(control_path).cast("string").alias("control_path"))


def append_load_audit(spark: SparkSession, control: str, input_path: str, input_name: str,
                      now_ms: int, control_path: str | None = None) -> None:
    """Append the control entry of one load to the log at ``control``."""
    (audit_row(spark, input_path, input_name, now_ms, control_path or control)
     .coalesce(1).write.mode("append").parquet(control))


def read_load_audit(spark: SparkSession, control: str) -> DataFrame:
    """The control log at ``control``; an absent log reads as empty."""
    try:
        return spark.read.schema(AUDIT_SCHEMA).parquet(control)
    except AnalysisException:
        return spark.createDataFrame([], AUDIT_SCHEMA)


def seed_load_audit(log: DataFrame, control: str) -> None:
    """Start a control log at ``control`` from existing entries."""
    cols = [c.split()[0] for c in AUDIT_SCHEMA.split(", ")]
    log.select(*cols).write.mode("append").parquet(control)


def last_load_per_input(log: DataFrame) -> DataFrame:
    """Latest load per sink and input, the cursor of incremental loads.

    ``loads`` counts distinct instants, so a retried append that repeated a row
    counts once.
    """
    return (log.groupBy("control_path", "input_name")
            .agg(F.max("last_update").alias("last_update"),
                 F.count_distinct("last_update").alias("loads")))


def load_time_agreement(log: DataFrame) -> DataFrame:
    """Each entry's instant rendered in UTC and whether the recorded text
    agrees (NULL when the text is missing)."""
    rendered = format_epoch_ms("last_update")
    return log.select("last_update", rendered.alias("rendered"),
                      (rendered == F.col("last_update_human")).alias("agrees"))


def cursor(log: DataFrame, input_name: str, control_contains: str | None = None) -> int | None:
    """The largest recorded instant for an input (optionally of sinks whose
    control path contains a marker), or None when nothing was recorded."""
    rows = log.where(F.col("input_name") == input_name)
    if control_contains is not None:
        rows = rows.where(F.col("control_path").contains(control_contains))
    got = rows.agg(F.max("last_update").alias("m")).first()
    return None if got is None or got["m"] is None else int(got["m"])
