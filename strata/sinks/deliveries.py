"""Which landing files a lake has loaded, and which it has taken back.

A small log beside bronze's control log holds one row per file and event. A
refresh asks it which files are new; a file that was withdrawn stays out until
its source sends it again with a later modification time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.contract import LINEAGE_COLUMNS
from strata.sinks.tables import Lake

LOADED, WITHDRAWN = "loaded", "withdrawn"
_PATH, _MODIFIED = LINEAGE_COLUMNS
_SCHEMA = f"{_PATH} string, {_MODIFIED} timestamp_ntz, event string, at bigint"


def read_deliveries(lake: Lake) -> DataFrame:
    """The log; empty when nothing was recorded."""
    try:
        return lake.spark.read.schema(_SCHEMA).parquet(f"{lake.bronze.control}_files")
    except AnalysisException:
        return lake.spark.createDataFrame([], _SCHEMA)


def record_deliveries(lake: Lake, files: DataFrame, event: str, at: int) -> None:
    """Append one row per distinct file of ``files`` (rows with lineage).

    The few rows are gathered by a shuffle of their own: ``coalesce`` would let a
    single task do, and keep in memory, the grouping of all rows.
    """
    (files.where(F.col(_PATH).isNotNull()).groupBy(_PATH).agg(F.max(_MODIFIED).alias(_MODIFIED))
     .select(_PATH, _MODIFIED, F.lit(event).alias("event"), F.lit(int(at)).cast("long").alias("at"))
     .repartition(1).write.mode("append").parquet(f"{lake.bronze.control}_files"))


def without_withdrawn(lake: Lake, rows: DataFrame) -> DataFrame:
    """``rows`` (with lineage) without those of withdrawn files."""
    return _unless_logged(rows, read_deliveries(lake).where(F.col("event") == WITHDRAWN))


def new_files(lake: Lake, files: DataFrame) -> DataFrame:
    """The ``files`` (path and modification time, named as lineage) that were neither loaded nor withdrawn."""
    return _unless_logged(files, read_deliveries(lake))


def _unless_logged(rows: DataFrame, log: DataFrame) -> DataFrame:
    """``rows`` without those of files that the log has as new or newer. A file
    without a modification time counts as unchanged."""
    seen = log.groupBy(F.col(_PATH).alias("seen_path")).agg(F.max(_MODIFIED).alias("seen_modified"))
    unchanged = F.coalesce(F.col(_MODIFIED) <= F.col("seen_modified"), F.lit(True))
    return rows.join(seen, (F.col(_PATH) == F.col("seen_path")) & unchanged, "left_anti")
