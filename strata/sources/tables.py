"""Reading layer tables: full snapshots and incremental slices."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.contract import STAMP
from strata.util import quote


class TableNotFoundError(LookupError):
    """A table that was expected to exist does not."""


def extract_full(spark: SparkSession, table: str, fmt: str = "parquet",
                 options: Mapping[str, str] | None = None, alias: str | None = None,
                 missing_ok: bool = False) -> DataFrame | None:
    """Read a table's current snapshot: a catalog name, or a location read with
    ``fmt`` and pass-through reader ``options``.

    A missing table raises :class:`TableNotFoundError` naming it, or returns
    ``None`` with ``missing_ok``.
    """
    try:
        if "/" not in table and ":" not in table and spark.catalog.tableExists(table):
            df = spark.table(table)
        else:
            df = spark.read.format(fmt).options(**dict(options or {})).load(table)
    except AnalysisException as exc:
        if missing_ok:
            return None
        raise TableNotFoundError(f"table {table!r} does not exist") from exc
    return df.alias(alias) if alias else df


def extract_incremental(df: DataFrame, since: int | None, column: str = STAMP) -> DataFrame:
    """Rows whose ``column`` is strictly greater than ``since``.

    ``since=None`` means no threshold (every row, NULL stamps included);
    ``since=0`` is a real threshold. NULL stamps never pass a threshold. The
    comparison is on the bare column, so it reaches the Parquet scan as a
    pushed filter.
    """
    if since is None:
        return df
    return df.where(F.col(quote(column)) > F.lit(int(since)))
