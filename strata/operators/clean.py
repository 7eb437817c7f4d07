"""Cleaning steps of the silver layer and the load stamp."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.contract import LINEAGE_COLUMNS, STAMP
from strata.util import col_of


def blank_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn zero-length values into NULL in string and binary columns.

    No trimming: ``' '`` stays. Other types are untouched, so the step can be
    applied to any table. Applying it twice equals applying it once.
    """
    wanted = set(columns) if columns is not None else None
    cols = []
    for f in df.schema.fields:
        c = col_of(df, f.name)
        text_like = isinstance(f.dataType, (T.StringType, T.BinaryType))
        if text_like and (wanted is None or f.name in wanted):
            cols.append(F.when(F.length(c) == 0, F.lit(None)).otherwise(c).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def uppercase_columns(df: DataFrame) -> DataFrame:
    """Upper-case every column name; values, types and order are kept, and a
    name with a dot keeps its dot."""
    names = [c.upper() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"upper-casing makes column names collide: {df.columns}")
    return df.toDF(*names)


def drop_lineage_columns(df: DataFrame, names: Iterable[str] = LINEAGE_COLUMNS) -> DataFrame:
    """Remove lineage columns by exact name (any case)."""
    drop = {n.lower() for n in names}
    return df.select(*[col_of(df, c) for c in df.columns if c.lower() not in drop])


def stamp_load_time(df: DataFrame, now_ms: int, column: str = STAMP) -> DataFrame:
    """Stamp every row with the same load instant (epoch ms) in ``column``.

    An earlier stamp, in any letter case, is replaced, so exactly one stamp
    column remains, at the end.
    """
    keep = [col_of(df, c) for c in df.columns if c.lower() != column.lower()]
    return df.select(*keep, F.lit(int(now_ms)).cast("long").alias(column))
