"""Latest-record deduplication: one row per business key."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.util import as_column, col_of

_ORDERABLE_EXCLUDED = (T.MapType,)


def key_partition_columns(df: DataFrame, keys: Iterable[str]) -> list[Column]:
    """Key columns for grouping or partitioning, with -0.0 folded into 0.0 so
    that a signed zero never splits a key."""
    out = []
    for k in keys:
        c = col_of(df, k)
        if isinstance(df.schema[k].dataType, (T.FloatType, T.DoubleType)):
            c = (c + F.lit(0.0)).alias(k)
        out.append(c)
    return out


def remaining_columns(df: DataFrame, keys: Iterable[str], order_by: Iterable[Column | str]) -> list[str]:
    """The orderable columns, in table order, that neither the key nor ``order_by`` names."""
    named = {*keys, *(o for o in order_by if isinstance(o, str))}
    return [f.name for f in df.schema.fields if f.name not in named and not isinstance(f.dataType, _ORDERABLE_EXCLUDED)]


def dedup_latest(df: DataFrame, keys: Iterable[str], order_by: Iterable[Column | str],
                 tiebreak: Iterable[Column | str] | None = None) -> DataFrame:
    """Keep one row per key: the greatest by ``order_by``, NULLs last.

    NULL key parts group together and -0.0 equals 0.0. ``order_by`` and
    ``tiebreak`` are read descending with NULL last. Without a ``tiebreak`` the
    remaining orderable columns, in table order, break ties, so the result is
    deterministic and does not depend on the input order.

    The plan is ``row_number() == 1`` over a window partitioned by the key.
    Spark turns this into a partial ``WindowGroupLimit`` before the shuffle, so
    a key holding a large share of the rows sends at most one row per input
    partition across the network.
    """
    keys = list(keys)
    order = [as_column(o) for o in order_by]
    if tiebreak is None:
        tiebreak = remaining_columns(df, keys, order_by)
    ties = [as_column(t) if not isinstance(t, str) else col_of(df, t) for t in tiebreak]
    window = (Window.partitionBy(*key_partition_columns(df, keys))
              .orderBy(*[o.desc_nulls_last() for o in order + ties]))
    rn = "__strata_rn"
    return df.withColumn(rn, F.row_number().over(window)).where(F.col(rn) == 1).drop(rn)
