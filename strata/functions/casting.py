"""Lenient casts used when raw files are conformed to a contract.

Raw deliveries carry numbers as doubles, bigints or text. Conforming must never
fail a whole load for one bad value, so every conversion here yields NULL for a
value it cannot represent:

* numbers to an integral type truncate toward zero (1.9 gives 1, -1.9 gives -1);
  NaN and values outside the target range give NULL;
* text is read as a number after trimming white space; text that is not a number,
  or one beyond all doubles, gives NULL (``' 2.50 '`` gives 2.5, ``'N/A'``, ``''``
  and ``'1e400'`` give NULL);
* NaN is not kept in numeric columns: it becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType)


_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _number_text(c: Column) -> Column:
    """Text without surrounding white space if it is a number, else NULL. A plain
    cast would also take Java's suffixes, as in ``12d``."""
    text = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(text.rlike(_NUMBER), text)


def _nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def lenient_cast(c: Column, source: T.DataType, target: T.DataType) -> Column:
    """Cast ``c`` (of type ``source``) to ``target`` without ever raising."""
    if isinstance(target, _FRACTIONAL):
        if isinstance(source, T.StringType):
            as_double = _number_text(c).try_cast("double")
            as_double = F.when(F.abs(as_double) < float("inf"), as_double)
        elif isinstance(source, _FRACTIONAL):
            as_double = c.cast("double")
        else:
            as_double = c.try_cast("double")
        out = _nan_to_null(as_double)
        return out if isinstance(target, T.DoubleType) else out.try_cast(target)
    if isinstance(target, _INTEGRAL):
        if isinstance(source, _INTEGRAL):
            return c if source == target else c.try_cast(target)
        if isinstance(source, T.StringType):
            text = _number_text(c)
            whole = text.try_cast(target)
            via_double = _nan_to_null(text.try_cast("double")).try_cast(target)
            return F.coalesce(whole, via_double)
        if isinstance(source, _FRACTIONAL):
            return _nan_to_null(c.cast("double")).try_cast(target)
        return c.try_cast(target)
    if source == target:
        return c
    return c.try_cast(target)
