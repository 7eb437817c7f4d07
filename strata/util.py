"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_column(c: Column | str) -> Column:
    return F.col(quote(c)) if isinstance(c, str) else c


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    if name.startswith("`") and name.endswith("`"):
        return name
    return "`" + name.replace("`", "``") + "`"


def col_of(df: DataFrame, name: str) -> Column:
    """A column of ``df`` by its exact name, dots included."""
    return df[quote(name)]


def key_list(keys: str | Iterable[str]) -> list[str]:
    """Accept keys as a list or as a comma-separated string, spaces ignored."""
    if isinstance(keys, str):
        return [k.strip() for k in keys.split(",") if k.strip()]
    return list(keys)


def null_safe_key_match(left: DataFrame, right: DataFrame, left_keys: list[str],
                        right_keys: list[str] | None = None,
                        null_safe: bool = True) -> Column:
    """Conjunction of key equalities; ``null_safe`` makes NULL equal NULL."""
    right_keys = right_keys or left_keys
    conds = []
    for lk, rk in zip(left_keys, right_keys, strict=True):
        lc, rc = col_of(left, lk), col_of(right, rk)
        conds.append(lc.eqNullSafe(rc) if null_safe else lc == rc)
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def normalized(c: Column | str) -> Column:
    """Turn -0.0 into 0.0 so that hashing and sketches see one zero.

    Adding 0.0 is the IEEE way to do it and leaves every other value, NULL and
    NaN included, as it is.
    """
    return as_column(c) + F.lit(0.0)


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """Arrow's file system for a folder in Spark's notation, and the path in it."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
