"""Every version of a keyed row with the time in which it was valid."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.dedup import key_partition_columns
from strata.util import col_of, null_safe_key_match

FROM, TO = "valid_from", "valid_to"


def row_versions(rows: DataFrame, keys: Iterable[str], arrived: str) -> DataFrame:
    """One row per key and instant at which rows of it arrived, valid from then
    until the key's next one (``valid_to``, NULL if there is none).

    NULL key parts are equal, and so are -0.0 and 0.0. Of several rows that arrived
    together, the greatest counts whole. Rows without ``arrived`` are left out. The
    rows of a key are reduced before their shuffle to one per instant.
    """
    keys = list(keys)
    values = [c for c in rows.columns if c not in keys and c != arrived]
    whole = F.struct(*[col_of(rows, c) for c in values])
    steps = (rows.where(col_of(rows, arrived).isNotNull())
             .groupBy(*key_partition_columns(rows, keys), col_of(rows, arrived).alias(FROM)).agg(F.max(whole).alias("__strata_row")))
    steps = steps.select(*keys, "__strata_row.*", FROM)
    return _closed(steps, keys).select(*[c for c in rows.columns if c != arrived], FROM, TO)


def _closed(steps: DataFrame, keys: list[str]) -> DataFrame:
    following = Window.partitionBy(*key_partition_columns(steps, keys)).orderBy(FROM)
    return steps.withColumn(TO, F.lead(FROM).over(following))


def add_versions(history: DataFrame, versions: DataFrame, keys: Iterable[str]) -> DataFrame:
    """``history`` after a delivery: its ``versions`` are added, and close those
    before them. Versions of other keys are not looked at. A delivery that is
    added again changes nothing."""
    keys = list(keys)
    arriving = versions.select(*[col_of(versions, k).alias(f"__strata_k{i}") for i, k in enumerate(keys)]).distinct()
    same = null_safe_key_match(history, arriving, keys, arriving.columns)
    known = history.join(arriving, same, "left_semi")
    again = versions.select(*[col_of(versions, k).alias(f"__strata_v{i}") for i, k in enumerate([*keys, FROM])])
    known = known.join(again, null_safe_key_match(known, again, [*keys, FROM], again.columns), "left_anti")
    changed = _closed(known.unionByName(versions).drop(TO), keys).select(*history.columns)
    return history.join(arriving, same, "left_anti").unionByName(changed)


def versions_as_of(history: DataFrame, asked: DataFrame, keys: Iterable[str], instant: str) -> DataFrame:
    """For each row of ``asked`` (``keys`` and ``instant``): the version that was
    valid then, with that ``instant``. Keys that had none yet have no row."""
    keys = list(keys)
    wanted = asked.select(*[col_of(asked, k).alias(f"__strata_k{i}") for i, k in enumerate(keys)], col_of(asked, instant).alias("__strata_at"))
    at = F.col("__strata_at")
    valid = (F.col(FROM) <= at) & (F.col(TO).isNull() | (F.col(TO) > at))
    found = history.join(wanted, null_safe_key_match(history, wanted, keys, wanted.columns[:-1]) & valid)
    return found.select(*[col_of(history, c) for c in history.columns], at.alias(instant))
