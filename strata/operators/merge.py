"""Keyed upserts expressed as joins.

Parquet has no ``MERGE INTO``; the merge is computed as a new version of the
target and written by the sinks (:mod:`strata.sinks.tables`). Where a
transactional table format is installed, ``DataFrame.mergeInto`` is the
equivalent in-place operation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.contract import LINEAGE_COLUMNS, REPLACED, STAMP
from strata.operators.dedup import key_partition_columns
from strata.util import col_of, null_safe_key_match, quote


def _source_name(df: DataFrame, name: str) -> str:
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    raise ValueError(f"key column {name!r} not in the source")


def _fail_on_repeats(source: DataFrame, keys: list[str], null_safe: bool) -> DataFrame:
    """No rows, or an error when the source repeats a key. Unless NULL parts
    are equal, keys with one are never the same."""
    if not null_safe:
        for k in keys:
            source = source.where(col_of(source, k).isNotNull())
    counts = source.groupBy(*key_partition_columns(source, keys)).agg(F.count(F.lit(1)).alias("__strata_n"))
    message = F.concat(F.lit(f"several merge source rows have one key ({', '.join(keys)}): "), F.col("__strata_n"))
    return counts.where(F.when(F.col("__strata_n") > 1, F.raise_error(message).cast("boolean")).otherwise(False))


def merge_upsert(target: DataFrame, source: DataFrame, keys: Iterable[str],
                 preserve: Iterable[str] = (STAMP,), null_safe: bool = True,
                 check_unique: bool = True) -> DataFrame:
    """Type-1 upsert of ``source`` into ``target`` on a conjunction of key
    equalities; returns the target after the merge.

    * a matched target row takes every source value (a source NULL overwrites),
      except the ``preserve`` columns, which keep the target's value;
    * an unmatched source row is inserted as it is (its own stamp included);
    * an unmatched target row stays, repeats too; nothing is deleted;
    * a target column the source lacks is kept on update and NULL on insert.

    ``null_safe=True`` makes NULL key parts equal; with ``False`` a key with a
    NULL part never matches, so such source rows are inserted every time.
    With ``check_unique``, several source rows of one key fail the job, whether
    the target has that key or not. The check rides along in the plan (a count
    per key, combined before its shuffle, that adds no rows), so it needs no
    extra action; callers whose source is unique by construction (a
    deduplicated batch) skip it with ``check_unique=False``.

    The plan is a left outer join of the target with the source plus a left
    anti join of the source with the distinct target keys, not a full outer
    join: adaptive execution can split a hot target key in a left outer join,
    and ``distinct`` collapses repeated target keys on the map side.
    """
    keys = list(keys)
    preserve = {p.lower() for p in preserve}
    by_lower = {c.lower(): c for c in target.columns}
    extra = [c for c in source.columns if c.lower() not in by_lower]
    if extra:
        raise ValueError(f"source columns not in the target: {extra}")

    # Source columns are matched to target columns ignoring case and renamed
    # apart, so the join never sees two columns with one name.
    src_names = {by_lower[c.lower()]: f"__strata_s{i}" for i, c in enumerate(source.columns)}
    s = source.select(*[col_of(source, c).alias(src_names[by_lower[c.lower()]])
                        for c in source.columns],
                      F.lit(True).alias("__strata_matched"))
    s_keys = [src_names[by_lower[k.lower()]] for k in keys]

    t = target.alias("t")
    t_keys = [by_lower[k.lower()] for k in keys]
    cond = null_safe_key_match(t, s, t_keys, s_keys, null_safe)
    joined = t.join(s, cond, "left")
    matched = F.col("__strata_matched").isNotNull()
    updated_cols = []
    for c in target.columns:
        tc = col_of(t, c)
        if c in src_names and c.lower() not in preserve:
            updated_cols.append(F.when(matched, F.col(quote(src_names[c]))).otherwise(tc).alias(c))
        else:
            updated_cols.append(tc.alias(c))
    updated = joined.select(*updated_cols)

    target_keys = target.select(*[col_of(target, k) for k in t_keys]).distinct()
    tk = target_keys.toDF(*[f"__strata_t{i}" for i in range(len(keys))])
    anti = null_safe_key_match(s, tk, s_keys, list(tk.columns), null_safe)
    new = s.join(tk, anti, "left_anti")
    inserted = new.select(*[
        (F.col(quote(src_names[c])) if c in src_names
         else F.lit(None).cast(target.schema[c].dataType)).alias(c)
        for c in target.columns])
    merged = updated.unionByName(inserted)
    if not check_unique:
        return merged
    return merged.unionByName(_fail_on_repeats(source, [_source_name(source, k) for k in keys], null_safe)
                              .select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in target.schema]))


def replace_key_groups(target: DataFrame, batch: DataFrame, keys: Iterable[str],
                       null_safe: bool = True) -> DataFrame:
    """Load that can be rerun: drop target rows whose key appears in ``batch``,
    then append the whole batch, raw duplicates kept.

    Loading the same batch twice equals loading it once. The batch keys are
    made distinct before the anti join, so repeated keys cost nothing extra.
    """
    keys = list(keys)
    bk = batch.select(*[col_of(batch, k) for k in keys]).distinct()
    bk = bk.toDF(*[f"__strata_b{i}" for i in range(len(keys))])
    cond = null_safe_key_match(target, bk, keys, list(bk.columns), null_safe)
    kept = target.join(bk, cond, "left_anti")
    return kept.unionByName(batch.select(*[col_of(batch, c) for c in target.columns]))


def replace_files(target: DataFrame, batch: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Append ``batch``, dropping target rows that its files (``keys``, such as
    ``_file_path``) had brought before, so that a batch written twice counts once."""
    keys = list(keys)
    for f in batch.schema.fields:
        if f.name not in target.columns:
            target = target.withColumn(f.name, F.lit(None).cast(f.dataType))
    files = batch.select(*[col_of(batch, k) for k in keys]).distinct().toDF(*[f"__strata_f{i}" for i in range(len(keys))])
    kept = target.join(files, null_safe_key_match(target, files, keys, files.columns), "left_anti")
    return kept.unionByName(batch.select(*[col_of(batch, c) for c in target.columns]))


def supersede_key_groups(target: DataFrame, batch: DataFrame, keys: Iterable[str]) -> DataFrame:
    """``replace_key_groups`` that can be undone: target rows whose key appears in
    ``batch`` stay, marked with the batch's stamp in ``_replaced_at``.

    Rows that a file of the batch had brought before are dropped, as the batch
    holds that file again. Both sides name the file of each row in
    ``_file_path``; a target without lineage counts as one unknown file.
    """
    keys = list(keys)
    path = LINEAGE_COLUMNS[0]
    for f in batch.schema.fields:
        if f.name not in target.columns:
            target = target.withColumn(f.name, F.lit(None).cast(f.dataType))
    named = F.coalesce(F.col(path), F.lit(""))
    by_key = (batch.groupBy(*key_partition_columns(batch, keys))
              .agg(F.collect_set(named).alias("__strata_files"), F.max(STAMP).alias("__strata_stamp")))
    by_key = by_key.toDF(*[f"__strata_b{i}" for i in range(len(keys))], "__strata_files", "__strata_stamp")
    joined = target.join(by_key, null_safe_key_match(target, by_key, keys, by_key.columns[:len(keys)]), "left")
    again = F.coalesce(F.array_contains("__strata_files", named), F.lit(False))
    kept = joined.where(~again).withColumn(REPLACED, F.coalesce(REPLACED, "__strata_stamp"))
    return kept.select(*target.columns).unionByName(batch.select(*target.columns))
