"""Schema conformance: bring raw files whose physical schemas drift to one contract.

Names are matched ignoring case, values are cast leniently (see
:mod:`strata.functions.casting`), missing contract columns are added as typed
NULLs and columns outside the contract are dropped. Everything is one
``select`` per input, so Catalyst sees a single projection over the scan and
prunes the columns the contract does not need.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.casting import lenient_cast
from strata.util import col_of, quote


class ConformError(ValueError):
    """Raised when an input cannot be mapped onto the contract unambiguously."""


def rename_if_present(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Rename drifted spellings (exact names) to their canonical names.

    A table without any alias is returned unchanged; positions are kept.
    """
    present = {a: c for a, c in aliases.items() if a in df.columns and a != c}
    if not present:
        return df
    clash = [c for c in present.values() if c in df.columns]
    if clash:
        raise ConformError(f"both a drifted and the canonical spelling are present: {clash}")
    return df.withColumnsRenamed(dict(present))


def _match_contract(df: DataFrame, schema: T.StructType,
                    aliases: Mapping[str, str] | None = None) -> dict[str, T.StructField]:
    """Map each contract field name to the input field that feeds it.

    Matching ignores case; an alias spelling counts as its canonical name. Two
    input columns feeding one contract column are an error.
    """
    by_lower = {f.name.lower(): f for f in schema.fields}
    alias_lower = {a.lower(): c.lower() for a, c in (aliases or {}).items()}
    found: dict[str, T.StructField] = {}
    for field in df.schema.fields:
        target = alias_lower.get(field.name.lower(), field.name.lower())
        contract = by_lower.get(target)
        if contract is None:
            continue
        if contract.name in found:
            raise ConformError(
                f"columns {found[contract.name].name!r} and {field.name!r} both map to "
                f"contract column {contract.name!r}")
        found[contract.name] = field
    return found


def conform_cast(df: DataFrame, schema: T.StructType,
                 aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Cast each contract column present in ``df`` to its contract type.

    Other columns, names and the column order are left as they are.
    """
    matched = {f.name: c for c, f in _match_contract(df, schema, aliases).items()}
    types = {f.name: f.dataType for f in schema.fields}
    cols = []
    for field in df.schema.fields:
        contract_name = matched.get(field.name)
        if contract_name is None:
            cols.append(col_of(df, field.name))
        else:
            cast = lenient_cast(col_of(df, field.name), field.dataType, types[contract_name])
            cols.append(cast.alias(field.name))
    return df.select(*cols)


def conform_fill_missing(df: DataFrame, schema: T.StructType,
                         aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Append every contract column absent from ``df`` as a typed NULL, in
    contract order. A column present under another case or an alias is not
    missing."""
    present = _match_contract(df, schema, aliases)
    missing = [F.lit(None).cast(f.dataType).alias(f.name)
               for f in schema.fields if f.name not in present]
    return df.select("*", *missing) if missing else df


def conform_columns(df: DataFrame, schema: T.StructType,
                    aliases: Mapping[str, str] | None = None) -> list[Column]:
    """The contract's columns as expressions over ``df``, in contract order."""
    present = _match_contract(df, schema, aliases)
    cols = []
    for f in schema.fields:
        src = present.get(f.name)
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(lenient_cast(col_of(df, src.name), src.dataType, f.dataType).alias(f.name))
    return cols


def conform_schema(df: DataFrame, schema: T.StructType,
                   aliases: Mapping[str, str] | None = None,
                   keep: Iterable[str] = ()) -> DataFrame:
    """Apply the whole contract: rename, cast, fill missing, and keep exactly the
    contract's columns in contract order, followed by the ``keep`` columns
    (lineage such as a source file) unchanged.

    Conforming an already conformed table changes nothing.
    """
    keep = list(keep)
    return df.select(*conform_columns(df, schema, aliases), *[col_of(df, k) for k in keep])


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """N-way UNION ALL aligned by column name; duplicates stay."""
    frames = list(dfs)
    if not frames:
        raise ValueError("union_by_name needs at least one DataFrame")
    return reduce(lambda a, b: a.unionByName(b), frames)


def _raw_text(c: Column, dtype: T.DataType) -> Column:
    """Render a raw value as text for a reject report: 'NaN' for NaN, integers
    in plain digits, strings unchanged."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(F.isnan(c), F.lit("NaN")).otherwise(c.cast("string"))
    return c.cast("string")


def conform_rejects(df: DataFrame, schema: T.StructType, group_by: Iterable[str],
                    aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Values that conformance turned to NULL, counted per group, contract
    column and raw value.

    A reject is a contract column whose raw value is not NULL but whose
    conformed value is. The rows themselves are still loaded, with NULL in the
    rejected column; this report is the quarantine view of what was lost.
    Rows without any reject are filtered out before the explode, so the
    aggregation only sees the (rare) rejected values.
    """
    group_by = list(group_by)
    present = _match_contract(df, schema, aliases)
    types = {f.name: f.dataType for f in schema.fields}
    entries, conds = [], []
    for name, src in present.items():
        raw = col_of(df, src.name)
        if src.dataType == types[name] and not isinstance(src.dataType, (T.FloatType, T.DoubleType)):
            continue
        lost = raw.isNotNull() & lenient_cast(raw, src.dataType, types[name]).isNull()
        conds.append(lost)
        entries.append(F.when(lost, F.struct(F.lit(name).alias("column_name"),
                                            _raw_text(raw, src.dataType).alias("raw_value"))))
    out_schema = ", ".join(f"{quote(g)} {df.schema[g].dataType.simpleString()}" for g in group_by)
    if not entries:
        spark = df.sparkSession
        return spark.createDataFrame([], f"{out_schema}, column_name string, raw_value string, rows bigint")
    any_lost = reduce(lambda a, b: a | b, conds)
    exploded = (df.where(any_lost)
                .select(*[col_of(df, g) for g in group_by],
                        F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("r")))
    return (exploded.groupBy(*[quote(g) for g in group_by], "r.column_name", "r.raw_value")
            .agg(F.count(F.lit(1)).alias("rows")))
