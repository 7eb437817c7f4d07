"""Conformance of drifting raw files to a contract."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import types as T

from strata.operators.conform import ConformError, conform_cast, conform_fill_missing, conform_schema, rename_if_present
from strata.sources.files import group_files_by_schema, list_folder, scan_drifting_parquet

CONTRACT = T.StructType([
    T.StructField("VendorID", T.IntegerType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("Airport_fee", T.DoubleType()),
])
ALIASES = {"airport_fee": "Airport_fee"}


def _write(spark, folder, name, rows, schema):
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    return path


def test_drifting_files_load_under_one_contract(spark, tmp_dir):
    f1 = _write(spark, tmp_dir, "01", [(1, 1.9, 1.25)], "VendorID bigint, passenger_count double, airport_fee double")
    f2 = _write(spark, tmp_dir, "02", [(0.0, 2, 3)], "Airport_fee double, VendorID int, passenger_count bigint")
    f3 = _write(spark, tmp_dir, "03", [(1, float("nan"), "x")], "vendorid int, passenger_count double, note string")
    f4 = _write(spark, tmp_dir, "04", [("x", 3000000000)], "VendorID string, passenger_count bigint")
    groups = [([f1], None), ([f2], None), ([f3], None), ([f4], None)]
    out = scan_drifting_parquet(spark, groups, CONTRACT, ALIASES)
    assert out.columns[:3] == ["VendorID", "passenger_count", "Airport_fee"]
    rows = {(r[0], r[1], r[2]) for r in out.select(*CONTRACT.names).collect()}
    assert rows == {(1, 1, 1.25), (2, 3, 0.0), (1, None, None), (None, None, None)}
    paths = {r[0].rsplit("/", 2)[-2] for r in out.select("_file_path").collect()}
    assert paths == {"01", "02", "03", "04"}


def test_text_numbers_are_trimmed_and_junk_is_null(spark):
    # Made-up raw values: padded, blank, placeholder and corrupted texts.
    df = spark.createDataFrame([(" 2.50 ",), ("N/A",), ("",), ("\t3\n",), ("2.5   ?",), ("NaN",), (None,)],
                               "Airport_fee string")
    got = [r[0] for r in conform_schema(df, CONTRACT).select("Airport_fee").collect()]
    assert got == [2.5, None, None, 3.0, None, None, None]


def test_casts_truncate_toward_zero_and_null_out_of_range(spark):
    df = spark.createDataFrame([(1.9, 1), (-1.9, 2147483648), (float("nan"), -5), (None, None)],
                               "passenger_count double, VendorID bigint")
    got = [tuple(r) for r in conform_cast(df, CONTRACT).collect()]
    assert got == [(1, 1), (-1, None), (None, -5), (None, None)]
    assert conform_cast(df, CONTRACT).columns == ["passenger_count", "VendorID"]


def test_fill_missing_respects_case_and_aliases(spark):
    df = spark.createDataFrame([(1, 0.5)], "vendorid int, airport_fee double")
    out = conform_fill_missing(df, CONTRACT, ALIASES)
    assert out.columns == ["vendorid", "airport_fee", "passenger_count"]
    assert out.schema["passenger_count"].dataType == T.IntegerType()


def test_conforming_twice_equals_once(spark):
    df = spark.createDataFrame([(1.9, "7", 1.0, "extra")], "passenger_count double, VendorID string, AIRPORT_FEE double, x string")
    once = conform_schema(df, CONTRACT, ALIASES)
    twice = conform_schema(once, CONTRACT, ALIASES)
    assert once.schema == twice.schema
    assert once.collect() == twice.collect() == [(7, 1, 1.0)]


def test_two_columns_for_one_contract_name_is_an_error(spark):
    df = spark.createDataFrame([(1, 2)], "vendorid int, VENDORID_ int").toDF("vendorid", "VendorId")
    with pytest.raises(ConformError):
        conform_schema(df, CONTRACT)


def test_rename_is_identity_without_the_alias(spark):
    df = spark.createDataFrame([(1, 2.0)], "VendorID int, x double")
    assert rename_if_present(df, ALIASES) is df
    df2 = spark.createDataFrame([(1, 2.0)], "VendorID int, airport_fee double")
    assert rename_if_present(df2, ALIASES).columns == ["VendorID", "Airport_fee"]


def test_nan_passenger_counts_become_null(spark):
    df = spark.createDataFrame([(float("nan"),), (2.0,)], "passenger_count double")
    got = [r[0] for r in conform_schema(df, CONTRACT).select("passenger_count").collect()]
    assert got[0] is None and got[1] == 2
    assert not any(isinstance(v, float) and math.isnan(v) for v in got)


def test_files_are_grouped_by_their_footer_schema(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "landing")
    os.makedirs(folder)
    for name, rows, schema in [
        ("a", [(1, 1.0)], "VendorID bigint, passenger_count double"),
        ("b", [(2, 2.0)], "VendorID bigint, passenger_count double"),
        ("c", [(3, 3)], "VendorID int, passenger_count bigint"),
    ]:
        side = os.path.join(tmp_dir, name)
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(side)
        part = [f for f in os.listdir(side) if f.endswith(".parquet")][0]
        os.rename(os.path.join(side, part), os.path.join(folder, f"{name}.parquet"))
    groups = group_files_by_schema(spark, list_folder(spark, folder))
    sizes = sorted(len(paths) for paths, _ in groups)
    assert sizes == [1, 2]
    out = scan_drifting_parquet(spark, groups, CONTRACT, ALIASES)
    assert sorted(tuple(r) for r in out.select(*CONTRACT.names).collect()) == [(1, 1, None), (2, 2, None), (3, 3, None)]


def test_text_with_a_type_suffix_or_beyond_doubles_is_not_a_number(spark):
    from pyspark.sql import types as T

    from strata.functions.casting import lenient_cast
    rows = spark.createDataFrame([("12d",), ("1f",), (" 2.50 ",), ("1e2",), ("-.5",), ("-1e400",)], "t string")
    got = rows.select(lenient_cast(rows.t, T.StringType(), T.DoubleType())).collect()
    assert [r[0] for r in got] == [None, None, 2.5, 100.0, -0.5, None]
