"""Cleaning steps and latest-row deduplication."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.operators.clean import blank_to_null, drop_lineage_columns, stamp_load_time, uppercase_columns
from strata.operators.dedup import dedup_latest


def test_cleaning_fixture(spark):
    df = spark.createDataFrame(
        [("", "", [], 0, "p"), (" ", "x", [1], 1, "q"), (None, "y", None, 2, "r")],
        "flag string, `a.b` string, tags array<int>, case_file_id int, _file_path string")
    out = uppercase_columns(drop_lineage_columns(blank_to_null(df)))
    assert out.columns == ["FLAG", "A.B", "TAGS", "CASE_FILE_ID"]
    rows = [tuple(r) for r in out.collect()]
    assert rows == [(None, None, [], 0), (" ", "x", [1], 1), (None, "y", None, 2)]


def test_blank_to_null_is_idempotent(spark):
    df = spark.createDataFrame([("",), (" ",), ("a",), (None,)], "s string")
    once = blank_to_null(df)
    assert once.collect() == blank_to_null(once).collect()


def test_stamp_replaces_any_case(spark):
    df = spark.createDataFrame([(1, 5)], "a int, _TIMESTAMP bigint")
    out = stamp_load_time(df, 1700000000000)
    assert out.columns == ["a", "_timestamp"]
    assert out.collect()[0][1] == 1700000000000


def test_dedup_fixture(spark):
    rows = [(1, "a", 10), (2, "a", 20), (3, "b", 10), (4, "b", 10), (5, None, 10), (6, None, 20),
            (7, "c", None), (8, "c", 5)]
    df = spark.createDataFrame(rows, "id int, key string, modified int")
    kept = dedup_latest(df, ["key"], ["modified"], ["id"])
    assert sorted(r.id for r in kept.collect()) == [2, 4, 6, 8]


def test_dedup_signed_zero_is_one_key_and_order_does_not_matter(spark):
    rows = [(1, 0.0, 1), (2, -0.0, 2), (3, 1.5, 1)]
    df = spark.createDataFrame(rows, "id int, k double, m int")
    kept = dedup_latest(df, ["k"], ["m"])
    assert sorted(r.id for r in kept.collect()) == [2, 3]
    shuffled = df.orderBy(F.rand(3)).repartition(3)
    assert sorted(r.id for r in dedup_latest(shuffled, ["k"], ["m"]).collect()) == [2, 3]


def test_dedup_is_idempotent(spark):
    df = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (2, "a", 3)], "v int, k string, m int")
    once = dedup_latest(df, ["k"], ["m"])
    assert sorted(once.collect()) == sorted(dedup_latest(once, ["k"], ["m"]).collect())


def test_dedup_plan_limits_rows_before_the_shuffle(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("k"), F.col("id").alias("m"))
    plan = dedup_latest(df, ["k"], ["m"])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
