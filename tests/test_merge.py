"""Keyed upserts and key-group replacement."""

from __future__ import annotations

import pytest

from strata.operators.merge import merge_upsert, replace_key_groups

SCHEMA = "k int, v string, _timestamp bigint"
TARGET = [(1, "a", 100), (2, "b", 100), (None, "n", 100)]
SOURCE = [(2, "B", 200), (3, "C", 200), (None, "N", 200)]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0] is None, r[0] or 0, r[1] or "", r[2]))


def test_null_safe_merge(spark):
    t, s = spark.createDataFrame(TARGET, SCHEMA), spark.createDataFrame(SOURCE, SCHEMA)
    got = _rows(merge_upsert(t, s, ["k"], null_safe=True))
    assert got == [(1, "a", 100), (2, "B", 100), (3, "C", 200), (None, "N", 100)]


def test_plain_equality_merge_inserts_null_keys_again(spark):
    t, s = spark.createDataFrame(TARGET, SCHEMA), spark.createDataFrame(SOURCE, SCHEMA)
    got = _rows(merge_upsert(t, s, ["k"], null_safe=False))
    assert got == [(1, "a", 100), (2, "B", 100), (3, "C", 200), (None, "N", 200), (None, "n", 100)]


def test_source_null_overwrites(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    s = spark.createDataFrame([(2, None, 200)], SCHEMA)
    assert (2, None, 100) in _rows(merge_upsert(t, s, ["k"]))


def test_two_source_rows_for_a_matched_key_fail(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    s = spark.createDataFrame([(2, "x", 1), (2, "y", 2)], SCHEMA)
    with pytest.raises(Exception, match="several merge source rows"):
        merge_upsert(t, s, ["k"]).collect()


def test_two_source_rows_of_one_new_key_fail(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    s = spark.createDataFrame([(77, "x", 1), (77, "y", 2)], SCHEMA)
    with pytest.raises(Exception, match="several merge source rows"):
        merge_upsert(t, s, ["k"]).collect()


def test_null_keys_repeat_freely_when_they_never_match(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    s = spark.createDataFrame([(None, "x", 1), (None, "y", 2)], SCHEMA)
    assert merge_upsert(t, s, ["k"], null_safe=False).count() == len(TARGET) + 2
    with pytest.raises(Exception, match="several merge source rows"):
        merge_upsert(t, s, ["k"]).collect()


def test_empty_source_changes_nothing_and_merge_is_idempotent(spark):
    t, s = spark.createDataFrame(TARGET, SCHEMA), spark.createDataFrame(SOURCE, SCHEMA)
    assert _rows(merge_upsert(t, spark.createDataFrame([], SCHEMA), ["k"])) == _rows(t)
    once = merge_upsert(t, s, ["k"])
    assert _rows(merge_upsert(once, s, ["k"])) == _rows(once)


def test_target_column_missing_from_source_is_kept_or_null(spark):
    t = spark.createDataFrame([(1, "a", 100, "keep")], "k int, v string, _timestamp bigint, extra string")
    s = spark.createDataFrame([(1, "A", 5), (9, "Z", 5)], SCHEMA)
    got = sorted(tuple(r) for r in merge_upsert(t, s, ["k"]).collect())
    assert got == [(1, "A", 100, "keep"), (9, "Z", 5, None)]


def test_repeated_target_keys_all_update(spark):
    t = spark.createDataFrame([(None, "n1", 1), (None, "n2", 2), (5, "e", 3)], SCHEMA)
    s = spark.createDataFrame([(None, "N", 9)], SCHEMA)
    got = _rows(merge_upsert(t, s, ["k"]))
    assert got == [(5, "e", 3), (None, "N", 1), (None, "N", 2)]


def test_signed_zero_keys_match(spark):
    t = spark.createDataFrame([(0.0, "a")], "k double, v string")
    s = spark.createDataFrame([(-0.0, "b")], "k double, v string")
    assert [r.v for r in merge_upsert(t, s, ["k"], preserve=()).collect()] == ["b"]


def test_replace_key_groups_keeps_duplicates_and_reruns(spark):
    t = spark.createDataFrame([(1, "old", 1), (2, "keep", 1), (None, "oldnull", 1)], SCHEMA)
    b = spark.createDataFrame([(1, "new", 2), (1, "new", 2), (None, "newnull", 2)], SCHEMA)
    once = replace_key_groups(t, b, ["k"])
    got = _rows(once)
    assert got == [(1, "new", 2), (1, "new", 2), (2, "keep", 1), (None, "newnull", 2)]
    assert _rows(replace_key_groups(once, b, ["k"])) == got
