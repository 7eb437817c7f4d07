"""Property tests against plain-Python models of the operators.

Random small tables (NULL keys, repeated keys, signed zeros) go through the
Spark operator and through a brute-force model of its rules; the results
must agree, whatever the input partitioning.
"""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators.dedup import dedup_latest
from strata.operators.merge import merge_upsert, replace_key_groups

SCHEMA = "k1 int, k2 double, v string, _timestamp bigint"
keys = st.tuples(st.sampled_from([None, 1, 2]), st.sampled_from([None, 0.0, -0.0, 1.5]))
values = st.sampled_from([None, "a", "b", ""])
stamps = st.integers(min_value=0, max_value=5)
rows = st.lists(st.tuples(keys, values, stamps), max_size=8)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


def _flat(rs):
    return [(k[0], k[1], v, t) for k, v, t in rs]


def _norm_key(r, null_safe=True):
    k1, k2 = r[0], None if r[1] is None else r[1] + 0.0
    return (k1, k2)


def _matches(a, b, null_safe):
    if null_safe:
        return _norm_key(a) == _norm_key(b)
    return None not in (a[0], a[1], b[0], b[1]) and a[0] == b[0] and a[1] == b[1]


def _model_merge(target, source, null_safe):
    out = []
    for t in target:
        hit = [s for s in source if _matches(t, s, null_safe)]
        out.append((hit[0][0], hit[0][1], hit[0][2], t[3]) if hit else t)
    for s in source:
        if not any(_matches(t, s, null_safe) for t in target):
            out.append(s)
    return out


def _canon(rs):
    def key(r):
        return tuple((x is None, "" if x is None else (x + 0.0 if isinstance(x, float) else x)) for x in r)
    return sorted(((r[0], None if r[1] is None else r[1] + 0.0, r[2], r[3]) for r in rs), key=key)


def _unique_source(rs):
    seen, out = set(), []
    for r in rs:
        if _norm_key(r) not in seen:
            seen.add(_norm_key(r))
            out.append(r)
    return out


@SETTINGS
@given(target=rows, source=rows, null_safe=st.booleans(), parts=st.integers(1, 3))
def test_merge_matches_model(spark, target, source, null_safe, parts):
    t_rows, s_rows = _flat(target), _unique_source(_flat(source))
    t = spark.createDataFrame(t_rows, SCHEMA).repartition(parts)
    s = spark.createDataFrame(s_rows, SCHEMA).repartition(parts)
    got = [tuple(r) for r in merge_upsert(t, s, ["k1", "k2"], null_safe=null_safe).collect()]
    assert _canon(got) == _canon(_model_merge(t_rows, s_rows, null_safe))
    if null_safe:
        again = merge_upsert(merge_upsert(t, s, ["k1", "k2"]), s, ["k1", "k2"]).collect()
        assert _canon([tuple(r) for r in again]) == _canon(got)


@SETTINGS
@given(target=rows, batch=rows)
def test_replace_key_groups_matches_model(spark, target, batch):
    t_rows, b_rows = _flat(target), _flat(batch)
    t = spark.createDataFrame(t_rows, SCHEMA)
    b = spark.createDataFrame(b_rows, SCHEMA)
    got = [tuple(r) for r in replace_key_groups(t, b, ["k1", "k2"]).collect()]
    batch_keys = {_norm_key(r) for r in b_rows}
    want = [r for r in t_rows if _norm_key(r) not in batch_keys] + b_rows
    assert _canon(got) == _canon(want)


@SETTINGS
@given(data=rows, parts=st.integers(1, 4))
def test_dedup_matches_model(spark, data, parts):
    flat = [(i, k1, k2, v, t) for i, (k1, k2, v, t) in enumerate(_flat(data))]
    df = spark.createDataFrame(flat, "id int, k1 int, k2 double, v string, _timestamp bigint").repartition(parts)
    got = sorted(r.id for r in dedup_latest(df, ["k1", "k2"], ["_timestamp"], ["id"]).collect())
    best = {}
    for r in flat:
        k = (r[1], None if r[2] is None else r[2] + 0.0)
        if k not in best or (r[4], r[0]) > (best[k][4], best[k][0]):
            best[k] = r
    assert got == sorted(r[0] for r in best.values())
    assert not any(isinstance(x, float) and math.isnan(x) for r in flat for x in r)


def _model_int(x):
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    v = int(x)
    return v if -2**31 <= v < 2**31 else None


doubles = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True),
                    st.floats(min_value=-3e9, max_value=3e9))
pads = st.sampled_from(["", " ", "  ", "\t", "\n", " \t "])
# Made-up raw texts: padded decimals, and junk that is not a number.
decimal_texts = st.tuples(pads, st.decimals(min_value=-1000, max_value=1000, places=2,
                                            allow_nan=False, allow_infinity=False), pads)
junk = st.text(alphabet="abcghjklmopqrstuvwyzABC/?#*_ ", min_size=0, max_size=6)


@SETTINGS
@given(values=st.lists(doubles, max_size=10))
def test_double_to_int_truncates_and_nulls_out_of_range(spark, values):
    from pyspark.sql import types as T

    from strata.functions.casting import lenient_cast
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(lenient_cast(df["x"], T.DoubleType(), T.IntegerType())).collect()]
    assert got == [_model_int(v) for v in values]


@SETTINGS
@given(numbers=st.lists(decimal_texts, max_size=6), junks=st.lists(junk, max_size=4))
def test_text_to_double_reads_padded_numbers_only(spark, numbers, junks):
    from pyspark.sql import types as T

    from strata.functions.casting import lenient_cast
    texts = [f"{a}{d}{b}" for a, d, b in numbers] + junks
    want = [float(d) for _, d, _ in numbers] + [None] * len(junks)
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(lenient_cast(df["s"], T.StringType(), T.DoubleType())).collect()]
    assert got == want


@SETTINGS
@given(times=st.lists(st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2030, 12, 31)),
                      max_size=8),
       zone=st.sampled_from(["UTC", "America/New_York", "Europe/Berlin", "Australia/Lord_Howe"]))
def test_time_buckets_are_wall_clock_truncations(spark, times, zone):
    from strata.functions.time import time_bucket

    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [tuple(r) for r in df.select(time_bucket("ts", "month"), time_bucket("ts", "day"),
                                           time_bucket("ts", "hour")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    want = [(t.replace(day=1, hour=0, minute=0, second=0, microsecond=0),
             t.replace(hour=0, minute=0, second=0, microsecond=0),
             t.replace(minute=0, second=0, microsecond=0)) for t in times]
    assert got == want
