"""Trip versions against replayed deliveries, differences between tables against
counting, and overlaps of files against exact sets."""

from __future__ import annotations

import math
import uuid

import pytest
from pyspark.sql import functions as F

from strata.contract import LINEAGE_COLUMNS, TRIP_KEY, upper_key
from strata.operators.history import versions_as_of
from strata.plans import jobs, lakehouse
from strata.plans.inputs import landing_frames_with_lineage
from strata.sinks.tables import Lake
from strata.sources.files import attach_listing_lineage
from tests import trips
from tests.conftest import data_dir


def test_history_equals_replayed_deliveries(spark, tmp_dir):
    """The made-up landing rows: January's trips come again, with other values, in a late file."""
    frames = [attach_listing_lineage(f, trips.listing(spark)).drop("source_file") for f in trips.landed(spark)]
    lake = Lake(spark, tmp_dir, namespace=f"t{uuid.uuid4().hex[:8]}_")
    at = LINEAGE_COLUMNS[1]
    instants = sorted({r[0] for f in frames for r in f.select(at).distinct().collect()})
    for instant in reversed(instants[1:]):  # the order of loads doesn't matter
        jobs.record_history(lake, [f.where(F.col(at) == instant) for f in frames])
    history = jobs.record_history(lake, frames)
    key = upper_key(TRIP_KEY)
    for instant in instants:
        shown = history.where((F.col("valid_from") <= F.lit(instant)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(instant))))
        arrived = jobs.conform_landing([f.where(F.col(at) <= instant) for f in frames])
        expected = jobs.sanitize_trips(arrived)
        assert sorted(map(repr, shown.select(*key).collect())) == sorted(map(repr, expected.select(*[F.col(k) + 0.0 if k in ("TOLLS_AMOUNT",) else F.col(k) for k in key]).toDF(*key).collect()))
        asked = shown.select(*key).withColumn("at", F.lit(instant))
        assert sorted(map(repr, versions_as_of(history, asked, key, "at").drop("at").collect())) == sorted(map(repr, shown.collect()))
    late = history.where("valid_to IS NOT NULL").collect()
    assert [(r.valid_from, r.valid_to) for r in late] == [(instants[0], instants[-1])]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_overlaps_of_files_are_close(spark, tables):
    file, at = LINEAGE_COLUMNS
    rows = jobs.conform_landing(landing_frames_with_lineage(spark, data_dir(tables))).where(F.col(at).isNotNull())
    held, when = {}, {}
    for r in rows.select(file, at, F.xxhash64(*jobs.key_partition_columns(rows, TRIP_KEY)).alias("key")).distinct().collect():
        held.setdefault(r[0], set()).add(r.key)
        when[r[0]] = r[1]
    found = lakehouse.resent_trips_between_deliveries(spark, data_dir(tables)).collect()
    assert {r.source_file: r.delivered_at for r in found} == when
    for r in found:
        earlier = set().union(*[keys for f, keys in held.items() if when[f] < r.delivered_at])
        own = held[r.source_file]
        assert abs(r.trips_est - len(own)) <= 0.02 * len(own)
        assert abs(r.resent_est - len(own & earlier)) <= 0.01 * math.sqrt(len(own) * len(earlier))
