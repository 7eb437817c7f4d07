"""Sketch-based estimates against exact answers computed in DuckDB."""

from __future__ import annotations

import math

import pytest
from strata.plans import analytics
from tests.compare import duck
from tests.conftest import data_dir


@pytest.mark.parametrize("tables_name", ["sf0.01", "odd"])
def test_quantiles_are_actual_values_of_the_right_rank(spark, tables_name):
    folder = data_dir(tables_name)
    got = {r[0]: r for r in analytics.approx_total_amount_quantiles(spark, folder).collect()}
    con = duck(folder)
    values = {}
    for month, amount in con.execute(
            "SELECT CAST(date_trunc('month', TPEP_PICKUP_DATETIME) AS TIMESTAMP), TOTAL_AMOUNT "
            "FROM silver_trips").fetchall():
        values.setdefault(month, [])
        if amount is not None:
            values[month].append(amount)
    assert set(got) == set(values)
    for month, vals in values.items():
        row = got[month]
        if not vals:
            assert row.p50 is None and row.p90 is None and row.p99 is None
            continue
        vals.sort()
        n = len(vals)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in vals
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_sampled_mean_uses_a_sample(spark):
    out = analytics.sampled_avg_monthly_revenue(spark, data_dir("sf0.01")).collect()[0]
    assert out.sample_fraction == 0.1
    assert 0 < out.sampled_rows < 2000
    assert out.avg_monthly_total > 0
