"""Load queries whose contracts allow a choice among tied rows, checked by
brute force in DuckDB over their written output: the right keys, unmatched
rows unchanged, and every chosen row one of the allowed ones."""

from __future__ import annotations

import os

import pytest

from strata.plans import cleaning, lakehouse, tables
from tests.compare import duck
from tests.conftest import data_dir

KEY = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "improvement_surcharge", "tolls_amount",
       "passenger_count", "trip_distance", "PULocationID", "total_amount"]
DOUBLE_KEYS = {"improvement_surcharge", "tolls_amount", "trip_distance", "total_amount"}
C19 = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance", "RatecodeID",
       "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax",
       "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee"]


def _k(prefix: str = "", upper: bool = False) -> str:
    out = []
    for k in KEY:
        name = k.upper() if upper else k
        out.append(f"{prefix}{name} + 0.0" if k in DOUBLE_KEYS else f"{prefix}{name}")
    return ", ".join(out)


def _cols(upper: bool = True, prefix: str = "") -> str:
    return ", ".join(f"{prefix}{c.upper() if upper else c}" for c in C19)


def _written(spark, df, tmp_dir, name="out"):
    path = os.path.join(tmp_dir, name)
    df.write.parquet(path)
    return path


def _latest_candidates_sql() -> str:
    """Bronze rows with the latest file time of their key, blanks to NULL."""
    flag = "CASE WHEN length(store_and_fwd_flag) = 0 THEN NULL ELSE store_and_fwd_flag END"
    cols = ", ".join(flag if c == "store_and_fwd_flag" else c for c in C19)
    return f"""
      SELECT {cols} FROM (
        SELECT *, max(_file_modification_time) OVER (PARTITION BY {_k()}) AS __m FROM bronze_trips)
      WHERE _file_modification_time IS NOT DISTINCT FROM __m"""


@pytest.mark.parametrize("tables_name", ["sf0.01", "odd"])
def test_sanitize_keeps_one_latest_row_per_key(spark, tmp_dir, tables_name):
    folder = data_dir(tables_name)
    path = _written(spark, cleaning.sanitize_trips(spark, folder), tmp_dir)
    con = duck(folder)
    con.execute(f"CREATE VIEW out AS SELECT * FROM read_parquet('{path}/*.parquet')")
    keys = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT {_k()} FROM bronze_trips)").fetchone()[0]
    assert con.execute("SELECT count(*) FROM out").fetchone()[0] == keys
    assert con.execute(f"SELECT count(*) FROM (SELECT DISTINCT {_k(upper=True)} FROM out)").fetchone()[0] == keys
    bad = con.execute(f"SELECT count(*) FROM (SELECT {_cols()} FROM out EXCEPT {_latest_candidates_sql()})").fetchone()[0]
    assert bad == 0


@pytest.mark.parametrize("tables_name", ["sf0.01", "odd"])
def test_build_silver_merges_latest_rows_and_keeps_the_rest(spark, tmp_dir, tables_name):
    folder = data_dir(tables_name)
    now = 1999999999999
    path = _written(spark, lakehouse.build_silver(spark, folder, now_ms=now), tmp_dir)
    con = duck(folder)
    con.execute(f"CREATE VIEW out AS SELECT * FROM read_parquet('{path}/*.parquet')")
    cols = [c.upper() for c in C19]
    silver_rows = con.execute("SELECT count(*) FROM silver_trips").fetchone()[0]
    out_rows = con.execute("SELECT count(*) FROM out").fetchone()[0]
    distinct_new = con.execute(f"""
        SELECT count(*) FROM (SELECT DISTINCT {_k()} FROM bronze_trips) AS b(k1,k2,k3,k4,k5,k6,k7,k8,k9)
        WHERE NOT EXISTS (SELECT 1 FROM silver_trips s WHERE
          s.VENDORID IS NOT DISTINCT FROM k1 AND s.TPEP_PICKUP_DATETIME IS NOT DISTINCT FROM k2
          AND s.TPEP_DROPOFF_DATETIME IS NOT DISTINCT FROM k3 AND s.IMPROVEMENT_SURCHARGE + 0.0 IS NOT DISTINCT FROM k4
          AND s.TOLLS_AMOUNT + 0.0 IS NOT DISTINCT FROM k5 AND s.PASSENGER_COUNT IS NOT DISTINCT FROM k6
          AND s.TRIP_DISTANCE + 0.0 IS NOT DISTINCT FROM k7 AND s.PULOCATIONID IS NOT DISTINCT FROM k8
          AND s.TOTAL_AMOUNT + 0.0 IS NOT DISTINCT FROM k9)""").fetchone()[0]
    assert out_rows == silver_rows + distinct_new
    # Rows of keys bronze does not have are silver's rows, unchanged.
    untouched = f"""NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT {_k()} FROM bronze_trips) AS b(k1,k2,k3,k4,k5,k6,k7,k8,k9)
          WHERE x.VENDORID IS NOT DISTINCT FROM k1 AND x.TPEP_PICKUP_DATETIME IS NOT DISTINCT FROM k2
          AND x.TPEP_DROPOFF_DATETIME IS NOT DISTINCT FROM k3 AND x.IMPROVEMENT_SURCHARGE + 0.0 IS NOT DISTINCT FROM k4
          AND x.TOLLS_AMOUNT + 0.0 IS NOT DISTINCT FROM k5 AND x.PASSENGER_COUNT IS NOT DISTINCT FROM k6
          AND x.TRIP_DISTANCE + 0.0 IS NOT DISTINCT FROM k7 AND x.PULOCATIONID IS NOT DISTINCT FROM k8
          AND x.TOTAL_AMOUNT + 0.0 IS NOT DISTINCT FROM k9)"""
    a = con.execute(f"SELECT {', '.join(cols)}, _timestamp FROM out x WHERE {untouched} ORDER BY ALL").fetchall()
    b = con.execute(f"SELECT {', '.join(cols)}, _timestamp FROM silver_trips x WHERE {untouched} ORDER BY ALL").fetchall()
    assert a == b
    # Rows of bronze keys carry the values of a latest-file bronze row.
    bad = con.execute(f"SELECT count(*) FROM (SELECT {', '.join(cols)} FROM out x WHERE NOT {untouched} "
                      f"EXCEPT {_latest_candidates_sql()})").fetchone()[0]
    assert bad == 0
    stamps = {r[0] for r in con.execute(f"SELECT DISTINCT _timestamp FROM out x WHERE NOT {untouched}").fetchall()}
    silver_stamps = {r[0] for r in con.execute("SELECT DISTINCT _timestamp FROM silver_trips").fetchall()}
    assert stamps <= silver_stamps | {now}


@pytest.mark.parametrize("tables_name", ["sf0.01", "odd"])
def test_incremental_load_adds_only_newer_keys(spark, tmp_dir, tables_name):
    folder = data_dir(tables_name)
    out = lakehouse.incremental_silver_load(spark, folder, now_ms=7)
    con = duck(folder)
    since = con.execute("SELECT max(last_update) FROM load_audit WHERE input_name = 'yellow_taxi_files' "
                        "AND contains(control_path, '/silver/')").fetchone()[0]
    where = f"_timestamp > {since}" if since is not None else "TRUE"
    new_keys = con.execute(f"""
        SELECT count(*) FROM (SELECT DISTINCT {_k()} FROM bronze_trips WHERE {where}) AS b(k1,k2,k3,k4,k5,k6,k7,k8,k9)
        WHERE NOT EXISTS (SELECT 1 FROM silver_trips s WHERE
          s.VENDORID IS NOT DISTINCT FROM k1 AND s.TPEP_PICKUP_DATETIME IS NOT DISTINCT FROM k2
          AND s.TPEP_DROPOFF_DATETIME IS NOT DISTINCT FROM k3 AND s.IMPROVEMENT_SURCHARGE + 0.0 IS NOT DISTINCT FROM k4
          AND s.TOLLS_AMOUNT + 0.0 IS NOT DISTINCT FROM k5 AND s.PASSENGER_COUNT IS NOT DISTINCT FROM k6
          AND s.TRIP_DISTANCE + 0.0 IS NOT DISTINCT FROM k7 AND s.PULOCATIONID IS NOT DISTINCT FROM k8
          AND s.TOTAL_AMOUNT + 0.0 IS NOT DISTINCT FROM k9)""").fetchone()[0]
    silver_rows = con.execute("SELECT count(*) FROM silver_trips").fetchone()[0]
    assert out.count() == silver_rows + new_keys


@pytest.mark.parametrize("tables_name", ["sf0.01", "odd"])
def test_create_or_merge_table_keeps_silver_and_adds_new_keys(spark, tables_name):
    folder = data_dir(tables_name)
    out = tables.create_or_merge_table(spark, folder)
    con = duck(folder)
    new_keys = con.execute(f"""
        SELECT count(*) FROM (SELECT DISTINCT {_k()} FROM bronze_trips) AS b(k1,k2,k3,k4,k5,k6,k7,k8,k9)
        WHERE NOT EXISTS (SELECT 1 FROM silver_trips s WHERE
          s.VENDORID IS NOT DISTINCT FROM k1 AND s.TPEP_PICKUP_DATETIME IS NOT DISTINCT FROM k2
          AND s.TPEP_DROPOFF_DATETIME IS NOT DISTINCT FROM k3 AND s.IMPROVEMENT_SURCHARGE + 0.0 IS NOT DISTINCT FROM k4
          AND s.TOLLS_AMOUNT + 0.0 IS NOT DISTINCT FROM k5 AND s.PASSENGER_COUNT IS NOT DISTINCT FROM k6
          AND s.TRIP_DISTANCE + 0.0 IS NOT DISTINCT FROM k7 AND s.PULOCATIONID IS NOT DISTINCT FROM k8
          AND s.TOTAL_AMOUNT + 0.0 IS NOT DISTINCT FROM k9)""").fetchone()[0]
    assert out.count() == con.execute("SELECT count(*) FROM silver_trips").fetchone()[0] + new_keys
