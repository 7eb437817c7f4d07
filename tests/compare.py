"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "strata" / "plans" / "sql"

TABLES = ["landing_files", "landing_trips", "landing_trips_drift", "bronze_trips", "silver_trips",
          "load_audit", "orders", "events", "lineitem"]

DUCK_TO_SPARK = {"INTEGER": "int", "BIGINT": "bigint", "DOUBLE": "double", "VARCHAR": "string",
                 "TIMESTAMP": "timestamp_ntz", "DATE": "date", "BOOLEAN": "boolean"}


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def oracle(tables_dir: str, name: str):
    con = duck(tables_dir)
    rel = con.execute((SQL_DIR / f"{name}.sql").read_text())
    cols = [d[0] for d in rel.description]
    types = [str(d[1]) for d in rel.description]
    return cols, types, rel.fetchall()


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan") if math.isnan(v) else (2, f"{round(v, 6) + 0.0:.6f}"))
        elif isinstance(v, bool):
            out.append((3, str(v)))
        elif isinstance(v, (int,)):
            out.append((2, f"{float(v):.6f}"))
        else:
            out.append((4, str(v)))
    return out


def same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    a = [tuple(r) for r in actual]
    e = [tuple(r) for r in expected]
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_)
        for j, (x, y) in enumerate(zip(ra, re_)):
            assert same_value(x, y), f"row {i} column {j}: {x!r} != {y!r}\n{ra}\n{re_}"


def assert_matches_oracle(df, tables_dir: str, name: str, ordered: bool = False) -> None:
    cols, types, expected = oracle(tables_dir, name)
    assert df.columns == cols, f"columns differ: {df.columns} != {cols}"
    spark_types = [f.dataType.simpleString() for f in df.schema.fields]
    duck_types = [DUCK_TO_SPARK.get(t, t) for t in types]
    assert spark_types == duck_types, f"types differ: {spark_types} != {duck_types}"
    assert_same_rows(df.collect(), expected, ordered)
