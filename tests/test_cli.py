"""The command line runs the jobs and the business questions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from strata.__main__ import main
from strata.contract import TRIP_KEY
from tests import trips
from tests.conftest import data_dir


def test_questions_and_backfill_from_the_command_line(spark, tmp_dir, capsys):
    assert main(["questions", "--tables", data_dir("sf0.001")]) == 0
    assert "avg_monthly_total" in capsys.readouterr().out
    lake = os.path.join(tmp_dir, "lake")
    assert main(["backfill", "--tables", data_dir("sf0.001"), "--lake", lake, "--namespace", "cli_"]) == 0
    assert "backfill:" in capsys.readouterr().out
    assert spark.catalog.tableExists("cli_silver.yellow_taxi")


def test_refresh_fetches_files_and_loads_only_new_ones(spark, tmp_dir, capsys):
    source, lake = os.path.join(tmp_dir, "source"), os.path.join(tmp_dir, "lake")
    os.makedirs(source)
    january, february = (trips.landed(spark)[0].where(F.col("source_file") == f).drop("source_file") for f in (trips.JAN, trips.FEB))
    january.toPandas().to_parquet(f"{source}/t_2023-01.parquet", coerce_timestamps="us")
    call = ["refresh", "--landing", f"{tmp_dir}/landing", "--lake", lake, "--fetch", source + "/t_{year}-{month:02d}.parquet",
            "--year", "2023", "--months", "1", "2", "--namespace"]

    def refreshed(namespace):
        assert main([*call, namespace]) == 0
        return spark.table(f"{namespace}gold.f_yellow_taxi").groupBy("_timestamp").count().collect()

    first = refreshed("fetch1_")
    assert "2023-02|t_2023-02.parquet|failed" in capsys.readouterr().out and len(first) == 1
    assert refreshed("fetch2_") == first  # nothing new to load
    february.toPandas().to_parquet(f"{source}/t_2023-02.parquet", coerce_timestamps="us")
    refreshed("fetch3_")
    expected = january.union(february).select(*[F.col(k) + 0.0 if k in ("tolls_amount", "total_amount") else F.nanvl(k, F.lit(None))
                                                if k == "passenger_count" else F.col(k) for k in TRIP_KEY]).distinct().count()
    assert spark.table("fetch3_gold.f_yellow_taxi").count() == expected
