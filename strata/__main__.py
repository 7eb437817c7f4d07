"""Command line for the lake's jobs and the three business questions.

    spark-submit -m strata refresh --landing <folder> --lake <root> [--fetch <address> --year 2023 --months 1 2 3]
    spark-submit -m strata backfill --tables <dir> --lake <root>
    spark-submit -m strata incremental --tables <dir> --lake <root>
    spark-submit -m strata questions --tables <dir>

``--tables`` is a folder with one Parquet table per input (see
``strata.plans.inputs``); ``--lake`` is where the lake's tables are written, and
found again by the next call. ``--fetch`` is a pattern of addresses, such as
``https://host/trips_{year}-{month:02d}.parquet``, that are landed first.
The session comes from ``spark-submit`` (or a local one when run with
``python -m strata``).
"""

from __future__ import annotations

import argparse
import sys
import uuid

from pyspark.sql import SparkSession

from strata.plans import analytics, inputs, jobs
from strata.session import workspace
from strata.sinks.landing import land_by_address
from strata.sinks.tables import Lake, now_ms


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strata", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="land-to-gold refresh over a landing folder")
    refresh.add_argument("--landing", required=True)
    refresh.add_argument("--lake", required=True)
    refresh.add_argument("--fetch")
    refresh.add_argument("--year", type=int)
    refresh.add_argument("--months", type=int, nargs="+", default=list(range(1, 13)))
    for name, text in (("backfill", "load the landing periods one at a time"),
                       ("incremental", "load bronze rows newer than silver's last load")):
        p = sub.add_parser(name, help=text)
        p.add_argument("--tables", required=True)
        p.add_argument("--lake", required=True)
    questions = sub.add_parser("questions", help="the three bucket averages")
    questions.add_argument("--tables", required=True)
    for p in sub.choices.values():
        p.add_argument("--namespace", default="")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"strata-{args.command}").getOrCreate()
    now = now_ms()
    if args.command == "questions":
        for plan in (analytics.avg_monthly_revenue, analytics.avg_daily_passengers,
                     analytics.avg_hourly_passengers):
            plan(spark, args.tables).show(truncate=False)
        return 0
    lake = Lake(spark, args.lake, namespace=args.namespace or f"s{uuid.uuid4().hex[:8]}_")
    if args.command == "refresh":
        def land() -> None:
            status = land_by_address(spark, args.fetch, args.landing, args.year, args.months, workspace(spark, "landed"))
            status.orderBy("period").show(truncate=False)

        if args.fetch and args.year is None:
            parser.error("--fetch needs --year")
        out = jobs.refresh_from_folder(lake, args.landing, now, land if args.fetch else None)
    elif args.command == "backfill":
        out = jobs.monthly_backfill(lake, inputs.read_table(spark, args.tables, "landing_files"),
                                    inputs.landing_frames(spark, args.tables), inputs.LANDING_FOLDER, now)
    else:
        lake.silver.attach(inputs.table_path(args.tables, "silver_trips"))
        out = jobs.incremental_silver_load(lake, inputs.read_table(spark, args.tables, "bronze_trips"), now)
    print(f"{args.command}: {out.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
