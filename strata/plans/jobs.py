"""The lake's load jobs, from landed trip files to published gold tables.

Each job is a function of DataFrames, a :class:`~strata.sinks.tables.Lake` and
an injected load instant. Jobs can be rerun: bronze replaces whole key groups,
silver and the calendar merge on their keys, the fact is rebuilt by
overwrite, so running a job again, or after a stop at any stage, leaves the
same business rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.contract import (
    DRIFT_ALIASES,
    FACT_COLUMNS,
    LANDING_INPUT_NAME,
    LINEAGE_COLUMNS,
    REPLACED,
    STAMP,
    TRIP_KEY,
    TRIP_SCHEMA,
    upper_key,
)
from strata.functions.time import time_bucket
from strata.operators.approx import file_sketches, repeats_of_earlier_files
from strata.operators.calendar import date_spine, hourly_calendar
from strata.operators.clean import blank_to_null, drop_lineage_columns, stamp_load_time, uppercase_columns
from strata.operators.conform import conform_schema, union_by_name
from strata.operators.dedup import dedup_latest, key_partition_columns, remaining_columns
from strata.operators.history import add_versions, row_versions
from strata.operators.merge import merge_upsert, supersede_key_groups
from strata.session import checkpoint_root
from strata.sinks.audit import append_load_audit, read_load_audit
from strata.sinks.deliveries import LOADED, WITHDRAWN, new_files, record_deliveries, without_withdrawn
from strata.sinks.tables import Lake, publish_lake_table, small_scans
from strata.sources.files import (
    attach_listing_lineage,
    group_files_by_schema,
    list_folder,
    manifest_from_listing,
    with_file_lineage,
)
from strata.sources.tables import extract_incremental
from strata.util import null_safe_key_match

CONTRACT_NAMES = [f.name for f in TRIP_SCHEMA.fields]


def conform_landing(frames: Iterable[DataFrame], keep: Sequence[str] | None = None) -> DataFrame:
    """Conform every landed frame (each with its own physical schema) to the
    trip contract and union them by name; ``keep`` columns follow unchanged, by
    default the lineage if all frames have it."""
    frames = list(frames)
    if keep is None:
        keep = LINEAGE_COLUMNS if all(set(LINEAGE_COLUMNS) <= set(f.columns) for f in frames) else ()
    return union_by_name(conform_schema(f, TRIP_SCHEMA, DRIFT_ALIASES, keep=keep) for f in frames)


def sanitize_trips(bronze_rows: DataFrame, keys: Sequence[str] = TRIP_KEY,
                   order_by: Sequence[Column | str] = (LINEAGE_COLUMNS[1],),
                   tiebreak: Sequence[Column | str] | None = None) -> DataFrame:
    """The silver cleaning step: keep the latest row per trip key, turn blank
    strings into NULL, drop lineage and upper-case the names.

    Deduplication runs first, on the raw values, so ``''`` and NULL stay
    different keys exactly as they were stored.
    """
    if tiebreak is None:
        # Lineage that comes last could only choose between rows that are equal without it.
        # Left out, the long file names are not read, sorted or shuffled.
        tiebreak = remaining_columns(bronze_rows, keys, order_by)
        while tiebreak and tiebreak[-1] in LINEAGE_COLUMNS:
            tiebreak.pop()
    kept = dedup_latest(bronze_rows, keys, order_by, tiebreak)
    return uppercase_columns(drop_lineage_columns(blank_to_null(kept)))


def project_fact(silver_rows: DataFrame, columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    """Narrow silver to the fact columns; no filter, no distinct, grain kept."""
    return silver_rows.select(*[F.col(c) for c in columns])


def build_bronze(lake: Lake, batch: DataFrame, now_ms: int, input_path: str,
                 input_name: str = LANDING_INPUT_NAME, keys: Sequence[str] = TRIP_KEY) -> DataFrame:
    """Load a conformed batch into bronze by replacing key groups, then log it.

    Rows of the existing table whose trip key occurs in the batch are replaced
    by every batch row of that key; raw duplicates are kept. Bronze keeps the
    file that brought each row, if the batch has lineage, and the replaced rows
    out of sight, so that ``withdraw_files`` can undo the load. Returns bronze
    after the load.
    """
    lineage = [F.col(c) if c in batch.columns else F.lit(None).cast(t).alias(c)
               for c, t in zip(LINEAGE_COLUMNS, ("string", "timestamp_ntz"), strict=True)]
    stamped = (stamp_load_time(batch.select(*CONTRACT_NAMES, *lineage), now_ms)
               .withColumn(REPLACED, F.lit(None).cast("long")))
    table = lake.bronze
    table.create_or_merge(stamped, keys, combine=supersede_key_groups, materialize=False)
    append_load_audit(lake.spark, table.control, input_path, input_name, now_ms)
    return table.read()


def build_silver(lake: Lake, bronze_rows: DataFrame, now_ms: int, input_path: str,
                 input_name: str = LANDING_INPUT_NAME, keys: Sequence[str] = TRIP_KEY,
                 order_by: Sequence[Column | str] = (LINEAGE_COLUMNS[1],),
                 audit_instant: int | None = None) -> DataFrame:
    """Deduplicate, clean, stamp and merge bronze rows (with lineage) into
    silver on the null-safe trip key, then log the load.

    Matched silver rows take the new values but keep their stamp; new keys
    are inserted with ``now_ms``. Returns silver after the merge.
    """
    source = stamp_load_time(sanitize_trips(bronze_rows, keys, order_by), now_ms)
    table = lake.silver
    # The source holds one row per key by construction (deduplicated on the
    # same key), so the merge needs no uniqueness guard and its shuffle.
    with small_scans(lake.spark):  # the deduplication sorts bronze's rows before it shuffles them
        table.create_or_merge(source, upper_key(list(keys)), combine=merge_upsert,
                              preserve=(STAMP,), null_safe=True, check_unique=False)
    append_load_audit(lake.spark, table.control, input_path, input_name,
                      now_ms if audit_instant is None else audit_instant)
    return table.read()


def build_calendar(lake: Lake, now_ms: int, start: str = "2023-01-01", end: str = "2023-12-31",
                   key_style: str = "hash") -> DataFrame:
    """Build the hourly calendar dimension between two days and merge it on
    ``SK_CALENDAR``; a rerun updates the same keys and adds no row."""
    cal = hourly_calendar(date_spine(lake.spark, start, end), key_style=key_style)
    table = lake.calendar
    table.create_or_merge(stamp_load_time(cal, now_ms), ["SK_CALENDAR"], combine=merge_upsert,
                          preserve=(STAMP,), check_unique=False)
    return table.read()


def build_fact(lake: Lake, silver_rows: DataFrame, now_ms: int,
               months: Sequence[str] | None = None, by_month: bool = False) -> DataFrame:
    """Project silver to the gold trip fact, stamp it and rebuild it by
    overwrite, so a rerun never doubles the rows.

    With ``months`` (``yyyy-MM`` values of the fact's partitions) only those
    months are rebuilt from silver and the others are kept, which is all a
    load that touched those months needs. ``by_month`` says that ``silver_rows``
    are read from the lake's silver, whose files hold one month each.
    """
    table = lake.fact
    if months is None or not table.exists():
        table.overwrite(stamp_load_time(project_fact(silver_rows), now_ms), as_dealt=by_month)
    else:
        p = table.partitioning
        changed = silver_rows.where(p.value(silver_rows).isin(list(months)))
        table.replace_partitions(stamp_load_time(project_fact(changed), now_ms))
    return table.read()


def publish_lake(lake: Lake) -> DataFrame:
    """Register the lake's four tables under their published names over the
    same files (partitions keep their own locations). Returns one row per
    table."""
    tables = {
        "bronze.yellow_taxi": lake.bronze,
        "silver.yellow_taxi": lake.silver,
        "gold.f_yellow_taxi": lake.fact,
        "gold.d_calendar": lake.calendar,
    }
    root = f"{lake.root.rstrip('/')}/_catalog"
    rows = [publish_lake_table(lake.spark, name, table, root) for name, table in tables.items()]
    return lake.spark.createDataFrame(rows, "schema_name string, table_name string, location string")


def reopen_lake(lake: Lake, now_ms: int) -> DataFrame:
    """Go on with a lake of which only the folder is known: find its bronze and
    silver, publish them, and bring silver up to date from bronze.

    Returns per table ``rows_found`` when it was reopened and ``rows_now``, read
    through the published name after the load. Fails if a table isn't there.
    """
    spark, tables = lake.spark, {table.published: table for table in (lake.bronze, lake.silver)}
    found = {name: table.read().count() for name, table in tables.items()}
    for name, table in tables.items():
        publish_lake_table(spark, name, table, f"{lake.root.rstrip('/')}/_catalog")
    build_silver(lake, lake.bronze.read(lineage=True), now_ms, lake.landing, order_by=(STAMP, LINEAGE_COLUMNS[1]))
    rows = []
    for name, before in found.items():
        now = spark.table(name)
        rows.append((*name.split("."), before, (now.where(F.col(REPLACED).isNull()) if REPLACED in now.columns else now).count()))
    return spark.createDataFrame(rows, "schema_name string, table_name string, rows_found bigint, rows_now bigint")


def refresh_lakehouse(lake: Lake, landed: Iterable[DataFrame], now_ms: int,
                      land: Callable[[], object] | None = None,
                      calendar_span: tuple[str, str] = ("2023-01-01", "2023-12-31")) -> DataFrame:
    """The whole daily refresh in one application: land, bronze, silver,
    calendar, fact, publish. Returns the gold fact.

    ``landed`` are the landed files, one frame per physical schema; ``land`` is
    the optional step that copies new deliveries first. Silver takes, per
    key, the row of the latest bronze load and in it that of the latest file.
    Each layer only reads and rewrites the pickup months of the batch. Rows of
    withdrawn files are left out.
    """
    if land is not None:
        land()
    batch = conform_landing(landed)
    if set(LINEAGE_COLUMNS) <= set(batch.columns):
        batch = without_withdrawn(lake, batch)
    # The pickup months of the batch: the only months bronze, silver and the
    # fact can change in, since the trip key contains the pickup time.
    p = lake.bronze.partitioning
    months = [r[0] for r in batch.select(p.value(batch).alias("m")).distinct().collect()]
    build_bronze(lake, batch, now_ms, lake.landing)
    bronze_rows = lake.bronze.read(lineage=True, partitions=months)
    silver = build_silver(lake, bronze_rows, now_ms, lake.landing,
                          order_by=(STAMP, LINEAGE_COLUMNS[1]))
    build_calendar(lake, now_ms, *calendar_span)
    if lake.fact.exists():
        # Only the batch's months of silver are read (partition pruning).
        fact = build_fact(lake, lake.silver.read(partitions=months), now_ms, months)
    else:
        fact = build_fact(lake, silver, now_ms, by_month=True)
    publish_lake(lake)
    if set(LINEAGE_COLUMNS) <= set(batch.columns):
        record_deliveries(lake, batch, LOADED, now_ms)
    return fact


def landed_frames(lake: Lake, folder: str) -> list[DataFrame]:
    """The files lying directly in a landing folder that the lake has not loaded
    yet, with their lineage, one frame per physical schema."""
    files = list_folder(lake.spark, folder).toDF("path", "size_bytes", "modified_at")
    fresh = new_files(lake, files.select(*[F.col(c).alias(n) for c, n in zip(("path", "modified_at"), LINEAGE_COLUMNS, strict=True)]))
    groups = group_files_by_schema(lake.spark, fresh, LINEAGE_COLUMNS[0])
    return [with_file_lineage(lake.spark.read.schema(schema).parquet(*paths)) for paths, schema in groups]


def refresh_from_folder(lake: Lake, folder: str, now_ms: int,
                        land: Callable[[], object] | None = None) -> DataFrame:
    """The daily refresh over a landing folder: copies new deliveries into it
    with ``land``, if given, and runs :func:`refresh_lakehouse` on the files that
    no earlier refresh has loaded. Without any, the fact stays as it is."""
    if land is not None:
        land()
    frames = landed_frames(lake, folder)
    if not frames and lake.fact.exists():
        return lake.fact.read()
    return refresh_lakehouse(lake, frames, now_ms)


def withdraw_files(lake: Lake, files: DataFrame, now_ms: int, keys: Sequence[str] = TRIP_KEY) -> DataFrame:
    """Take back landing files: all layers become those of a lake that never
    loaded them. Returns bronze.

    ``files`` names them in ``_file_path``. Their rows leave bronze, and rows that
    only they had replaced are current again. Silver loses the trips that
    nothing else brought and takes the others' values from the remaining files;
    the fact follows. Only the months that hold rows of the files are rewritten.
    Later refreshes skip the files. Withdrawing them again changes nothing, and
    completes a withdrawal that was stopped.
    """
    path, month = LINEAGE_COLUMNS[0], lake.bronze.partitioning
    files = files.where(F.col(path).isNotNull()).select(path).distinct()
    taken = lake.bronze.read_stored().join(files, path, "left_semi")
    record_deliveries(lake, files.join(taken.select(*LINEAGE_COLUMNS), path, "left"), WITHDRAWN, now_ms)
    checkpoint_root(lake.spark)
    trips = taken.select(*key_partition_columns(taken, keys)).distinct().checkpoint()
    months = [r[0] for r in trips.select(month.value(trips)).distinct().collect()]
    if months:
        rest = lake.bronze.read_stored(months).join(files, path, "left_anti")
        # Bronze comes last: a withdrawal that stops before it finds the files again.
        # Silver takes each trip's latest load, which is the one that bronze makes current.
        _follow_bronze(lake, rest.drop(REPLACED), trips, months, now_ms, keys)
        lake.bronze.replace_partitions(_with_latest_current(rest, trips, keys), months)
    return lake.bronze.read()


def record_history(lake: Lake, landed: Iterable[DataFrame], keys: Sequence[str] = TRIP_KEY) -> DataFrame:
    """Add the versions of trips that ``landed`` frames (with lineage) bring to
    silver's history, each valid from its file's modification time.

    Only the months and trips of the delivery are rewritten. Returns the history;
    :func:`~strata.operators.history.versions_as_of` looks trips up in it.
    """
    arrived = LINEAGE_COLUMNS[1]
    rows = blank_to_null(conform_landing(landed).drop(LINEAGE_COLUMNS[0]))
    rows = rows.toDF(*[c if c == arrived else c.upper() for c in rows.columns])
    upper = upper_key(list(keys))
    lake.history.create_or_merge(row_versions(rows, upper, arrived), upper, combine=add_versions)
    return lake.history.read()


def summarize_deliveries(lake: Lake, landed: Iterable[DataFrame], keys: Sequence[str] = TRIP_KEY) -> DataFrame:
    """Store a sketch of the trips of each file of ``landed`` (with lineage) that has
    none yet, and estimate from the sketches how much of each file earlier files had brought."""
    file, delivered = LINEAGE_COLUMNS
    rows = conform_landing(landed)
    rows = rows.where(F.col(delivered).isNotNull())
    table = lake.file_summaries
    if table.exists():
        rows = rows.join(table.read_stored().select(file), file, "left_anti")
    table.create_or_merge(file_sketches(rows, keys, file, delivered), [file])
    return repeats_of_earlier_files(table.read_stored(), delivered, "trips_est", "resent_est")


def compact_bronze(lake: Lake, target_bytes: int = 256 << 20) -> DataFrame:
    """Pack bronze's data files into fewer larger ones and report, per pickup
    month, its stored ``rows``, the files they first came in (``files_before``)
    and the data files that hold them now (``files_after``)."""
    lake.bronze.compact(target_bytes)
    rows = lake.bronze.with_data_files()
    return rows.groupBy(time_bucket("tpep_pickup_datetime", "month").alias("pickup_month")).agg(
        F.count("*").alias("rows"), F.count_distinct(LINEAGE_COLUMNS[0]).alias("files_before"),
        F.count_distinct("data_file").alias("files_after"))


def _with_latest_current(rows: DataFrame, trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Make the rows of each trip's latest remaining load the current ones."""
    named = trips.toDF(*[f"__strata_t{i}" for i in range(len(keys))])
    touched = rows.join(named, null_safe_key_match(rows, named, list(keys), named.columns), "left_semi")
    latest = touched.groupBy(*key_partition_columns(touched, keys)).agg(F.max(STAMP).alias("__strata_latest"), F.lit(True).alias("__strata_touched"))
    latest = latest.toDF(*[f"__strata_l{i}" for i in range(len(keys))], "__strata_latest", "__strata_touched")
    joined = rows.join(latest, null_safe_key_match(rows, latest, list(keys), latest.columns[:len(keys)]), "left")
    current = F.col("__strata_touched") & F.col(STAMP).eqNullSafe(F.col("__strata_latest"))
    return joined.withColumn(REPLACED, F.when(~F.coalesce(current, F.lit(False)), F.col(REPLACED))).select(*rows.columns)


def _follow_bronze(lake: Lake, bronze: DataFrame, trips: DataFrame, months: Sequence[str], now_ms: int, keys: Sequence[str]) -> None:
    """Bring silver and the fact in line with what ``bronze`` holds of ``trips``."""
    if not lake.silver.exists():
        return
    keys, upper = list(keys), upper_key(list(keys))
    named = trips.toDF(*[f"__strata_t{i}" for i in range(len(keys))])
    remaining = bronze.join(named, null_safe_key_match(bronze, named, keys, named.columns), "left_semi")
    source = stamp_load_time(sanitize_trips(remaining, keys, (STAMP, LINEAGE_COLUMNS[1])), now_ms).checkpoint()
    # Both joins with silver use these trips; found once, they need no sorts next to silver's.
    gone = trips.join(source, null_safe_key_match(trips, source, keys, upper), "left_anti").checkpoint()
    silver = lake.silver.read(partitions=months)
    rest = silver.join(gone, null_safe_key_match(silver, gone, upper, keys), "left_anti")
    lake.silver.replace_partitions(merge_upsert(rest, source, upper, check_unique=False), months)
    if lake.fact.exists():
        fact = project_fact(lake.silver.read(partitions=months))
        lake.fact.replace_partitions(stamp_load_time(fact, now_ms), months)


def incremental_silver_load(lake: Lake, bronze_rows: DataFrame, now_ms: int,
                            input_name: str = LANDING_INPUT_NAME,
                            input_path: str | None = None) -> DataFrame:
    """Merge into silver only the bronze rows stamped after silver's last
    recorded load, then record the highest bronze stamp consumed.

    The cursor is the largest instant of silver's control log for the input.
    Recording the highest stamp consumed (not the clock) makes the next run
    start exactly where this one stopped. With nothing new, neither silver
    nor its log changes.
    """
    table = lake.silver
    log = read_load_audit(lake.spark, table.control)
    since_row = (log.where((F.col("input_name") == input_name)
                           & F.col("control_path").contains("/silver/"))
                 .agg(F.max("last_update").alias("m")).first())
    since = None if since_row is None or since_row["m"] is None else int(since_row["m"])
    new = extract_incremental(bronze_rows, since)
    probe = new.agg(F.count(F.lit(1)).alias("n"), F.max(STAMP).alias("hi")).first()
    if probe["n"] == 0:
        return _silver_or_empty(lake)
    high = probe["hi"] if probe["hi"] is not None else now_ms
    return build_silver(lake, new, now_ms, input_path or lake.landing, input_name,
                        audit_instant=int(high))


_PERIOD_IN_PATH = re.compile(r"yellow_tripdata_(\d{4}-\d{2})\*$")


def _period_files(listing: DataFrame, folder: str) -> dict[str, list[str]]:
    """Finished Parquet files directly in ``folder`` by period (one entry per file)."""
    rows = (manifest_from_listing(listing, folder, columns=("path", "period"))
            .where(F.col("period").isNotNull() & F.col("path").endswith(".parquet"))
            .groupBy("period").agg(F.sort_array(F.collect_list("path")).alias("paths"))
            .collect())
    return {r["period"]: list(r["paths"]) for r in rows}


def monthly_backfill(lake: Lake, listing: DataFrame, landed: Sequence[DataFrame], folder: str,
                     now_ms: int, file_column: str = "source_file") -> DataFrame:
    """Backfill bronze and silver one landing period at a time, in period
    order, from an empty or partly loaded lake.

    Each period's rows go through the bronze load and the silver load, and
    each load is logged with the period in its input path. A stopped backfill
    restarts at the first period silver has not logged. The end state equals
    one full load. Returns silver.
    """
    plan = _period_files(listing, folder)
    done_log = read_load_audit(lake.spark, lake.silver.control).select("input_path").distinct().collect()
    done = {m.group(1) for r in done_log if r[0] and (m := _PERIOD_IN_PATH.search(r[0]))}
    modified = listing.select("path", "modified_at")
    for step, period in enumerate(sorted(plan)):
        if period in done:
            continue
        paths = plan[period]
        frames = [f.where(F.col(file_column).isin(paths)) for f in landed]
        batch = conform_landing(frames, keep=[file_column])
        stamp = now_ms + step
        input_path = f"{folder.rstrip('/')}/yellow_tripdata_{period}*"
        build_bronze(lake, batch, stamp, input_path)
        with_lineage = attach_listing_lineage(batch, modified, file_column).drop(file_column)
        build_silver(lake, with_lineage, stamp, input_path)
    return _silver_or_empty(lake)


def _silver_or_empty(lake: Lake) -> DataFrame:
    """Silver's rows, or no rows in silver's shape when it was never loaded."""
    if lake.silver.exists():
        return lake.silver.read()
    empty = T.StructType([T.StructField(f.name.upper(), f.dataType) for f in TRIP_SCHEMA.fields]
                         + [T.StructField(STAMP, T.LongType())])
    return lake.spark.createDataFrame([], empty)
