"""Data-quality reports over the lake's layers.

Each report aggregates before it joins: per-file or per-key counts are
computed with partial (map-side) aggregation, so a file or key that holds a
large share of the rows reaches the shuffle as one row per input partition,
and the joins that follow only see aggregated, unique keys.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.dedup import key_partition_columns
from strata.util import as_column, col_of, null_safe_key_match, quote


def rows_per_value(dfs: Iterable[DataFrame], column: str, name: str = "rows") -> DataFrame:
    """Row counts per value of ``column`` summed over several tables."""
    parts = [df.groupBy(col_of(df, column).alias(column)).agg(F.count(F.lit(1)).alias(name))
             for df in dfs]
    return (reduce(lambda a, b: a.unionByName(b), parts)
            .groupBy(column).agg(F.sum(name).alias(name)))


def reconcile_listing(listing: DataFrame, trip_tables: Iterable[DataFrame],
                      file_column: str = "source_file", path: str = "path",
                      details: Iterable[str] = ("size_bytes", "modified_at")) -> DataFrame:
    """Reconcile a file listing with the rows that name their source file.

    One row per path that is listed or named by some row: ``listed``, ``rows``
    (0 when none) and the listing's details (NULL for unlisted paths). Paths
    compare as exact strings.
    """
    details = list(details)
    counts = rows_per_value(trip_tables, file_column).withColumnRenamed(file_column, "__p")
    lst = listing.select(F.col(quote(path)).alias("__l"), *[quote(d) for d in details])
    joined = lst.join(counts, F.col("__l") == F.col("__p"), "full_outer")
    return joined.select(F.coalesce("__l", "__p").alias("path"),
                         F.col("__l").isNotNull().alias("listed"),
                         F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                         *[quote(d) for d in details])


def period_of_file(file_column: Column | str, prefix: str = "yellow_tripdata_") -> Column:
    """The ``YYYY-MM`` following ``prefix`` in a path's last part, else NULL."""
    pattern = f"{prefix}([0-9]{{4}}-[0-9]{{2}})[^/]*$"
    got = F.regexp_extract(as_column(file_column), pattern, 1)
    return F.when(got == "", F.lit(None)).otherwise(got)


def stray_pickups(trip_tables: Iterable[DataFrame], file_column: str = "source_file",
                  ts: str = "tpep_pickup_datetime", prefix: str = "yellow_tripdata_") -> DataFrame:
    """Per source file: its period, its rows, and the rows whose timestamp lies
    before the period's first instant or at or after the next month's."""
    rows = reduce(lambda a, b: a.unionByName(b),
                  [df.select(col_of(df, file_column).alias("source_file"), col_of(df, ts).alias("__ts"))
                   for df in trip_tables])
    period = period_of_file("source_file", prefix)
    start = F.make_timestamp_ntz(F.substring(period, 1, 4).cast("int"),
                                 F.substring(period, 6, 2).cast("int"),
                                 F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    nxt = F.timestamp_add("MONTH", F.lit(1), start)
    return (rows.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("__ts") < start).alias("before_period"),
                 F.count_if(F.col("__ts") >= nxt).alias("after_period"))
            .select("source_file", period.alias("period"), "rows", "before_period", "after_period"))


def null_profile(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """For each column: total rows and rows where it is NULL.

    One pass: a single global aggregate with one conditional count per column
    (partial per task, then merged), unpivoted to one row per column.
    """
    columns = list(columns or df.columns)
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(col_of(df, c).isNull()).alias(f"__n{i}") for i, c in enumerate(columns)])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls"))
             for i, c in enumerate(columns)]
    return (agg.select(F.col("__rows").alias("rows"), F.explode(F.array(*pairs)).alias("p"))
            .select("p.column_name", "rows", "p.nulls"))


def key_versions(df: DataFrame, keys: Iterable[str], version_columns: Iterable[str],
                 path: str = "_file_path", modified: str = "_file_modification_time") -> DataFrame:
    """Keys stored more than once, with rows, distinct versions, distinct files
    and the latest file time of each.

    Key parts compare NULL-equal with -0.0 equal to 0.0; a version is a
    distinct combination of ``version_columns``, NULLs equal.
    """
    keys = list(keys)
    version = F.struct(*[col_of(df, c) for c in version_columns])
    return (df.groupBy(*key_partition_columns(df, keys))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(version).alias("versions"),
                 F.count_distinct(col_of(df, path)).alias("files"),
                 F.max(col_of(df, modified)).alias("latest_file_time"))
            .where(F.col("rows") > 1))


def repeated_rows(df: DataFrame, keys: Iterable[str], file_column: str = "source_file") -> DataFrame:
    """Per file: rows, exact repeated rows and repeated keys.

    ``repeated_rows`` is rows minus distinct whole rows (NULLs equal, NaN equal
    to NaN); ``repeated_keys`` is rows minus distinct keys. Three chained
    aggregations, each coarser than the last and each pre-aggregated per task,
    replace the distinct counts, so no task holds a file's rows at once.
    """
    keys = list(keys)
    others = [c for c in df.columns if c != file_column]
    whole = (df.groupBy(*[quote(c) for c in [file_column] + others])
             .agg(F.count(F.lit(1)).alias("__n")))
    by_key = (whole.groupBy(quote(file_column), *key_partition_columns(whole, keys))
              .agg(F.sum("__n").alias("__n"), F.count(F.lit(1)).alias("__distinct_rows")))
    return (by_key.groupBy(quote(file_column))
            .agg(F.sum("__n").alias("rows"),
                 F.sum("__distinct_rows").alias("__dr"),
                 F.count(F.lit(1)).alias("__dk"))
            .select(F.col(quote(file_column)).alias(file_column), "rows",
                    (F.col("rows") - F.col("__dr")).cast("long").alias("repeated_rows"),
                    (F.col("rows") - F.col("__dk")).cast("long").alias("repeated_keys")))


def reconcile_keys(left: DataFrame, right: DataFrame, left_keys: Iterable[str],
                   right_keys: Iterable[str], out_keys: Iterable[str] | None = None,
                   left_name: str = "bronze", right_name: str = "silver") -> DataFrame:
    """Keys found in either of two tables, with row counts on each side and
    which side holds them (``<left>_only``, ``<right>_only`` or ``both``).

    Both sides are aggregated to one row per key before the full outer join,
    so repeated or hot keys never meet in the join.
    """
    left_keys, right_keys = list(left_keys), list(right_keys)
    out_keys = list(out_keys or left_keys)
    lcount, rcount = f"{left_name}_rows", f"{right_name}_rows"
    lk = [f"__l{i}" for i in range(len(left_keys))]
    rk = [f"__r{i}" for i in range(len(right_keys))]
    lagg = (left.groupBy(*key_partition_columns(left, left_keys))
            .agg(F.count(F.lit(1)).alias(lcount)).toDF(*lk, lcount))
    ragg = (right.groupBy(*key_partition_columns(right, right_keys))
            .agg(F.count(F.lit(1)).alias(rcount)).toDF(*rk, rcount))
    joined = lagg.join(ragg, null_safe_key_match(lagg, ragg, lk, rk), "full_outer")
    in_left, in_right = F.col(lcount).isNotNull(), F.col(rcount).isNotNull()
    side = (F.when(in_left & in_right, F.lit("both"))
            .when(in_left, F.lit(f"{left_name}_only")).otherwise(F.lit(f"{right_name}_only")))
    return joined.select(
        *[F.when(in_left, F.col(a)).otherwise(F.col(b)).alias(o) for a, b, o in zip(lk, rk, out_keys)],
        F.coalesce(F.col(lcount), F.lit(0)).cast("long").alias(lcount),
        F.coalesce(F.col(rcount), F.lit(0)).cast("long").alias(rcount),
        side.alias("side"))


def duration_anomalies(df: DataFrame, start: str, end: str, grain: str = "month",
                       bucket: str = "pickup_month") -> DataFrame:
    """Per time bucket of ``start``: rows, and rows whose ``end`` is before
    ``start``, equal to it, or more than one day after it."""
    from strata.functions.time import time_bucket

    s, e = col_of(df, start), col_of(df, end)
    day_later = F.timestamp_add("DAY", F.lit(1), s)
    return (df.groupBy(time_bucket(s, grain).alias(bucket))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(e < s).alias("ends_before_start"),
                 F.count_if(e == s).alias("zero_duration"),
                 F.count_if(e > day_later).alias("over_one_day")))


def late_rows(trip_tables: Iterable[DataFrame], file_column: str = "source_file",
              ts: str = "tpep_pickup_datetime", prefix: str = "yellow_tripdata_") -> DataFrame:
    """Per delivery file and earlier pickup month: the trips the file carries
    for a month before the one it is named for. These are the months a
    refresh must reach back to."""
    from strata.functions.time import time_bucket

    rows = reduce(lambda a, b: a.unionByName(b),
                  [df.select(col_of(df, file_column).alias("source_file"), col_of(df, ts).alias("__ts"))
                   for df in trip_tables])
    period = period_of_file("source_file", prefix)
    start = F.make_timestamp_ntz(F.substring(period, 1, 4).cast("int"), F.substring(period, 6, 2).cast("int"),
                                 F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    late = rows.where(F.col("__ts") < start)
    return (late.groupBy("source_file", period.alias("period"), time_bucket("__ts", "month").alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("rows")))


def rows_per_load(table: DataFrame, log: DataFrame, stamp: str = "_timestamp",
                  control_marker: str | None = None) -> DataFrame:
    """Rows of a table per load stamp (the load that inserted them and whose
    stamp they kept), with whether the control log records a load at that
    instant and the log's text for it.

    The table is aggregated to one row per stamp before it meets the log, and
    the log is reduced to one row per instant, so the join is small.
    """
    per_stamp = table.groupBy(F.col(quote(stamp)).alias("_timestamp")).agg(F.count(F.lit(1)).alias("rows"))
    entries = log if control_marker is None else log.where(F.col("control_path").contains(control_marker))
    logged = (entries.groupBy(F.col("last_update").alias("__t"))
              .agg(F.max("last_update_human").alias("last_update_human")))
    joined = per_stamp.join(logged, F.col("_timestamp") == F.col("__t"), "left")
    return joined.select("_timestamp", "rows", F.col("__t").isNotNull().alias("logged"), "last_update_human")
