"""Layer tables on plain Parquet (or any Spark file format) with safe rewrites.

A table is a set of immutable versions plus a catalog entry that says which
files are current. A write never changes files in place: it writes new files
into a fresh version folder and then repoints the catalog. This gives the
layers three properties:

* a plan never overwrites the files it is reading (Spark would delete them
  before the read finishes);
* a failed write leaves the previous version in place and readable;
* readers that already resolved the old version keep a consistent snapshot.

**Partitioned tables.** A table can be partitioned by a value derived from
each row (for trips: the pickup month). Each partition has its own location in
the catalog, so a merge rewrites only the partitions its batch touches
(``ALTER TABLE ... PARTITION (...) SET LOCATION``) and every other partition
keeps its files. This is correct when the partition value is a function of the
merge key, which holds for the trip key since it contains the pickup time.
With daily deliveries a load then costs the size of the months it touches, not
the size of the table. An unpartitioned table is rewritten whole
(``ALTER TABLE ... SET LOCATION``).

**Reopening.** A table whose catalog entry is missing is found by its folder. A
``v...`` folder holds a complete version, a ``p...`` folder only the partitions
that one load rewrote; the newest finished folder of each partition is current.

Versions that other applications wrote are not deleted here: clean them up with
the storage's retention tooling.
"""

from __future__ import annotations

import math
import re
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from urllib.parse import unquote

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.contract import LINEAGE_COLUMNS, REPLACED
from strata.operators.merge import merge_upsert
from strata.session import checkpoint_root
from strata.sources.files import with_file_lineage
from strata.util import col_of, file_system

# Version folders that this application wrote, the only ones it may remove.
_WRITTEN_HERE: set[str] = set()
_BEHIND = "strata.table"  # property of a published table: the lake table behind it


def now_ms() -> int:
    """The current instant in epoch milliseconds, read once on the driver."""
    return int(time.time() * 1000)


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ident(name: str) -> str:
    return ".".join("`" + p.replace("`", "``") + "`" for p in name.split("."))


def table_location(spark: SparkSession, identifier: str) -> str | None:
    """The location a catalog table points at, or None when it is not a table."""
    if not spark.catalog.tableExists(identifier):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_ident(identifier)}").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    return None


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a catalog database (schema) if absent, optionally at a location."""
    loc = f" LOCATION {_sql_str(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(name)}{loc}")


def _columns_ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_table(spark: SparkSession, identifier: str, location: str, fmt: str = "parquet",
                   schema_changed: bool = True, partition_column: str | None = None,
                   schema: StructType | None = None) -> None:
    """Point a catalog table at ``location``: create it when absent, else
    repoint it (or re-create it when its schema or layout changed). Data is
    untouched. A partitioned table (``schema`` includes the partition column)
    finds its partitions under ``location``."""
    if spark.catalog.tableExists(identifier) and not schema_changed and partition_column is None:
        spark.sql(f"ALTER TABLE {_ident(identifier)} SET LOCATION {_sql_str(location)}")
        spark.catalog.refreshTable(identifier)
        return
    # The new entry is complete before the old one goes, so a failure keeps the table.
    fresh = f"{identifier}__{uuid.uuid4().hex[:8]}"
    cols = f" ({_columns_ddl(schema)})" if partition_column else ""
    parts = f" PARTITIONED BY (`{partition_column}`)" if partition_column else ""
    spark.sql(f"CREATE TABLE {_ident(fresh)}{cols} USING {fmt}{parts} LOCATION {_sql_str(location)}")
    if partition_column:
        spark.sql(f"ALTER TABLE {_ident(fresh)} RECOVER PARTITIONS")
    spark.sql(f"DROP TABLE IF EXISTS {_ident(identifier)}")
    spark.sql(f"ALTER TABLE {_ident(fresh)} RENAME TO {_ident(identifier)}")


def _create_partitioned(spark: SparkSession, identifier: str, schema: StructType, fmt: str, column: str,
                        location: str, parts: Mapping[str, str], properties: str = "") -> None:
    """Create a catalog table whose partitions (``parts``) each have their own location."""
    spark.sql(f"CREATE TABLE {_ident(identifier)} ({_columns_ddl(schema)}) USING {fmt} "
              f"PARTITIONED BY (`{column}`) LOCATION {_sql_str(location)}{properties}")
    if parts:
        spark.sql(f"ALTER TABLE {_ident(identifier)} ADD IF NOT EXISTS " + " ".join(
            f"PARTITION (`{column}` = {_sql_str(v)}) LOCATION {_sql_str(path)}" for v, path in parts.items()))


def _content(rows: DataFrame, by: str, columns: list[str]) -> dict[str, tuple]:
    """Number and hash sum of the rows per value of ``by``, whatever their order."""
    each = F.xxhash64(*[col_of(rows, c) for c in columns]).cast("decimal(20,0)")
    return {r[0]: (r[1], r[2]) for r in rows.groupBy(by).agg(F.count("*"), F.sum(each)).collect()}


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Run with a Spark setting, then give it back the value it had."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def _unsorted_writes(spark: SparkSession, open_files: int = 64) -> AbstractContextManager[None]:
    """Let tasks write their rows as they come. Spark otherwise sorts all rows of a
    task by partition first, in memory, even if they belong to a single one. From
    the first row of more than ``open_files`` partitions on, all are still sorted, so a
    few stray months mustn't reach that number. An open file only keeps its own rows,
    encoded, which takes far less than sorting them."""
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(open_files))


def _bytes(size: str) -> int:
    """A size as Spark's settings give it, such as ``128m``."""
    number, unit = re.fullmatch(r"(\d+)\s*([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


def small_scans(spark: SparkSession, most: int = 16 << 20) -> AbstractContextManager[None]:
    """Let a task read ``most`` bytes of a table's files at most, for loads that sort
    what they read. Sorted rows take about ten times their space in the files, and
    Spark otherwise gives a task up to 128 MB of these."""
    name = "spark.sql.files.maxPartitionBytes"
    return _setting(spark, name, f"{min(most, _bytes(spark.conf.get(name)))}b")


def _no_filters_by_key_part(spark: SparkSession) -> AbstractContextManager[None]:
    """Join without Spark's Bloom filters. For rows of great or unknown size it makes
    one of a megabyte for each part of a merge key, and even for whether the part is
    NULL. They keep out few rows, and a task may carry a hundred copies of them."""
    return _setting(spark, "spark.sql.optimizer.runtime.bloomFilter.enabled", "false")


@dataclass(frozen=True)
class Partitioning:
    """A partition column derived from each row by ``value``; the value must be
    a function of the table's merge key."""

    column: str
    value: Callable[[DataFrame], Column]


def by_month(ts: str, column: str = "pickup_month") -> Partitioning:
    """Partition by the calendar month (``yyyy-MM``) of a timestamp; rows
    without a timestamp go to ``unknown``."""

    def value(df: DataFrame) -> Column:
        c = col_of(df, ts)
        return F.when(c.isNull(), F.lit("unknown")).otherwise(
            F.format_string("%04d-%02d", F.year(c), F.month(c)))

    return Partitioning(column, value)


@dataclass
class LakeTable:
    """One layer table: versions under ``root``, the current files named by the
    catalog entry ``identifier``, and its append-only control log."""

    spark: SparkSession
    identifier: str
    root: str
    control: str
    fmt: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    database_root: str | None = None
    partitioning: Partitioning | None = None
    published: str | None = None

    def exists(self) -> bool:
        """Whether the table is in the catalog, or its folder holds a finished version to open."""
        return self.spark.catalog.tableExists(self.identifier) or self._reopen()

    def _reopen(self) -> bool:
        """Enter the files that are current in the table's folder into the catalog."""
        files, root = file_system(self.root)
        names = [f.base_name for f in files.get_file_info(pafs.FileSelector(root, allow_not_found=True))
                 if f.type == pafs.FileType.Directory]
        done = sorted((n for n in names if n[:1] in "vp" and files.get_file_info(f"{root}/{n}/_SUCCESS").type == pafs.FileType.File),
                      key=lambda n: n[1:], reverse=True)
        whole = next((i for i, n in enumerate(done) if n.startswith("v")), None)
        if whole is None:
            return False
        parts: dict[str, str] = {}
        if self.partitioning is not None:
            marker = f"{self.partitioning.column}="
            for name in done[:whole + 1]:
                for f in files.get_file_info(pafs.FileSelector(f"{root}/{name}")):
                    if f.base_name.startswith(marker):
                        parts.setdefault(f.base_name.removeprefix(marker), f"{self.root}/{name}/{f.base_name}")
        self._ensure_db()
        location = f"{self.root}/{done[whole]}"
        if parts:
            column = self.partitioning.column
            schema = self.spark.read.format(self.fmt).load(next(iter(parts.values()))).schema
            _create_partitioned(self.spark, self.identifier, schema.add(column, "string"), self.fmt, column, location, parts)
        else:
            register_table(self.spark, self.identifier, location, self.fmt)
        return True

    def location(self) -> str | None:
        return table_location(self.spark, self.identifier)

    def _partition_columns(self) -> list[str]:
        return [c.name for c in self.spark.catalog.listColumns(self.identifier) if c.isPartition]

    def _is_partitioned(self) -> bool:
        return self.partitioning is not None and self._partition_columns() == [self.partitioning.column]

    def read(self, lineage: bool = False, partitions: Iterable[str] | None = None) -> DataFrame:
        """The current rows (without the partition column). With ``lineage``
        each row carries the path and modification time of the file that brought
        it: the stored ones if the table has them, else those of its data file.
        ``partitions`` limits a partitioned table to those partition values;
        the filter is on the partition column, so only their files are
        listed and read."""
        scan = self._scan(partitions)
        if REPLACED in scan.columns:
            scan = scan.where(F.col(REPLACED).isNull())
        hidden = {self.partitioning.column if self.partitioning else None, REPLACED, *LINEAGE_COLUMNS}
        cols = [c for c in scan.columns if c not in hidden]
        if not lineage:
            return scan.select(*[col_of(scan, c) for c in cols])
        if not set(LINEAGE_COLUMNS) <= set(scan.columns):
            scan = with_file_lineage(scan)
        return scan.select(*[col_of(scan, c) for c in [*cols, *LINEAGE_COLUMNS]])

    def _scan(self, partitions: Iterable[str] | None = None) -> DataFrame:
        if not self.exists():
            raise LookupError(f"table {self.identifier} does not exist")
        if not self._is_partitioned():
            return self.spark.read.format(self.fmt).options(**dict(self.options)).load(self.location())
        scan = self.spark.table(self.identifier)
        return scan if partitions is None else scan.where(F.col(self.partitioning.column).isin(list(partitions)))

    def read_stored(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """All stored rows and columns, replaced rows and lineage included."""
        scan = self._scan(partitions)
        return scan.drop(self.partitioning.column) if self.partitioning else scan

    def partition_locations(self) -> dict[str, str]:
        """The folder of every partition, mostly known from its data files."""
        marker, ident = f"{self.partitioning.column}=", _ident(self.identifier)
        folders = {unquote(file.rsplit("/", 1)[0]) for file in self.spark.table(self.identifier).inputFiles()}
        found = {folder.rsplit(marker, 1)[1]: folder for folder in folders if folder.rsplit("/", 1)[-1].startswith(marker)}
        for row in self.spark.sql(f"SHOW PARTITIONS {ident}").collect():
            value = row[0].removeprefix(marker)
            if value not in found:
                spec = f"PARTITION (`{self.partitioning.column}` = {_sql_str(value)})"
                described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {ident} {spec}").collect()
                found[value] = next(r[1] for r in described if r[0] == "Location")
        return found

    def attach(self, location: str) -> LakeTable:
        """Make an existing (unpartitioned) location the current version,
        without copying. The first merge into it rewrites it in this table's
        layout."""
        self._ensure_db()
        register_table(self.spark, self.identifier, location, self.fmt, schema_changed=True)
        return self

    def _ensure_db(self) -> None:
        db = self.identifier.rsplit(".", 1)[0]
        ensure_database(self.spark, db, f"{self.database_root}/{db}.db" if self.database_root else None)

    def new_version_path(self, whole: bool = True) -> str:
        path = f"{self.root}/{'v' if whole else 'p'}{now_ms():013d}-{uuid.uuid4().hex[:8]}"
        _WRITTEN_HERE.add(path)
        return path

    def _writer(self, df: DataFrame):
        return df.write.format(self.fmt).options(**dict(self.options)).mode("errorifexists")

    def _write_partitioned(self, df: DataFrame, path: str, as_dealt: bool = False) -> DataFrame:
        """Write ``df`` with its partition column under ``path``.

        With adaptive execution on, the ``rebalance`` hint sizes the write:
        rows of one month go to as few tasks as their volume needs, and a
        month that holds a large share of the rows is split over several
        tasks, so each month gets a few well-sized files. Without adaptive
        execution the hint would send each month to a single task, so the rows
        are written from the partitions they are already in. So are they with
        ``as_dealt``: a load that changes few months has just shuffled their rows
        for its join, and a second shuffle would cost more than fewer files save.
        """
        p = self.partitioning
        rows = df.withColumn(p.column, p.value(df))
        adaptive = self.spark.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
        out = rows.hint("rebalance", p.column) if adaptive and not as_dealt else rows
        with _unsorted_writes(self.spark):
            self._writer(out).partitionBy(p.column).save(path)
        return rows

    def overwrite(self, df: DataFrame, as_dealt: bool = False) -> str:
        """Write ``df`` as a complete new version and make it current. Returns
        the version's location. ``as_dealt`` spares a shuffle for rows that
        already lie together by partition."""
        path = self.new_version_path()
        self._ensure_db()
        if self.partitioning is not None:
            p = self.partitioning
            rows = self._write_partitioned(df, path, as_dealt)
            register_table(self.spark, self.identifier, path, self.fmt, True, p.column, rows.schema)
        else:
            old_schema = self.read_stored().schema if self.exists() else None
            self._writer(df).save(path)
            register_table(self.spark, self.identifier, path, self.fmt,
                           old_schema is None or old_schema != df.schema)
        self._republish()
        return path

    def _republish(self) -> None:
        """Point the table's published name, if this table stands behind it, at the current files."""
        name = self.published
        if name and name.lower() != self.identifier.lower() and self.spark.catalog.tableExists(name):
            rows = self.spark.sql(f"SHOW TBLPROPERTIES {_ident(name)}").collect()
            if (_BEHIND, self.identifier) in {(r[0], r[1]) for r in rows}:
                publish_lake_table(self.spark, name, self, self.database_root)

    def create_or_merge(self, df: DataFrame | None, keys: Iterable[str],
                        combine: Callable[..., DataFrame] | None = None, materialize: bool = True,
                        **combine_args) -> str | None:
        """Create-or-merge sink: nothing when ``df`` is None, an initial load
        when the table is absent, else ``combine(current, df, keys)`` (the
        null-safe upsert by default) written as new files.

        On a partitioned table only the partitions that ``df`` touches are
        read, merged and rewritten. With ``materialize`` the batch is computed
        once and stored in the shared checkpoint folder before the merge (worth
        it when the batch is expensive, such as a deduplication); without it
        the batch is recomputed where it is used (cheap for a plain scan)."""
        if df is None:
            return None
        if not self.exists():
            return self.overwrite(df)
        combine = combine or merge_upsert
        keys = list(keys)
        if materialize:
            # The batch feeds the merge twice (matching and inserting) and the
            # partition lookup once; it is stored once in the shared checkpoint
            # folder, which also cuts its lineage.
            checkpoint_root(self.spark)
            df = df.checkpoint(eager=True)
        with _no_filters_by_key_part(self.spark):
            if self._is_partitioned():
                return self._merge_partitions(df, keys, combine, combine_args)
            return self.overwrite(combine(self.read_stored(), df, keys, **combine_args))

    def replace_partitions(self, df: DataFrame, partitions: Iterable[str] = ()) -> str:
        """Replace whole partitions: every partition ``df`` has rows for, and
        every one of ``partitions``, is rewritten with exactly those rows of
        ``df``, even if there are none. All others are kept.

        For a table derived partition by partition from another (the fact from
        silver), this rebuilds only the months that changed.
        """
        if not self.exists() or not self._is_partitioned():
            return self.overwrite(df)
        p = self.partitioning
        ident = _ident(self.identifier)
        existing = {r[0].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {ident}").collect()}
        path = self.new_version_path(whole=False)
        self._write_partitioned(df, path, as_dealt=True)
        # The new folders tell which partitions got rows, so ``df`` is computed only once.
        files, folder = file_system(path)
        names = [f.base_name for f in files.get_file_info(pafs.FileSelector(folder))]
        filled = {unquote(n.removeprefix(f"{p.column}=")) for n in names if n.startswith(f"{p.column}=")}
        emptied = existing & set(partitions) - filled
        for value in sorted(emptied):
            self._writer(self.spark.createDataFrame([], df.schema)).save(f"{path}/{p.column}={value}")
        self._repoint(path, sorted(filled | emptied), existing)
        return path

    def _repoint(self, path: str, touched: list[str], existing: set[str]) -> None:
        """Point each touched partition at its folder under ``path``: existing
        partitions one by one, new ones in a single statement."""
        p = self.partitioning
        ident = _ident(self.identifier)

        def spec(v: str) -> str:
            return f"PARTITION (`{p.column}` = {_sql_str(v)})"

        def loc(v: str) -> str:
            return _sql_str(f"{path}/{p.column}={v}")

        for v in touched:
            if v in existing:
                self.spark.sql(f"ALTER TABLE {ident} {spec(v)} SET LOCATION {loc(v)}")
        added = [v for v in touched if v not in existing]
        if added:
            self.spark.sql(f"ALTER TABLE {ident} ADD IF NOT EXISTS "
                           + " ".join(f"{spec(v)} LOCATION {loc(v)}" for v in added))
        self.spark.catalog.refreshTable(self.identifier)
        self._republish()

    def with_data_files(self) -> DataFrame:
        """All stored rows, replaced ones too, each with its lineage and the
        ``data_file`` that holds it now."""
        scan = self._scan()
        if not set(LINEAGE_COLUMNS) <= set(scan.columns):
            scan = with_file_lineage(scan)
        rows = scan.withColumn("data_file", F.col("_metadata.file_path")).withColumn("data_bytes", F.col("_metadata.file_size"))
        return rows.drop(self.partitioning.column) if self.partitioning else rows

    def compact(self, target_bytes: int = 256 << 20) -> None:
        """Rewrite partitions that have more data files than their size asks for.

        The rows stay the same, and so does the file that each first came in, as
        their lineage is stored with them. The new files are checked against
        the old ones before they become current, so a failed run leaves the table
        as it was. Replaced files are removed if this application wrote them;
        others are left to the storage's retention tooling.
        """
        p = self.partitioning
        rows = self.with_data_files()
        rows = rows.withColumn(p.column, p.value(rows))
        held = rows.groupBy(p.column, "data_file", "data_bytes").agg(F.count("*").alias("n"))
        share = F.col("data_bytes") * F.col("n") / F.sum("n").over(Window.partitionBy("data_file"))
        sizes = held.withColumn("share", share).groupBy(p.column).agg(F.count("*").alias("files"), F.sum("share").alias("bytes")).collect()
        laid_out = self._is_partitioned()
        wanted = {r[p.column]: min(r.files, max(1, math.ceil(r.bytes / target_bytes))) for r in sizes}
        wanted = {r[p.column]: wanted[r[p.column]] for r in sizes if not laid_out or wanted[r[p.column]] < r.files}
        if not wanted:
            return
        # Every new file is one task's: partition values are few, and each has a range of tasks.
        starts, tasks = [], 0
        for value, files in sorted(wanted.items()):
            starts.append((value, tasks, files))
            tasks += files
        plan = self.spark.createDataFrame(starts, f"`{p.column}` string, first_task int, files int")
        old = rows.where(F.col(p.column).isin(list(wanted))).drop("data_file", "data_bytes")
        columns = [c for c in old.columns if c != p.column]
        task = F.col("first_task") + F.pmod(F.xxhash64(*[col_of(old, c) for c in columns]), F.col("files")).cast("int")
        path = self.new_version_path(whole=len(wanted) == len(sizes))
        with _unsorted_writes(self.spark):
            (self._writer(old.join(F.broadcast(plan), p.column).withColumn("task", task).repartitionById(tasks, "task").select(*columns, p.column))
             .partitionBy(p.column).save(path))
        written = self.spark.read.schema(old.select(*columns, p.column).schema).format(self.fmt).load(path)
        if _content(old, p.column, columns) != _content(written, p.column, columns):
            files, folder = file_system(path)
            files.delete_dir(folder)
            raise RuntimeError(f"compacting {self.identifier} changed its rows; the table is left as it was")
        if laid_out:
            replaced = [place for value, place in self.partition_locations().items() if value in wanted]
            self._repoint(path, sorted(wanted), set(wanted))
        else:
            replaced = [self.location()]
            register_table(self.spark, self.identifier, path, self.fmt, True, p.column, written.schema)
            self._republish()
        for place in replaced:
            files, folder = file_system(place)
            if any(folder == own or folder.startswith(f"{own}/") for own in (file_system(w)[1] for w in _WRITTEN_HERE)):
                files.delete_dir(folder)

    def _merge_partitions(self, df: DataFrame, keys: list[str], combine: Callable[..., DataFrame],
                          combine_args: Mapping) -> str:
        p = self.partitioning
        ident = _ident(self.identifier)
        # The touched partition values are few (months of one batch); they are
        # needed on the driver to prune the read and repoint the catalog.
        touched = sorted(r[0] for r in df.select(p.value(df).alias("v")).distinct().collect())
        existing = {r[0].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {ident}").collect()}
        target = self.read_stored(touched)
        merged = combine(target, df, keys, **combine_args)
        if [(f.name, f.dataType) for f in merged.schema.fields] != [(f.name, f.dataType) for f in target.schema.fields]:
            return self.overwrite(combine(self.read_stored(), df, keys, **combine_args))
        path = self.new_version_path(whole=False)
        self._write_partitioned(merged, path, as_dealt=True)
        self._repoint(path, touched, existing)
        return path


@dataclass
class Lake:
    """The layer tables of one lake under ``root``.

    Tables live at ``<root>/<layer>/<folder>/<name>`` with their control log at
    ``<root>/<layer>/<folder>/_control_table``; catalog entries are
    ``<namespace><layer>.<table>``. A namespace keeps several lakes apart in
    one catalog. Bronze, silver and the fact are partitioned by pickup month.
    """

    spark: SparkSession
    root: str
    namespace: str = ""
    fmt: str = "parquet"

    def table(self, layer: str, folder: str, name: str, catalog_name: str | None = None,
              partitioning: Partitioning | None = None, published: str | None = None) -> LakeTable:
        if layer not in ("landing", "bronze", "silver", "gold"):
            raise ValueError(f"unknown layer {layer!r}")
        base = f"{self.root.rstrip('/')}/{layer}/{folder}"
        return LakeTable(self.spark, f"{self.namespace}{layer}.{catalog_name or folder}",
                         f"{base}/{name}", f"{base}/_control_table", self.fmt,
                         database_root=f"{self.root.rstrip('/')}/_catalog", partitioning=partitioning,
                         published=published)

    @property
    def landing(self) -> str:
        return f"{self.root.rstrip('/')}/landing/yellow_taxi_files"

    @property
    def bronze(self) -> LakeTable:
        return self.table("bronze", "yellow_taxi", "bronze_yellow_taxi", "yellow_taxi",
                          by_month("tpep_pickup_datetime"), "bronze.yellow_taxi")

    @property
    def history(self) -> LakeTable:
        """Every version of silver's trips."""
        return self.table("silver", "yellow_taxi_history", "silver_yellow_taxi_history",
                          partitioning=by_month("TPEP_PICKUP_DATETIME"))

    @property
    def file_summaries(self) -> LakeTable:
        """A sketch of the trips of each landed file."""
        return self.table("landing", "file_summaries", "file_summaries")

    @property
    def silver(self) -> LakeTable:
        return self.table("silver", "yellow_taxi", "silver_yellow_taxi", "yellow_taxi",
                          by_month("TPEP_PICKUP_DATETIME"), "silver.yellow_taxi")

    @property
    def fact(self) -> LakeTable:
        return self.table("gold", "f_yellow_taxi", "f_yellow_taxi",
                          partitioning=by_month("TPEP_PICKUP_DATETIME"), published="gold.f_yellow_taxi")

    @property
    def calendar(self) -> LakeTable:
        return self.table("gold", "d_calendar", "d_calendar", published="gold.d_calendar")


def publish_tables(spark: SparkSession, tables: Mapping[str, str], fmt: str = "parquet",
                   database_root: str | None = None) -> DataFrame:
    """Make tables queryable by name over their existing locations.

    ``tables`` maps ``schema.table`` to a location. Missing schemas are created,
    existing entries are dropped and each table is re-created as an external
    table; no data file is written or deleted. Returns one row per table.
    """
    rows = []
    for name, location in tables.items():
        schema, table = name.split(".", 1)
        ensure_database(spark, schema, f"{database_root}/{schema}.db" if database_root else None)
        spark.sql(f"DROP TABLE IF EXISTS {_ident(name)}")
        spark.sql(f"CREATE TABLE {_ident(name)} USING {fmt} LOCATION {_sql_str(location)}")
        rows.append((schema, table, location))
    return spark.createDataFrame(rows, "schema_name string, table_name string, location string")


def publish_lake_table(spark: SparkSession, name: str, table: LakeTable,
                       database_root: str | None = None) -> tuple[str, str, str]:
    """Publish a lake table under ``schema.table`` with the same files: an
    unpartitioned table over its location, a partitioned one with each
    partition at its own location. Later loads of the lake table show under the
    name at once. A lake table that already has this name is left as it is."""
    schema, short = name.split(".", 1)
    if table.identifier.lower() == name.lower():
        return schema, short, table.location()
    ensure_database(spark, schema, f"{database_root}/{schema}.db" if database_root else None)
    spark.sql(f"DROP TABLE IF EXISTS {_ident(name)}")
    location = table.location()
    behind = f" TBLPROPERTIES ({_sql_str(_BEHIND)} = {_sql_str(table.identifier)})"
    if table._is_partitioned():
        _create_partitioned(spark, name, spark.table(table.identifier).schema, table.fmt, table.partitioning.column,
                            location, table.partition_locations(), behind)
    else:
        spark.sql(f"CREATE TABLE {_ident(name)} USING {table.fmt} LOCATION {_sql_str(location)}{behind}")
    return schema, short, location
