"""Raw file sources: folder listings, file lineage and drifting Parquet files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.contract import LINEAGE_COLUMNS
from strata.operators.conform import conform_schema, union_by_name
from strata.util import col_of, quote


def _strip_scheme(path: str) -> str:
    p = path.split("://", 1)[-1] if "://" in path else path
    if p.startswith("file:"):
        p = p[len("file:"):]
    return "/" + p.strip("/")


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Files lying directly in ``folder``: ``path``, ``size_bytes``,
    ``modified_at``.

    The listing is Spark's own (the ``binaryFile`` source with its content
    column pruned), so it runs against any Hadoop file system. Files in
    sub-folders are left out. Like every Spark file source it skips names
    starting with ``_`` or ``.`` (commit markers, checksums), which hold no
    rows.
    """
    want = _strip_scheme(folder)
    listed = (spark.read.format("binaryFile").load(folder)
              .select("path", F.col("length").alias("size_bytes"),
                      F.col("modificationTime").cast("timestamp_ntz").alias("modified_at")))
    parent = F.regexp_replace("path", "/[^/]*$", "")
    return listed.where(parent.endswith(want))


def manifest_from_listing(listing: DataFrame, folder: str, path: str = "path",
                          columns: Iterable[str] = ("path", "size_bytes", "modified_at")) -> DataFrame:
    """Rows of a listing table for files lying directly in ``folder``: the path
    starts with the folder and has no further ``/``. Exact, case-sensitive."""
    prefix = folder.rstrip("/") + "/"
    p = F.col(quote(path))
    direct = p.startswith(prefix) & ~F.substring(p, len(prefix) + 1, 1 << 30).contains("/")
    return listing.where(direct).select(*[quote(c) for c in columns])


def with_file_lineage(df: DataFrame) -> DataFrame:
    """Append ``_file_path`` and ``_file_modification_time`` of the file each
    row was read from (Spark's hidden ``_metadata`` column). Call it directly on
    a file scan, before any union or join."""
    return df.select("*", F.col("_metadata.file_path").alias(LINEAGE_COLUMNS[0]),
                     F.col("_metadata.file_modification_time").cast("timestamp_ntz")
                     .alias(LINEAGE_COLUMNS[1]))


def attach_listing_lineage(rows: DataFrame, listing: DataFrame, file_column: str = "source_file",
                           path: str = "path", modified: str = "modified_at") -> DataFrame:
    """Lineage for rows that already name their source file: ``_file_path`` is
    the file and ``_file_modification_time`` the listing's earliest time for it
    (NULL when the file is not listed).

    The listing has one row per file. The planner broadcasts it when its
    measured size allows; otherwise the rows shuffle by file and adaptive
    execution splits a file that holds a large share of the rows.
    """
    lst = listing.groupBy(F.col(quote(path)).alias("__lp")).agg(F.min(quote(modified)).alias("__lm"))
    joined = rows.join(lst, col_of(rows, file_column) == F.col("__lp"), "left")
    return joined.select(*[col_of(rows, c) for c in rows.columns],
                         col_of(rows, file_column).alias(LINEAGE_COLUMNS[0]),
                         F.col("__lm").cast("timestamp_ntz").alias(LINEAGE_COLUMNS[1]))


def _footer_reader(path_column: str):
    """Per-task footer reader. Self-contained, so executors need only pyarrow
    and pandas."""

    def run(batches):
        import pandas as pd
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        def target(uri: str):
            if uri.startswith("file:") and not uri.startswith("file://"):
                uri = "file://" + uri[len("file:"):]
            if "://" not in uri:
                return pafs.LocalFileSystem(), uri
            if uri.startswith("s3a://"):
                uri = "s3://" + uri[len("s3a://"):]
            return pafs.FileSystem.from_uri(uri)

        for pdf in batches:
            out = []
            for path in pdf[path_column]:
                fs, local = target(path)
                with fs.open_input_file(local) as fh:
                    schema = pq.read_schema(fh)
                text = schema.remove_metadata().to_string(show_field_metadata=False, show_schema_metadata=False)
                out.append((path, text))
            yield pd.DataFrame(out, columns=["path", "footer"])
    return run


def group_files_by_schema(spark: SparkSession, manifest: DataFrame, path: str = "path",
                          parallelism: int | None = None) -> list[tuple[list[str], T.StructType]]:
    """Group Parquet files by physical schema.

    The footers are read by the executors, spread over ``parallelism`` tasks,
    so a delivery of many files is not read one footer at a time on the
    driver. Only the file paths per schema come back: the driver needs them
    to plan one scan per schema. Each group's Spark schema is then taken from
    one of its files.
    """
    n = parallelism or spark.sparkContext.defaultParallelism
    footers = (manifest.select(F.col(quote(path)).alias("path")).repartition(n)
               .mapInPandas(_footer_reader("path"), "path string, footer string"))
    groups = (footers.groupBy("footer").agg(F.sort_array(F.collect_list("path")).alias("paths"))
              .orderBy("footer").collect())
    return [(list(g["paths"]), spark.read.parquet(g["paths"][0]).schema) for g in groups]


def read_parquet_group(spark: SparkSession, paths: list[str], schema: T.StructType | None = None,
                       options: Mapping[str, str] | None = None) -> DataFrame:
    """Read files that share one physical schema, with their lineage."""
    reader = spark.read.options(**dict(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return with_file_lineage(reader.parquet(*paths))


def scan_drifting_parquet(spark: SparkSession, groups: Iterable[tuple[list[str], T.StructType | None]],
                          contract: T.StructType, aliases: Mapping[str, str] | None = None,
                          lineage: bool = True) -> DataFrame:
    """Read Parquet files whose physical schemas disagree and union them.

    ``groups`` holds the files of each physical schema with that schema (or
    ``None`` to take it from the footers). Each group is scanned once with its
    own schema, conformed to ``contract`` and the results are unioned by name,
    so a type that differs between files never fails the read. With
    ``lineage`` the file path and modification time follow the contract
    columns.
    """
    keep = LINEAGE_COLUMNS if lineage else []
    frames = [conform_schema(read_parquet_group(spark, paths, schema), contract, aliases, keep=keep)
              for paths, schema in groups]
    if not frames:
        empty = spark.createDataFrame([], T.StructType(
            list(contract.fields)
            + ([T.StructField(LINEAGE_COLUMNS[0], T.StringType()),
                T.StructField(LINEAGE_COLUMNS[1], T.TimestampNTZType())] if lineage else [])))
        return empty
    return union_by_name(frames)
