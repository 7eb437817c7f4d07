"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import workspace

_STORED: list[str] = []  # folders that this application wrote

# Whether Spark removes a query's shuffle files when it ends, not only when they are garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ROW_BITS = 33  # monotonically_increasing_id keeps the row number of a partition in its low 33 bits


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    The table is computed a single time however often it is used, and a lost
    executor costs a re-read instead of a recomputation.
    """
    path = workspace(df.sparkSession, label)
    _STORED.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside leave no shuffle files behind."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def stored_so_far() -> int:
    """A mark for ``remove_stored``: how many tables were stored until now."""
    return len(_STORED)


def remove_stored(first: int, last: int, unless_read_by: DataFrame) -> None:
    """Remove the tables that were stored between two marks, once what was made of
    them is complete on disk. Those that a table still reads stay."""
    read = unless_read_by.inputFiles()
    for at in range(first, last):
        files, folder = storage(_STORED[at])
        if not any(folder in file for file in read) and files.get_file_info(folder).type == pafs.FileType.Directory:
            files.delete_dir(folder)


def likely_among(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` is in ``ids``, and a few others.

    A bitmap of hashed keys, at most 16 MB, goes to every task, so that wide rows
    are sorted out before a shuffle. An exact join has to follow.
    """
    bits = 1 << min(max((ids.count() * 64).bit_length(), 15), 27)
    # Bitmap functions count from 1.
    place = F.pmod(F.xxhash64(F.col(key)), F.lit(bits)) + 1
    maps = (ids.where(F.col(key).isNotNull()).groupBy(F.bitmap_bucket_number(place).alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bitmap")))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bitmap", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (df.where(F.col(key).isNotNull()).join(F.broadcast(maps), F.bitmap_bucket_number(place) == F.col("_bucket"))
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*df.columns))


def row_in_partition() -> Column:
    """Position of a row in its partition, from 0."""
    return F.monotonically_increasing_id().bitwiseAND(F.lit((1 << ROW_BITS) - 1))


def in_order(df: DataFrame, *order: str) -> DataFrame:
    """``df`` range-partitioned and sorted by ``order``, with the columns ``_run``
    (the partition) and ``_pos`` (the row's position in it). Equal keys are
    allowed; add a unique column last to fix their order."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
            .withColumn("_run", F.spark_partition_id())
            .withColumn("_pos", row_in_partition()))


def with_running_sum(ordered: DataFrame, amount: str) -> DataFrame:
    """Add ``_before``: the sum of ``amount`` over the earlier rows of the partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            own = batch.column(amount).to_numpy(zero_copy_only=False).astype(np.int64)
            upto = total + np.cumsum(own)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(upto - own)], [*batch.schema.names, "_before"])
            total = int(upto[-1]) if len(own) else total

    return ordered.mapInArrow(run, T.StructType([*ordered.schema.fields, T.StructField("_before", T.LongType())]))


def run_starts(runs: DataFrame, amount: Column) -> dict[int, int]:
    """Total ``amount`` of all earlier runs, for each ``_run``.

    One number per partition reaches the driver, never per row.
    """
    starts, total = {}, 0
    for run, own in runs.groupBy("_run").agg(F.sum(amount)).orderBy("_run").collect():
        starts[run] = total
        total += own or 0
    return starts


def looked_up(starts: dict[int, int], key: Column) -> Column:
    """The value that ``starts`` has for ``key``, a partition number."""
    values = [F.lit(starts.get(i, 0)).cast("long") for i in range(max(starts, default=0) + 1)]
    return F.get(F.array(*values), key.cast("int"))


def storage(uri: str) -> tuple[pafs.FileSystem, str]:
    """Arrow's file system and path for a folder in Spark's notation."""
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
