"""Trips that arrive again in a later file, reported while files stream in.

The state holds the files of every trip key: a key costs one row however often
it is repeated within a file. Each micro-batch writes the changed keys that more
than one file holds, into a folder of its own that a replay overwrites. A key's
files only ever grow in number, so the longest list is the current one, in
whatever order the files came. At large volumes, keep the state on disk with
Spark's RocksDB state store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.contract import TRIP_KEY
from strata.operators.dedup import key_partition_columns


def files_of_trips(trips: DataFrame, listing: DataFrame, keys: Sequence[str] = TRIP_KEY) -> DataFrame:
    """The listed files that hold each trip key, from the first to the last by the
    listing's earliest time for the file, then by path. ``trips`` may be a stream
    with the column ``source_file``; rows of unlisted files don't count."""
    times = listing.groupBy(F.col("path").alias("source_file")).agg(F.min("modified_at").alias("modified_at"))
    held = F.collect_set(F.struct("modified_at", "source_file"))
    return (trips.join(times, "source_file").groupBy(*key_partition_columns(trips, keys))
            .agg(F.array_sort(held).alias("files")))


def report_resent_trips(files: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write the trips that more than one file holds to ``folder`` as they change.
    Known trips and progress are in ``checkpoint``; a restart goes on from there."""
    def sink(batch: DataFrame, epoch_id: int) -> None:
        batch.where(F.size("files") > 1).write.mode("overwrite").parquet(f"{folder}/epoch_id={epoch_id}")

    writer = files.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_resent_trips(spark: SparkSession, folder: str, keys: Sequence[str] = TRIP_KEY) -> DataFrame:
    """One row per trip key and file that brought it again, with the ``first_file``
    that had it."""
    changes = spark.read.parquet(folder)
    current = changes.groupBy(*keys).agg(F.max_by("files", F.size("files")).alias("files"))
    later = F.explode(F.slice("files", 2, F.size("files") - 1))
    return (current.select(*keys, later.alias("later"), F.col("files")[0].source_file.alias("first_file"))
            .select(*keys, F.col("later.source_file").alias("source_file"), "first_file"))
