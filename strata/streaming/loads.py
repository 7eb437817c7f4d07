"""Streaming loads: landing files into bronze, bronze rows into silver.

Both read folders of arriving Parquet files with declared schemas, keep their
progress in a checkpoint and write each micro-batch through ``foreachBatch``.
``foreachBatch`` may replay a batch after a failure, so every write is made
idempotent:

* bronze: each batch becomes part of the bronze table and replaces what its own
  files had brought before, so each file's rows land exactly once; its control
  row overwrites its own ``epoch_id=<n>`` folder;
* silver: each batch is merged on the null-safe trip key, which is a no-op
  the second time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.contract import DRIFT_ALIASES, LANDING_INPUT_NAME, LINEAGE_COLUMNS, REPLACED, STAMP, TRIP_KEY, TRIP_SCHEMA, upper_key
from strata.operators.clean import stamp_load_time
from strata.operators.conform import conform_schema, union_by_name
from strata.operators.merge import merge_upsert, replace_files
from strata.plans.jobs import sanitize_trips
from strata.sinks.audit import AUDIT_SCHEMA, audit_row
from strata.sinks.tables import Lake, now_ms
from strata.sources.files import with_file_lineage


def file_stream(spark: SparkSession, folder: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder``, read with
    ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _start(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool, name: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _stream_name(checkpoint: str) -> str:
    """A name for the stream's log: every new checkpoint counts its batches from 0."""
    return hashlib.sha1(checkpoint.encode()).hexdigest()[:12]


def bronze_stream_control(lake: Lake) -> str:
    return f"{lake.bronze.control}_stream"


def stream_landing_to_bronze(spark: SparkSession, sources: Sequence[tuple[str, T.StructType]],
                             lake: Lake, checkpoint: str, clock: Callable[[], int] = now_ms,
                             max_files_per_trigger: int | None = None, available_now: bool = True,
                             input_path: str | None = None) -> StreamingQuery:
    """Conform landing files of each format (folder, declared schema) as they
    arrive and append them to the bronze table, stamped per micro-batch, exactly
    once per file; one control row per micro-batch. A batch rewrites the months
    it touches, so it should hold many files."""
    streams = [conform_schema(with_file_lineage(file_stream(spark, folder, schema, max_files_per_trigger)),
                              TRIP_SCHEMA, DRIFT_ALIASES, keep=LINEAGE_COLUMNS) for folder, schema in sources]
    source_label = input_path or ",".join(folder for folder, _ in sources)
    sink = bronze_batch_sink(spark, lake, source_label, clock, stream=_stream_name(checkpoint))
    return _start(union_by_name(streams), sink, checkpoint, available_now, None)


def bronze_batch_sink(spark: SparkSession, lake: Lake, input_path: str,
                      clock: Callable[[], int] = now_ms, stream: str = "default") -> Callable[[DataFrame, int], None]:
    """The micro-batch writer of the landing stream. Writing one batch twice leaves
    it written once. A batch whose rows don't name their files counts as one file."""
    control, (path, modified) = bronze_stream_control(lake), LINEAGE_COLUMNS

    def sink(batch: DataFrame, epoch_id: int) -> None:
        stamp = clock()
        if path not in batch.columns:
            batch = batch.withColumn(path, F.lit(f"{stream}/{epoch_id}")).withColumn(modified, F.lit(None).cast("timestamp_ntz"))
        rows = stamp_load_time(batch, stamp).withColumn(REPLACED, F.lit(None).cast("long"))
        lake.bronze.create_or_merge(rows, [path], combine=replace_files, materialize=False)
        (audit_row(spark, input_path, LANDING_INPUT_NAME, stamp, control)
         .coalesce(1).write.mode("overwrite").parquet(f"{control}/stream_id={stream}/epoch_id={epoch_id}"))

    return sink


def read_stream_bronze(spark: SparkSession, lake: Lake) -> DataFrame:
    """Bronze with the rows written by :func:`stream_landing_to_bronze`."""
    return lake.bronze.read()


def read_stream_bronze_control(spark: SparkSession, lake: Lake) -> DataFrame:
    return spark.read.schema(AUDIT_SCHEMA).parquet(bronze_stream_control(lake))


def stream_bronze_to_silver(spark: SparkSession, folder: str, schema: T.StructType, lake: Lake,
                            checkpoint: str, clock: Callable[[], int] = now_ms,
                            max_files_per_trigger: int | None = None, available_now: bool = True,
                            keys: Sequence[str] = TRIP_KEY) -> StreamingQuery:
    """Deduplicate, clean and upsert each micro-batch of arriving bronze files
    (with lineage columns) into silver on the null-safe trip key."""
    sink = silver_batch_sink(spark, lake, folder, clock, keys, _stream_name(checkpoint))
    return _start(file_stream(spark, folder, schema, max_files_per_trigger), sink, checkpoint,
                  available_now, None)


def silver_batch_sink(spark: SparkSession, lake: Lake, input_path: str,
                      clock: Callable[[], int] = now_ms,
                      keys: Sequence[str] = TRIP_KEY, stream: str = "default") -> Callable[[DataFrame, int], None]:
    """The micro-batch writer of the silver stream: deduplicate, clean, stamp
    and upsert on the null-safe trip key. Matched rows keep their stamp, so
    merging a replayed batch again changes nothing; the batch's control row
    overwrites its own ``epoch_id`` folder."""
    table = lake.silver
    control = f"{table.control}_stream"

    def sink(batch: DataFrame, epoch_id: int) -> None:
        stamp = clock()
        source = stamp_load_time(sanitize_trips(batch, keys), stamp)
        table.create_or_merge(source, upper_key(list(keys)), combine=merge_upsert,
                              preserve=(STAMP,), null_safe=True, check_unique=False)
        (audit_row(spark, input_path, LANDING_INPUT_NAME, stamp, control)
         .coalesce(1).write.mode("overwrite").parquet(f"{control}/stream_id={stream}/epoch_id={epoch_id}"))

    return sink
