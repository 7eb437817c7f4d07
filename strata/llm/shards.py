"""Shards along a Hilbert curve, so that files can be skipped by any of several columns.

Metadata columns are quantised to the same number of equally filled steps. The
rows are sorted by their cell's place on the curve and the order is cut into
shards of equal row counts: each file then covers a small box of the metadata
space, and its Parquet statistics exclude it from most filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.hilbert import hilbert_key
from strata.llm.shared import in_order, looked_up, run_starts, stored, with_running_sum

GRID_BITS = 5


def _steps(rows: DataFrame, columns: list[str], bits: int) -> list[Column]:
    """Each column's step from 0 to under 2**bits, NULL as 0."""
    texts = [c for c in columns if isinstance(rows.schema[c].dataType, T.StringType)]
    numbers = {c: F.unix_micros(F.col(f"`{c}`").cast("timestamp")).cast("double")
               if isinstance(rows.schema[c].dataType, (T.DateType, T.TimestampType, T.TimestampNTZType))
               else F.col(f"`{c}`").cast("double") for c in columns if c not in texts}
    parts = [i / (1 << bits) for i in range(1, 1 << bits)]
    found = rows.agg(*[F.percentile_approx(n, parts, 10_000) for n in numbers.values()]).first() if numbers else ()
    bounds = dict(zip(numbers, found, strict=True)) | {c: _text_bounds(rows, c, 1 << bits) for c in texts}
    return [_step(numbers.get(c, F.col(f"`{c}`")), bounds[c]) for c in columns]


def _text_bounds(rows: DataFrame, column: str, steps: int) -> list[str]:
    """The values that part a text column into ``steps`` equally filled steps, by
    the order of whole values. A value that fills several steps is repeated."""
    counts = rows.groupBy(F.col(f"`{column}`").alias("value")).count().where("value IS NOT NULL")
    ordered = stored(with_running_sum(in_order(counts, "value"), "count"), "text-steps")
    starts = run_starts(ordered, F.col("count"))
    total = ordered.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    before = looked_up(starts, F.col("_run")) + F.col("_before")
    filled = lambda upto: F.least(F.floor(upto * steps / max(total, 1)), F.lit(steps - 1)).cast("int")
    ends = ordered.select("value", (filled(before + F.col("count")) - filled(before)).alias("times")).where("times > 0")
    return [r.value for r in ends.orderBy("value").collect() for _ in range(r.times)]  # fewer than ``steps``


def _step(ordinal: Column, bounds: list[float] | list[str] | None) -> Column:
    """How many of the bounds lie below a value."""
    if not bounds:  # no value at all
        return F.lit(0)
    below = F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound < ordinal)
    return F.when(ordinal.isNull(), 0).otherwise(F.size(below))


def write_shards(docs: DataFrame, path: str, columns: list[str], shards: int = 16,
                 doc_id: str = "doc_id", text: str = "text", bits: int = GRID_BITS) -> DataFrame:
    """Write ``docs`` under ``path`` as ``shards`` folders of curve-ordered files.

    The row counts of the shards differ by one at most. Copies of a text with
    equal metadata stand next to each other. Returns the written rows: the
    columns of ``docs``, then ``shard`` and ``slot``, the position in the shard;
    columns of those names in ``docs`` are replaced. NULLs sort first. No row is
    dropped, repeated rows included.
    """
    docs = docs.drop("shard", "slot")
    # The whole row travels as one value, whatever its columns are called.
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
                        hilbert_key(_steps(docs, columns, bits), bits).alias("curve"),
                        F.xxhash64(F.col(f"`{text}`")).alias("print"), F.col(f"`{doc_id}`").alias("id"))
    spark, sorted_path = docs.sparkSession, f"{path}/sorted"
    in_order(keyed, "curve", "print", "id").drop("curve", "print", "id").write.parquet(sorted_path)
    rows = spark.read.parquet(sorted_path)
    starts = run_starts(rows, F.lit(1))
    total = rows.count()
    placed = (rows.withColumn("_rank", looked_up(starts, F.col("_run")) + F.col("_pos"))
              .withColumn("shard", F.expr(f"CAST(_rank * {shards} DIV {max(total, 1)} AS INT)"))
              .withColumn("slot", F.expr(f"_rank - (shard * {total}L + {shards - 1}) DIV {shards}")))
    (placed.sortWithinPartitions("shard", "slot").select("document.*", "slot", "shard")
     .write.partitionBy("shard").parquet(f"{path}/shards"))
    schema = T.StructType([*docs.schema.fields, T.StructField("slot", T.LongType()), T.StructField("shard", T.IntegerType())])
    return spark.read.schema(schema).parquet(f"{path}/shards")


def shard_digest(rows: DataFrame) -> DataFrame:
    """Size, checksum and place of every row of written shards."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return rows.select("doc_id", (F.octet_length(text).cast("long") + 1).alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))
