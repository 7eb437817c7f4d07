"""Write token sequences to disk in a shuffled order that can be resumed anywhere.

A keyed Feistel network permutes the sequence numbers; a result beyond the last
number is permuted again until it falls inside. Every sequence so gets its own
slot without any global state. Slots are written in order, in shards of records
of one fixed size, so slot s is found by a division and a seek.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import brief_shuffles, looked_up, row_in_partition, run_starts, storage, stored
from strata.llm.tokens import Encoder, tokenizer_dir
from strata.llm.words import mix

SEQUENCE = 1024
SHARD_BYTES = 64 << 20
ROUNDS = 6
TURNS = 2  # the shards are written in so many turns


def permuted(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """A permutation of 0 to ``total`` - 1 that ``key`` chooses."""
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    out, open_ = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(open_):
        left, right = out[open_] >> np.uint64(half), out[open_] & low
        for turn in range(ROUNDS):
            secret = mix(np.array([(key * ROUNDS + turn) & (1 << 64) - 1], np.uint64))
            left, right = right, left ^ (mix(right ^ secret) & low)
        out[open_] = left << np.uint64(half) | right
        open_ = open_[out[open_] >= total]
    return out.astype(np.int64)


def slot_of(number: Column, total: int, key: int) -> Column:
    @F.pandas_udf("long")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), total, key))

    return slot(number)


def token_sequences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    length: int = SEQUENCE, tokenizers: str | None = None) -> DataFrame:
    """The token stream of each partition of ``docs``, cut into sequences.

    Returns ``doc_ids`` (the documents in the sequence, in order), ``n_tokens``
    and ``ids``, little-endian unsigned 16-bit and filled up with id 0. Only the
    last sequence of a partition is shorter than ``length``. A NULL text counts
    as empty: the closing id alone.
    """
    folder = tokenizer_dir(tokenizers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, open_ids, open_docs = Encoder(folder), np.zeros(0, "<u2"), []

        def batch_of(sequences: list) -> pa.RecordBatch:
            docs_of, counts, ids = map(list, zip(*sequences, strict=True))
            return pa.RecordBatch.from_arrays(
                [pa.array(docs_of, pa.list_(pa.int64())), pa.array(counts, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_ids", "n_tokens", "ids"])

        for batch in batches:
            full = []
            for own, words in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.concatenate([open_ids, encoder.document(words.as_py())])
                open_docs.append(own.as_py())
                for at in range(0, len(ids) - length + 1, length):
                    full.append((open_docs, length, ids[at:at + length].tobytes()))
                    open_docs = [own.as_py()]
                open_ids = ids[len(ids) // length * length:]
                open_docs = open_docs if len(open_ids) else []
            if full:
                yield batch_of(full)
        if len(open_ids):
            yield batch_of([(open_docs, len(open_ids), open_ids.tobytes().ljust(2 * length, b"\0"))])

    return (docs.select(F.col(f"`{doc_id}`").cast("long"), F.col(f"`{text}`"))
            .mapInArrow(run, "doc_ids array<bigint>, n_tokens bigint, ids binary"))


def write_training_order(sequences: DataFrame, path: str, key: int = 0, record_bytes: int = 2 * SEQUENCE,
                         shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write the ``ids`` of all sequences, each ``record_bytes`` long, in the order that ``key`` gives.

    Returns one row per sequence: ``slot`` (0 to one less than their number),
    ``shard``, ``byte_offset`` in the shard's file, and the other columns. A
    shard is written under a passing name and then renamed, so a task that is
    run again replaces it by the same bytes. An empty input writes nothing.

    Half of the shards are written at a time, each half from its own shuffle, so
    that no more than half of the sequences lies in shuffle files at once.
    """
    numbered = stored(sequences.withColumn("_run", F.spark_partition_id()).withColumn("_pos", row_in_partition()),
                      "order-sequences")
    total = numbered.count()
    per_shard = max(1, shard_bytes // record_bytes)
    number = looked_up(run_starts(numbered, F.lit(1)), F.col("_run")) + F.col("_pos")
    rest = [c for c in sequences.columns if c != "ids"]
    placed = (numbered.withColumn("slot", slot_of(number, total, key))
              .withColumn("shard", F.floor(F.col("slot") / per_shard).cast("int"))
              .withColumn("byte_offset", F.col("slot") % per_shard * record_bytes)
              .select("slot", "shard", "byte_offset", *rest, "ids"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        store, folder = storage(path)
        store.create_dir(folder, recursive=True)
        out = shard = None
        passing = f"{folder}/.{uuid.uuid4().hex}"
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                out, shard = store.open_output_stream(passing), batch.column("shard")[0].as_py()
            for ids in batch.column("ids"):
                out.write(ids.as_buffer())
            yield batch.select(range(batch.num_columns - 1))
        if out is not None:
            out.close()
            store.move(passing, f"{folder}/{shard_name(shard)}")

    shards = -(-total // per_shard) or 1
    turn = -(-shards // TURNS)
    parts = []
    with brief_shuffles(sequences.sparkSession):
        for first in range(0, shards, turn):
            own = placed.where(F.col("shard").between(first, first + turn - 1))
            done = (own.repartitionById(min(turn, shards - first), "shard").sortWithinPartitions("slot")
                    .mapInArrow(write, placed.drop("ids").schema))
            parts.append(stored(done, "order-index"))
    return reduce(DataFrame.union, parts)


def shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.bin"


def read_training_order(index: DataFrame, path: str, first_slot: int = 0, record_bytes: int = 2 * SEQUENCE) -> DataFrame:
    """``slot`` and ``ids`` of every written sequence from ``first_slot`` on, each
    shard read from its first wanted byte to its end."""
    shards = (index.where(F.col("slot") >= first_slot).groupBy("shard")
              .agg(F.min("slot").alias("slot"), F.min("byte_offset").alias("byte_offset")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = storage(path)
        for batch in batches:
            for row in batch.to_pylist():
                slot = row["slot"]
                with store.open_input_file(f"{folder}/{shard_name(row['shard'])}") as data:
                    data.seek(row["byte_offset"])
                    while block := data.read(record_bytes * 1024):
                        ids = [block[i:i + record_bytes] for i in range(0, len(block), record_bytes)]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(range(slot, slot + len(ids)), pa.int64()), pa.array(ids, pa.binary())], ["slot", "ids"])
                        slot += len(ids)

    return shards.mapInArrow(read, "slot bigint, ids binary")
