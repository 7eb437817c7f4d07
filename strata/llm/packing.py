"""Pack documents into training sequences along a space-filling curve.

Every document becomes a hashed bag of tokens, projected to three dimensions
and placed on a Hilbert curve. Read in curve order, the documents form one
stream of tokens, cut every ``length`` tokens: neighbours on the curve share
sequences, and only the last sequence can need padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.hilbert import hilbert_key
from strata.llm.shared import in_order, looked_up, run_starts, stored, with_running_sum
from strata.llm.tokens import Encoder, tokenizer_dir

SEQUENCE = 1024
DIMS = 3
GRID_BITS = 10
BUCKETS = 4096  # of the hashed bag of tokens


@lru_cache(1)
def token_directions() -> np.ndarray:
    """What one occurrence of each id adds to the projected vector: the id's
    signed hash bucket, seen through a fixed random projection."""
    random = np.random.default_rng(11)
    bucket, sign = random.integers(0, BUCKETS, 1 << 16), random.choice([-1.0, 1.0], 1 << 16)
    return random.normal(size=(BUCKETS, DIMS))[bucket] * sign[:, None]


def _tokenized(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(folder)
        for batch in batches:
            ids = [encoder.document(text.as_py()) for text in batch.column(1)]
            places = [token_directions()[own].sum(axis=0) / np.sqrt(len(own)) for own in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([own.tobytes() for own in ids], pa.binary()),
                 pa.array([len(own) for own in ids], pa.int64()),
                 *[pa.array(axis) for axis in np.array(places).reshape(-1, DIMS).T]],
                ["doc_id", "ids", "doc_tokens", *[f"x{i}" for i in range(DIMS)]])
    return run


def _pieces(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, ids, tokens, begin in zip(*[batch.column(c) for c in range(4)], strict=True):
                ids, tokens, begin = np.frombuffer(ids.as_buffer(), "<u2"), tokens.as_py(), begin.as_py()
                start = 0
                while start < tokens:
                    sequence, offset = divmod(begin + start, length)
                    own = min(length - offset, tokens - start)
                    rows.append((doc_id.as_py(), start, own, tokens, sequence, offset,
                                 ids[start:start + own].astype("<u4").tobytes()))
                    start += own
            yield pa.RecordBatch.from_pydict(
                dict(zip(PIECES.names, map(list, zip(*rows)) if rows else [[]] * 7, strict=True)), PIECES)
    return run


PIECES = pa.schema([(c, pa.int64()) for c in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")]
                   + [("ids", pa.binary())])


def pack(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = SEQUENCE,
         tokenizers: str | None = None) -> DataFrame:
    """Cut the token stream of all documents, in curve order, into sequences.

    Returns one row per piece of a document: ``doc_id``, ``start`` (ids of the
    document before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    in the sequence, and ``ids`` (little-endian unsigned 32-bit). Each document
    is closed by id 0. A NULL or empty text is that id alone; repeated rows are
    packed each.
    """
    texts = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    axes = [f"x{i}" for i in range(DIMS)]
    tokens = stored(texts.mapInArrow(
        _tokenized(tokenizer_dir(tokenizers)),
        "doc_id bigint, ids binary, doc_tokens bigint, " + ", ".join(f"{x} double" for x in axes))
        .withColumn("row", F.monotonically_increasing_id()), "pack-tokens")

    spread = tokens.agg(*[f(x) for x in axes for f in (F.mean, F.stddev_pop)]).first()
    cells = []
    for i, x in enumerate(axes):
        # Three standard deviations to both sides fill the grid; the rest goes to its border.
        scaled = (F.col(x) - (spread[2 * i] or 0.0)) / ((spread[2 * i + 1] or 1.0) * 6) + 0.5
        cells.append(F.least(F.greatest(F.floor(scaled * (1 << GRID_BITS)), F.lit(0)), F.lit((1 << GRID_BITS) - 1)))
    curve = tokens.select("row", "doc_tokens", hilbert_key(cells, GRID_BITS).alias("key"))
    placed = stored(with_running_sum(in_order(curve, "key", "row"), "doc_tokens"), "pack-order")
    begin = looked_up(run_starts(placed, F.col("doc_tokens")), F.col("_run")) + F.col("_before")
    return (tokens.join(placed.select("row", begin.alias("begin")), "row")
            .select("doc_id", "ids", "doc_tokens", "begin")
            .mapInArrow(_pieces(length), "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
                                         "sequence_id bigint, offset bigint, ids binary"))


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Replace the ids by their CRC-32."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
