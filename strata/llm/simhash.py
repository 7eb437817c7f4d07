"""Near-duplicate documents by SimHash, with covering tables.

A document's fingerprint holds, for each of 64 bits, what most of its shingles'
hashes say. Documents whose fingerprints differ in at most ``RADIUS`` bits are
linked. To find them, every fingerprint is filed in seven tables, each under the
bits that a mask keeps. The masks are built so that any two bits are both left
out by one of them, which makes every pair within the radius meet in a table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.components import components
from strata.llm.shared import stored
from strata.llm.words import LOWER

BITS = 64
RADIUS = 2
SEED = 42
BUCKET = 256  # fingerprints that are compared with each other in one place
CHUNK = 1 << 16  # shingles that are counted at a time
_LOWER = LOWER.tobytes()


def fingerprint(text: str | None, size: int = 3) -> int:
    """The SimHash of a whole text's shingles of ``size`` lower-cased (A-Z)
    words, repeats included; fewer words make one shingle, none give 0."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    size = min(size, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size)), strict=False))
    ones = np.zeros(BITS, np.int64)
    while len(hashes := np.fromiter(map(xxh64_intdigest, islice(shingles, CHUNK), repeat(SEED)), ">u8")):
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(words) - size + 1).tobytes(), "big")


def masks() -> list[int]:
    """The bits that each table keeps.

    Every bit has a vector other than zero over ``RADIUS`` + 1 binary places, and
    every such vector v makes a mask of the bits whose vectors have an odd
    product with v. As ``RADIUS`` vectors can't span all places, some v has even
    products with all of them: its mask leaves those bits out.
    """
    vectors = (1 << RADIUS + 1) - 1
    return [sum(1 << bit for bit in range(BITS) if ((1 + bit % vectors) & v).bit_count() % 2)
            for v in range(1, vectors + 1)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> BITS - 1 else value


def _fingerprints(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [_signed(fingerprint(text.as_py(), size)) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])
    return run


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each member of a bucket with the smallest one that links within the bucket
    lead to: as many links as members, not pairs."""
    for batch in batches:
        ends = []
        for members in batch.column(0):
            prints = members.values.to_numpy()
            near = np.bitwise_count((prints[:, None] ^ prints[None, :]).view(np.uint64)) <= RADIUS
            least = prints
            while True:
                further = np.where(near, least[None, :], np.iinfo(np.int64).max).min(axis=1)
                if (further == least).all():
                    break
                least = further
            ends.append(np.stack([prints, least])[:, prints != least])
        a, b = np.concatenate(ends, axis=1) if ends else np.zeros((2, 0), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _links(prints: DataFrame, bucket: int) -> DataFrame:
    """Links ``a``, ``b`` that join all of the distinct ``prints`` within the radius,
    directly or through others.

    A bucket of more than ``bucket`` members isn't compared pair by pair. Two
    fingerprints differ in at most two bits exactly if some value is within one
    bit of both, so its members are filed under all values one bit away. At
    most 65 different fingerprints meet in each.
    """
    tables = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("kept"))
                       for i, m in enumerate(masks())])
    filed = prints.select("fingerprint", F.explode(tables).alias("key"))
    sizes = stored(filed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"), "simhash-buckets")
    shared = filed.join(sizes, "key")
    small = (shared.where(F.col("members") <= bucket).groupBy("key").agg(F.collect_list("fingerprint").alias("members"))
             .select("members").mapInArrow(_stars, "a long, b long"))
    crowded = shared.where(F.col("members") > bucket).select("fingerprint").distinct()
    around = F.array(F.col("fingerprint"), *[F.col("fingerprint").bitwiseXOR(F.lit(_signed(1 << bit))) for bit in range(BITS)])
    met = (crowded.select("fingerprint", F.explode(around).alias("value")).groupBy("value")
           .agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1))
    return small.unionByName(met.select(F.explode("members").alias("a"), F.array_min("members").alias("b")).where("a != b"))


def similar_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                         bucket: int = BUCKET) -> DataFrame:
    """Group the documents whose fingerprints differ in at most two bits,
    directly or through others.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest id of its group. Texts
    that are NULL or hold no word have fingerprint zero and are linked like any
    other. Rows without an id link nothing and have no component. Rows that
    repeat an id are grouped each by its own text.
    """
    texts = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    found = stored(texts.mapInArrow(_fingerprints(shingle_words), "doc_id long, fingerprint long"), "simhash-fingerprints")
    prints = stored(found.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "simhash-distinct")
    groups = components(_links(prints, bucket), "a", "b")
    grouped = stored(prints.join(groups, prints.fingerprint == groups.vertex, "left")
                     .select("fingerprint", "doc_id", F.coalesce("component", "fingerprint").alias("group")), "simhash-groups")
    named = grouped.join(grouped.groupBy("group").agg(F.min("doc_id").alias("component_id")), "group").drop("group", "doc_id")
    return found.join(named, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.expr("IF(doc_id IS NULL, NULL, component_id)").alias("component_id"))
