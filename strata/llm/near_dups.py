"""Near-duplicate documents by one-permutation MinHash.

One hash of every word shingle deals the shingles of a text into bins; the
smallest of each bin is the signature, and empty bins borrow from full ones by
a fixed random probe (optimal densification). Texts that agree on a whole band
of bins meet in a bucket. There each is first paired with two centres, which
joins most versions of a text; members that are then still in different
components are all compared with each other, block by block. Every link is
decided on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.shared import likely_among, stored
from strata.llm.words import Texts, mix, scan

BIN_BITS = 7
BAND_ROWS = 5
BANDS = (1 << BIN_BITS) // BAND_ROWS
BLOCK_SHINGLES = 1 << 18  # of the documents in one block of a bucket, about
COLUMNS = 4096  # shingles that are counted at a time when blocks are compared
KEY_BITS = 52  # of a shingle; the other bits number the texts of a slice
_EMPTY = np.uint64((1 << 64) - 1)


def shingle_sets(words: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every distinct shingle, sorted by both. A text with
    fewer than ``size`` words has its whole sequence as one shingle."""
    at, h = words.windows(size)
    texts, hashes = [words.text_of[at]], [h]
    for n in range(1, size):
        t, h = words.sequences(n)
        texts.append(t)
        hashes.append(h)
    key = np.concatenate(texts).astype(np.uint64) << np.uint64(KEY_BITS)
    key = np.unique(key | (np.concatenate(hashes) >> np.uint64(64 - KEY_BITS)))
    return (key >> np.uint64(KEY_BITS)).astype(np.int64), key & np.uint64((1 << KEY_BITS) - 1)


@lru_cache(1)
def _probes() -> np.ndarray:
    return np.random.default_rng(7).integers(0, 1 << BIN_BITS, (1024, 1 << BIN_BITS))


def signatures(text: np.ndarray, shingle: np.ndarray, texts: int) -> np.ndarray:
    """One row of bin minima for each text that has shingles; others stay empty."""
    out = np.full((texts, 1 << BIN_BITS), _EMPTY)
    bins = (shingle >> np.uint64(KEY_BITS - BIN_BITS)).astype(np.int64)
    place = text * (1 << BIN_BITS) + bins
    first = np.append(True, place[1:] != place[:-1]) if len(place) else np.zeros(0, bool)
    out.reshape(-1)[place[first]] = shingle[first]
    full = out != _EMPTY
    rows, cols = np.nonzero(~full & full.any(axis=1)[:, None])
    turn = 0
    while len(rows):
        source = _probes()[turn % 1024, (cols + turn // 1024) % (1 << BIN_BITS)]
        found = full[rows, source]
        out[rows[found], cols[found]] = out[rows[found], source[found]]
        rows, cols, turn = rows[~found], cols[~found], turn + 1
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    used = signature[:, :BANDS * BAND_ROWS].reshape(len(signature), BANDS, BAND_ROWS)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)[None, :].repeat(len(signature), 0)
    for row in range(BAND_ROWS):
        key = mix(key ^ used[:, :, row])
    return key.view(np.int64)


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in scan(batch.column(1), lower=True):
                n = len(words.count)
                text, shingle = shingle_sets(words, size)
                prints = []
                for salt in (1, 2):
                    total = np.zeros(n, np.uint64)
                    np.add.at(total, text, mix(shingle * np.uint64(2) + np.uint64(salt << 60)))
                    prints.append(pa.array(total.view(np.int64)))
                keys = band_keys(signatures(text, shingle, n)).reshape(-1)
                bands = pa.ListArray.from_arrays(np.arange(0, len(keys) + 1, BANDS, dtype=np.int32), pa.array(keys))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.first, n),
                     pa.array(np.bincount(text, minlength=n).astype(np.int64)), *prints, bands],
                    ["doc_id", "n_shingles", "print_a", "print_b", "bands"])
    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in scan(batch.column(1), lower=True):
                text, shingle = shingle_sets(words, size)
                cuts = np.searchsorted(text, np.arange(len(words.count) + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.first, len(words.count)),
                     pa.array([shingle[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())],
                    ["doc_id", "shingles"])
    return run


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                a, b = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([a, b]))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return run


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``left`` shares with each set of ``right``."""
    a, b = np.concatenate(left), np.concatenate(right)
    if left is right:
        values, counts = np.unique(a, return_counts=True)
        both = values[counts > 1]
    else:
        both = np.intersect1d(a, b)
    out = np.zeros((len(left), len(right)), np.float32)
    if not len(both):
        return out

    def places(sets: list[np.ndarray], shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(both, shingles), len(both) - 1)
        known = both[at] == shingles
        return np.repeat(np.arange(len(sets)), [len(s) for s in sets])[known], at[known]

    sides = [(len(left), *places(left, a)), (len(right), *places(right, b))]
    for start in range(0, len(both), COLUMNS):
        holds = []
        for n, row, at in sides:
            now = (at >= start) & (at < start + COLUMNS)
            holds.append(np.zeros((n, min(COLUMNS, len(both) - start)), np.float32))
            holds[-1][row[now], at[now] - start] = 1
        out += holds[0] @ holds[1].T
    return out


def _linked_components(percent: int):
    """The components that some pair of documents from two blocks links."""
    def run(pair: pa.Table) -> pa.Table:
        block, first, second = (pair.column(c).to_numpy() for c in ("block", "first", "second"))
        component = pair.column("component").to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in pair.column("shingles")]
        size = np.array([len(s) for s in sets])
        rows, cols = np.flatnonzero(block == first), np.flatnonzero(block == second)
        found = np.zeros((0, 2), np.int64)
        if len(rows) and len(cols):
            left = [sets[i] for i in rows]
            common = overlaps(left, left if first[0] == second[0] else [sets[i] for i in cols])
            union = size[rows][:, None] + size[cols][None, :] - common
            a, b = np.nonzero((100 * common >= percent * union) & (component[rows][:, None] != component[cols][None, :]))
            ends = np.stack([component[rows[a]], component[cols[b]]], axis=1)
            found = np.unique(np.sort(ends, axis=1), axis=0)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})
    return run


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents whose shingle sets overlap by ``percent`` or more of
    their union, directly or through others.

    ``shingle_words`` lower-cased (A-Z) words make a shingle. Returns one row per
    document: ``doc_id``, ``n_shingles`` (distinct), ``component_id`` (the
    smallest id of its group, its own if alone) and ``kept`` (whether it is that
    smallest one). Texts without words and rows without an id are linked with
    nothing. Rows that repeat an id count as one document.
    """
    texts = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    sketches = stored(texts.mapInArrow(
        _sketches(shingle_words),
        "doc_id bigint, n_shingles bigint, print_a bigint, print_b bigint, bands array<bigint>"), "near-sketches")
    able = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")

    # Equal sets are one class; its smallest document stands for it from here on.
    classes = stored(able.groupBy("print_a", "print_b").agg(
        F.min("doc_id").alias("doc_id"), F.min_by("bands", "doc_id").alias("bands"),
        F.max("n_shingles").alias("size")), "near-classes")
    found = _grouped(texts, classes, shingle_words, percent)
    grouped = stored(
        classes.drop("bands", "size").join(found, classes.doc_id == found.vertex, "left")
        .select("print_a", "print_b", F.coalesce("component", "doc_id").alias("group")), "near-groups")
    return (sketches.drop("bands").join(grouped, ["print_a", "print_b"], "left")
            .withColumn("component_id", F.expr("IF(n_shingles > 0 AND doc_id IS NOT NULL, group, doc_id)"))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.expr("doc_id = component_id"), F.lit(True)).alias("kept")))


def _grouped(texts: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Components of the class documents, as ``vertex`` and ``component``.

    First every bucket is paired with two centres: the member that shares the
    most buckets with others, which is mostly the text that the others are
    versions of, and one by chance. In buckets that then still hold several
    components, all members of different ones are compared.
    """
    banded = classes.select("doc_id", "size", F.explode("bands").alias("band"))
    shared = stored(banded.groupBy("band").count().where("count > 1"), "near-buckets")
    members = stored(banded.join(shared, "band").groupBy("doc_id").agg(
        F.max("size").alias("size"), F.sum("count").alias("meets"), F.collect_list("band").alias("bands")), "near-members")
    ids = members.select("doc_id")
    sets = stored(likely_among(texts, ids, "doc_id").mapInArrow(_full_sets(size), "doc_id bigint, shingles binary")
                  .dropDuplicates(["doc_id"]).join(ids, "doc_id", "left_semi"), "near-sets")
    banded = members.select("doc_id", "size", "meets", F.explode("bands").alias("band"))
    found = components(_linked(stored(_pairs(_with_centres(banded), percent), "near-pairs"), sets, percent), "a", "b")
    inside = banded.join(found, banded.doc_id == found.vertex, "left").select(
        "doc_id", "size", "band", F.coalesce("component", "doc_id").alias("component"))
    links = stored(_block_pairs(inside, sets).groupBy("band", "first", "second").applyInArrow(
        _linked_components(percent), "a bigint, b bigint"), "near-links")
    return components(links.unionByName(found.toDF("a", "b")), "a", "b")


def _with_centres(banded: DataFrame) -> DataFrame:
    """The members of every bucket, each with the bucket's ``centres``."""
    document, chance = F.struct("doc_id", "size"), F.xxhash64("doc_id")
    centres = stored(banded.groupBy("band").agg(F.array_distinct(F.array(
        F.max_by(document, F.struct("meets", chance)), F.max_by(document, chance))).alias("centres")), "near-centres")
    return banded.join(centres, "band")


def _pairs(members: DataFrame, percent: int) -> DataFrame:
    """Each document with the centres of its buckets, as distinct pairs ``a`` <
    ``b``. Sets whose sizes are too far apart can't overlap enough and are left out."""
    return (members.select("doc_id", "size", F.explode("centres").alias("centre"))
            .where("doc_id != centre.doc_id")
            .where(100 * F.least("size", "centre.size") >= percent * F.greatest("size", "centre.size"))
            .select(F.least("doc_id", "centre.doc_id").alias("a"), F.greatest("doc_id", "centre.doc_id").alias("b"))
            .distinct())


def _block_pairs(inside: DataFrame, sets: DataFrame) -> DataFrame:
    """The members of every bucket that holds several components, dealt into
    blocks of bounded size, once for each pair of blocks (``first``, ``second``)
    that their own ``block`` is part of. Buckets of two are settled by their
    centre, and of several buckets with the same members one is enough."""
    member = F.xxhash64("doc_id")
    open_buckets = stored(inside.groupBy("band").agg(
        F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("n"),
        F.bit_xor(member).alias("members"), F.bit_xor(F.xxhash64(member)).alias("again"),
        F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
        .where("least != most AND n > 2").groupBy("members", "again", "n").agg(F.min("band").alias("band"), F.max("blocks").alias("blocks"))
        .select("band", "blocks"), "near-open")
    return (inside.join(open_buckets, "band")
            .withColumn("block", F.expr("CAST(pmod(xxhash64(doc_id), blocks) AS INT)"))
            .join(sets, "doc_id")
            .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .select("band", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
                    "block", "component", "shingles"))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets overlap enough."""
    return (pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
            .select("a", "b", "set_a", "set_b").mapInArrow(_confirmed(percent), "a bigint, b bigint"))
