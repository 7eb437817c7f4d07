"""Language-model scores of documents: a word model and a subword lattice model.

The subword model has one probability per piece of a public vocabulary, learned
from how the vocabulary segments the training words. A word may be written with
pieces in many ways; its probability is the sum over all of them, found by a
forward recursion over its characters in log space. Each different word is
scored once; common words reach the documents by a broadcast table of bounded
size, the others by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import stored
from strata.llm.tokens import Encoder, tokenizer_dir
from strata.llm.words import Texts, mix, scan

MOST_COMMON = 500_000  # words in the broadcast table, 24 bytes each
SLICE_BYTES = 1 << 18  # of words in one recursion; only a single longer word makes a larger one
BLOCK_ENDS = 1 << 18  # places in words whose pieces are looked up at once
VOCABULARY = 50_256
HELD_OUT = "crc32(CAST(coalesce(CAST(doc_id AS STRING), '') AS BINARY)) % 5 = 1"


class Lookup:
    """Values by 64-bit key for whole arrays of keys, by hashing into levels; keys
    that meet in one place of a level go on to the next."""

    def __init__(self, keys: np.ndarray, *values: np.ndarray):
        self._levels, left = [], np.arange(len(keys))
        while len(left):
            bits = int(4 * len(left)).bit_length() + 1
            places = self._place(keys[left], len(self._levels), bits)
            table = np.full(1 << bits, -1, np.int64)
            table[places] = left
            self._levels.append((bits, table))
            left = left[table[places] != left]
        self.keys, self.values = keys, values

    @staticmethod
    def _place(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
        return ((keys ^ np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15 + 2 * level) >> np.uint64(64 - bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key among the table's keys, or -1."""
        out, open_ = np.full(len(keys), -1, np.int64), None
        for level, (bits, table) in enumerate(self._levels):
            own = keys if open_ is None else keys[open_]
            at = table[self._place(own, level, bits)]
            hit = (at >= 0) & (self.keys[np.maximum(at, 0)] == own)
            where = np.flatnonzero(hit) if open_ is None else open_[hit]
            out[where] = at[hit]
            open_ = np.flatnonzero(~hit) if open_ is None else open_[~hit]
        return out


def _take(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.Array:
    """The given ranges of a buffer as binary values."""
    ends = np.cumsum(length)
    bytes_ = data[np.repeat(start - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)]
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(bytes_)])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Different words of each slice of texts, with their counts in training and all texts."""
    for batch in batches:
        training = ~np.asarray(batch.column(1).to_numpy(zero_copy_only=False), bool)
        for words in scan(batch.column(0), lower=True):
            key, first, inverse, count = np.unique(words.hash, return_index=True, return_inverse=True, return_counts=True)
            own = np.bincount(inverse, training[words.first + words.text_of], len(key)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), _take(words.data, words.start[first], (words.end - words.start)[first]),
                 pa.array(own), pa.array(count)], ["hash", "word", "n", "n_all"])


def _piece_counts(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, total = Encoder(folder), np.zeros(1 << 16, np.int64)
        for batch in batches:
            ids = [encoder[" " + word.decode("utf-8", "replace")] for word in batch.column(0).to_pylist()]
            total += np.bincount(np.frombuffer(b"".join(ids), "<u2"),
                                 np.repeat(batch.column(1).to_numpy(), [len(own) // 2 for own in ids]), 1 << 16).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "n"])
    return run


class Pieces:
    """Natural log probabilities of the pieces of a vocabulary, found by hash."""

    def __init__(self, pieces: list[bytes], logs: np.ndarray):
        bounds = np.cumsum([0, *map(len, pieces)])
        keys = Texts(0, np.frombuffer(b"".join(pieces), np.uint8), bounds).hash_of(bounds[:-1], bounds[1:])
        self.table, self.lengths = Lookup(keys, logs), np.unique(np.diff(bounds))

    def ending(self, text: Texts, first: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every piece that ends at one of ``ends`` and starts at its ``first`` or
        later: which of the ends, the start, and the log probability."""
        found = []
        for length in self.lengths:
            at = np.flatnonzero(ends - first >= length)
            if not len(at):
                break
            hit = self.table.find(text.hash_of(ends[at] - length, ends[at]))
            is_piece = hit >= 0
            found.append((at[is_piece], ends[at[is_piece]] - length, self.table.values[0][hit[is_piece]]))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        which, start, logs = map(np.concatenate, zip(*found, strict=True))
        order = np.argsort(which, kind="stable")
        return which[order], start[order], logs[order]


def log_marginals(words: list[bytes], pieces: Pieces) -> np.ndarray:
    """Natural log of each word's probability, summed over all ways to write it
    with pieces, in time proportional to the bytes whatever the words' lengths."""
    out, sizes = np.zeros(len(words)), np.array([len(w) for w in words], np.int64)
    slices = np.cumsum(sizes) // SLICE_BYTES
    for part in np.unique(slices):
        rows = np.flatnonzero(slices == part)
        out[rows] = _forward([words[i] for i in rows], sizes[rows], pieces)
    return out


def _forward(words: list[bytes], sizes: np.ndarray, pieces: Pieces) -> np.ndarray:
    """The forward recursion over words that advance together, a byte at a time.
    A byte after each word makes room for the probability of the whole word."""
    bounds = np.concatenate([[0], np.cumsum(sizes + 1)])
    text = Texts(0, np.frombuffer(b"\0".join([*words, b""]), np.uint8), bounds)
    first = bounds[:-1]
    forward = np.full(bounds[-1], -np.inf)
    forward[first] = 0
    longest_first = np.argsort(-sizes, kind="stable")
    running = np.searchsorted(-sizes[longest_first], -np.arange(1, sizes.max(initial=0) + 1), "right")
    step = 0
    while step < len(running):
        # As many steps at once as keep the pieces found within memory.
        until = step + max(1, int(np.searchsorted(np.cumsum(running[step:step + BLOCK_ENDS]), BLOCK_ENDS, "right")))
        counts = running[step:until]
        borders = np.concatenate([[0], np.cumsum(counts)])
        starts = first[longest_first[np.arange(borders[-1]) - np.repeat(borders[:-1], counts)]]
        ends = starts + np.repeat(np.arange(step, step + len(counts)) + 1, counts)
        which, start, logs = pieces.ending(text, starts, ends)
        groups = np.flatnonzero(np.diff(which, prepend=-1))  # one for each end that some piece reaches
        reached = ends[which[groups]]
        cuts, edges = (np.searchsorted(x, borders) for x in (which[groups], which))
        for k in range(len(counts)):
            lo, hi = edges[k], edges[k + 1]
            if hi > lo:
                own = slice(cuts[k], cuts[k + 1])
                forward[reached[own]] = np.logaddexp.reduceat(forward[start[lo:hi]] + logs[lo:hi], groups[own] - lo)
        step += len(counts)
    return forward[first + sizes]


def _scored_words(table: Pieces):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = log_marginals([b" " + word for word in batch.column("word").to_pylist()], table) / np.log(10)
            yield pa.RecordBatch.from_arrays(
                [batch.column("hash"), batch.column("n"), batch.column("n_all"), pa.array(logs)], ["hash", "n", "n_all", "log_p"])
    return run


def _partial_scores(common: Lookup):
    """Per text, the sums over its common words; and a row for every other word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in scan(batch.column("text"), lower=True):
                texts, at = len(words.count), common.find(words.hash)
                hit, rest = np.flatnonzero(at >= 0), np.flatnonzero(at < 0)
                n, log_p = common.values
                known, base, score = (np.bincount(words.text_of[hit], w[at[hit]], texts)
                                      for w in (n > 0, np.log10(n + 0.5), log_p))
                rows, ids = (batch.column(c).slice(words.first, texts) for c in ("row", "doc_id"))
                # The sums carry a hash of their own too, so that the join spreads them.
                own = mix(np.asarray(rows).astype(np.uint64) + np.uint64(1 << 62))
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([rows, rows.take(pa.array(words.text_of[rest]))]),
                     pa.array(np.concatenate([own, words.hash[rest]]).view(np.int64)),
                     *[pa.concat_arrays([own, pa.nulls(len(rest), own.type)]) for own in (
                         ids, pa.array(words.count.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(base), pa.array(score))]],
                    ["row", "hash", "doc_id", "n_words", "own_known", "own_base", "own_score"])
    return run


def lattice_scores(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", held_out: str = HELD_OUT,
                   tokenizers: str | None = None) -> DataFrame:
    """Score every whole text by both models, learned from the texts that are not ``held_out``.

    ``held_out`` is a SQL condition on ``doc_id``. Words are lower-cased (A-Z); an end follows each text and counts as a token.
    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur
    in training texts), ``train_tokens``, ``base_score`` (smoothed word
    frequencies) and ``score`` (subword lattice), both log10 probabilities. A NULL
    text counts as empty: its end alone. Repeated rows are scored each.
    """
    folder = tokenizer_dir(tokenizers)
    texts = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text")).withColumn("held_out", F.expr(held_out))
    words = stored(texts.select("text", "held_out").mapInArrow(_word_counts, "hash bigint, word binary, n bigint, n_all bigint")
                   .groupBy("hash", "word").agg(F.sum("n").alias("n"), F.sum("n_all").alias("n_all")), "lattice-words")
    ends = texts.where("NOT held_out").count()
    seen, different = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, different = seen + ends, different + (ends > 0)

    # Piece probabilities: one count per piece of the vocabulary, and one for the end.
    counts = np.zeros(VOCABULARY + 1)
    for piece, n in (words.where("n > 0").select("word", "n").mapInArrow(_piece_counts(folder), "piece bigint, n bigint")
                     .groupBy("piece").agg(F.sum("n")).collect()):
        counts[piece] = n
    counts[VOCABULARY] = ends
    logs = np.log((counts + 0.5) / (counts + 0.5).sum())
    table = Pieces(Encoder(folder).pieces(), logs[:VOCABULARY])
    end_score = float(logs[VOCABULARY] / np.log(10))
    scored = stored(words.mapInArrow(_scored_words(table), "hash bigint, n bigint, n_all bigint, log_p double"), "lattice-scores")

    least = _least_common(scored)
    top = scored.where(F.col("n_all") >= least).select("hash", "n", "log_p").toPandas()
    common = Lookup(top["hash"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64), top["log_p"].to_numpy(float))
    parts = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        _partial_scores(common),
        "row bigint, hash bigint, doc_id bigint, n_words bigint, own_known bigint, own_base double, own_score double")
    rare = scored.where(F.col("n_all") < least).select("hash", "n", "log_p")
    sums = (parts.join(rare, "hash", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_words").alias("n_words"),
        F.sum(F.coalesce("own_known", F.expr("CAST(n > 0 AS BIGINT)"))).alias("known"),
        F.sum(F.coalesce("own_base", F.log10(F.col("n") + 0.5))).alias("base"),
        F.sum(F.coalesce("own_score", "log_p")).alias("score")))
    per_token = float(np.log10(total + 0.5 * (different + 1)))
    return sums.select(
        "doc_id", F.expr(held_out).alias("held_out"), (F.col("n_words") + 1).alias("n_tokens"), (F.col("known") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + float(np.log10(ends + 0.5)) - (F.col("n_words") + 1) * per_token).alias("base_score"),
        (F.col("score") + end_score).alias("score"))


def _least_common(scored: DataFrame) -> int:
    """The smallest count such that at most MOST_COMMON words have it or more."""
    taken = 0
    for count, words in scored.groupBy("n_all").count().orderBy(F.desc("n_all")).limit(MOST_COMMON).toLocalIterator():
        taken += words
        if taken > MOST_COMMON:
            return count + 1
    return 1
