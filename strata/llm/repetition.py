"""Quality rules on repetition: how much of a text stands in repeated passages.

Rolling hashes over the words of whole texts find every n-gram that occurs
again in its text, for several lengths n, and every repeated line. A text
fails if repeats cover too large a share of its characters.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import Texts, later, mix, repeated, scan

# Largest share of a text's word characters that may stand in lines, or outside
# of these in n-grams, that occurred before in the text. A short text that closes
# with its own heading line repeats up to a quarter of itself and is still sound.
# The longer an n-gram, the less often sound texts repeat it.
MAX_NGRAM_COVER = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
MAX_LINE_COVER = 0.30

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
LONGS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _per_text(words: Texts, texts_of: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    return np.bincount(texts_of, weights, minlength=len(words.count))


def _covered(words: Texts, n: int, which) -> np.ndarray:
    """Words that stand in an n-gram which ``which`` picks among equal ones."""
    at, keys = words.windows(n)
    hit = at[which(keys + mix(words.text_of[at].astype(np.uint64)))]
    steps = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(steps, hit, 1)
    np.add.at(steps, hit + n, -1)
    return np.cumsum(steps[:-1]) > 0


def _within(words: Texts, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Words that stand between one of the ``start`` and its ``end``, which don't overlap."""
    steps = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(steps, np.searchsorted(words.start, start), 1)
    np.add.at(steps, np.searchsorted(words.start, end), -1)
    return np.cumsum(steps[:-1]) > 0


def measure(words: Texts, max_ngram_cover: Mapping[int, float], max_line_cover: float) -> dict[str, np.ndarray]:
    """The counts and covers of one slice of texts."""
    character = (words.data & 0xC0) != 0x80
    upto = np.concatenate([[0], np.cumsum(character)])
    length = upto[words.end] - upto[words.start]
    chars = _per_text(words, words.text_of, length)

    # Lines: cut at line feeds and at the borders of texts.
    cut = np.zeros(len(words.data) + 1, bool)
    cut[1:] = False if not len(words.data) else np.append(words.data[:-1] == 10, False)
    cut[words.bounds] = True
    begin = np.flatnonzero(cut)
    begin, stop = begin[:-1], begin[1:]
    stop = stop - (words.data[stop - 1] == 10) if len(stop) else stop
    has_word = np.searchsorted(words.start, stop) > np.searchsorted(words.start, begin)
    begin, stop = begin[has_word], stop[has_word]
    line_of = np.searchsorted(words.bounds, begin, "right") - 1
    again = later(words.hash_of(begin, stop) + mix(line_of.astype(np.uint64)))
    in_line = _within(words, begin[again], stop[again])
    line_chars = _per_text(words, words.text_of, length * in_line)

    out = {
        "n_words": words.count, "word_chars": chars, "n_symbols": words.sums(SYMBOLS[words.data]),
        "n_dup_lines": _per_text(words, line_of[again]),
        "n_repeat_words": _per_text(words, words.text_of, _covered(words, 3, repeated)),
    }
    share, own_length = np.maximum(chars, 1), length * ~in_line
    worst, passed = np.zeros(len(chars)), line_chars <= max_line_cover * share
    for n, most in max_ngram_cover.items():
        cover = _per_text(words, words.text_of, own_length * _covered(words, n, later)) / share
        worst, passed = np.maximum(worst, cover), passed & (cover <= most)
    return out | {"line_cover": line_chars / share, "ngram_cover": worst, "passed": passed}


def repetition_measures(docs: DataFrame, text: str = "text", carry: tuple[str, ...] = ("doc_id",),
                        max_ngram_cover: Mapping[int, float] | None = None,
                        max_line_cover: float = MAX_LINE_COVER) -> DataFrame:
    """Measure every whole text and judge its repetition.

    Returns the ``carry`` columns of each row and

    * ``n_words``, ``word_chars`` (code points in words), ``n_symbols``;
    * ``n_dup_lines``: lines with a word that equal an earlier line;
    * ``n_repeat_words``: words in 3-word windows that occur twice or more;
    * ``line_cover``, ``ngram_cover``: share of the characters in repeated lines,
      and the largest share in repeated n-grams of one length outside such lines;
    * ``passed``: whether all covers are within their limits.

    A NULL text counts as empty: zeros, and it passes. Repeated rows are
    measured each on their own. The work is one pass over the rows without a
    shuffle, in slices of a few megabytes.
    """
    limits = dict(MAX_NGRAM_COVER if max_ngram_cover is None else max_ngram_cover)
    texts = docs.select(*[F.col(f"`{c}`") for c in carry], F.col(f"`{text}`").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in scan(batch.column(batch.num_columns - 1)):
                found = measure(words, limits, max_line_cover)
                rows = batch.slice(words.first, len(words.count))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:-1], *[pa.array(found[c].astype(np.int64)) for c in LONGS],
                     pa.array(found["line_cover"]), pa.array(found["ngram_cover"]), pa.array(found["passed"])],
                    [*batch.schema.names[:-1], *LONGS, "line_cover", "ngram_cover", "passed"])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema.fields[:-1]]
    return texts.mapInArrow(run, ", ".join(
        [*kinds, *[f"{c} bigint" for c in LONGS], "line_cover double", "ngram_cover double", "passed boolean"]))


def with_verdict(measures: DataFrame) -> DataFrame:
    """Add ``base_failed`` (under 50 words, or over half of them in repeated
    3-word windows) and ``kept``."""
    return (measures
            .withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
            .withColumn("kept", F.expr("NOT base_failed AND passed")))
