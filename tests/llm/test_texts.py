"""Operators on whole texts against plain-Python versions of what they return."""

from __future__ import annotations

import math
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm.lattice import Lookup, Pieces, lattice_scores, log_marginals
from strata.llm.licenses import CONTAINMENT, NOTICES, SPREAD, _surroundings, license_scan
from strata.llm.near_dups import _grouped, near_duplicates
from strata.llm.repetition import repetition_measures, with_verdict
from strata.llm.shared import likely_among
from strata.llm.tokens import Encoder, tokenizer_dir
from strata.llm.words import scan

WORD = r"[^\x20\x09-\x0D]+"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def test_words_and_hashes_follow_the_pattern(odd_documents):
    texts = [r.text for r in odd_documents.collect()]
    hashes: dict[bytes, int] = {}
    found = []
    for part in scan(pa.array(texts)):
        for start, end, h in zip(part.start, part.end, part.hash, strict=True):
            word = bytes(part.data[start:end])
            assert hashes.setdefault(word, h) == h
            found.append(word.decode())
    assert found == [w for t in texts for w in re.findall(WORD, t or "")]
    assert len(set(hashes.values())) == len(hashes)


def test_repetition_counts(odd_documents):
    found = by_id(with_verdict(repetition_measures(odd_documents)))
    for doc_id, text in texts_of(odd_documents).items():
        words = re.findall(WORD, text)
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        grams = Counter(zip(words, words[1:], words[2:], strict=False))
        repeat = {i + k for i in range(len(words) - 2) if grams[tuple(words[i:i + 3])] > 1 for k in range(3)}
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeat))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeat) > 50 * len(words))
        assert not (r.kept and r.base_failed)


def test_repeated_passages_fail_and_one_repeated_heading_passes(spark):
    """Made-up texts: 100 different words; the same with its first 8 words again; 60 words twice."""
    words = [f"w{i}" for i in range(100)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words + words[:8])), (3, " ".join(words[:60] * 2))],
                                 "doc_id long, text string")
    assert {i: r.passed for i, r in by_id(repetition_measures(docs)).items()} == {1: True, 2: True, 3: False}


def test_long_repeats_have_lower_limits_and_repeated_lines_their_own(spark):
    """Made-up texts of 100 words: 12 of them again, in one run, in two runs, and as a line of their own;
    and a closing heading line of 25 words."""
    words = [f"w{i:02}" for i in range(100)]
    texts = [words[:88] + words[:12], words[:88] + words[:6] + ["other"] + words[20:26],
             [*words[:12], "\n", *words[12:88], "\n", *words[:12]], [*words[:25], "\n", *words[25:75], "\n", *words[:25]]]
    found = by_id(repetition_measures(spark.createDataFrame([(i, " ".join(t).replace(" \n ", "\n")) for i, t in enumerate(texts)],
                                                            "doc_id long, text string")))
    assert [found[i].passed for i in range(4)] == [False, True, True, True]
    assert [round(found[i].ngram_cover, 2) for i in range(4)] == [0.12, 0.12, 0.0, 0.0]
    assert [round(found[i].line_cover, 2) for i in range(4)] == [0.0, 0.0, 0.12, 0.25]


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_are_the_exact_components(odd_documents, size, percent):
    texts = texts_of(odd_documents)
    sets = {}
    for doc_id, text in texts.items():
        words = re.findall(WORD, text.translate(LOWER))
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = by_id(near_duplicates(odd_documents, shingle_words=size, percent=percent))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def test_rows_without_an_id_are_not_linked(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (4, "a b c d e f"), (2, "a b c d e f")],
                                 "doc_id long, text string")
    rows = sorted(map(tuple, near_duplicates(docs).select("doc_id", "component_id", "kept").collect()), key=str)
    assert rows == [(2, 2, True), (4, 2, False), (None, None, True), (None, None, True)]


def one_bucket(spark, texts: list[str]) -> set[tuple[int, int]]:
    """Links among made-up texts that all meet in the same single bucket."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = spark.createDataFrame([(i, [7], len(t.split())) for i, t in enumerate(texts)], "doc_id long, bands array<long>, size long")
    return {tuple(r) for r in _grouped(docs, classes, 1, 80).collect()}


def test_close_texts_are_linked_in_a_bucket_of_thousands(spark, monkeypatch):
    monkeypatch.setattr("strata.llm.near_dups.BLOCK_SHINGLES", 4000, raising=False)
    texts = [" ".join(f"w{i}x{k}" for k in range(10)) for i in range(2000)]
    texts[1234] = texts[321] + " more"
    texts[1500] = texts[1501] + " more"
    assert one_bucket(spark, texts) == {(1234, 321), (1501, 1500)}


def test_close_texts_are_linked_if_the_centre_has_another_size(spark):
    texts = [" ".join(f"w{i}x{k}" for k in range(10)) for i in range(12)]
    for i, words in ((0, 40), (2, 100)):
        texts[i] = " ".join(f"long{i}x{k}" for k in range(words))
        texts[i + 1] = texts[i] + " more"
    assert one_bucket(spark, texts) == {(1, 0), (3, 2)}


def test_license_phrases_and_notices(odd_documents, spark):
    """Made-up texts with licence phrases in odd spellings."""
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    more = ["CC  by", "cc by cc by", "the General-Public, LICENSE", "all rights\nreserved", "allrights reserved", "é cc by",
            "K cc.by\u0000", "Released under the MIT License. More text", "Licensed under the Apache License",
            "see below\nLicensed under the Apache License, Version 2.0.\nend", "version 2.0 of the Apache thing licensed under License"]
    docs = odd_documents.select("doc_id", "text").union(
        spark.createDataFrame([(1000 + i, t) for i, t in enumerate(more)], "doc_id long, text string"))
    found = by_id(license_scan(docs))
    for doc_id, text in texts_of(docs).items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))
        hits = [(i, label) for i in range(len(words)) for p, label in phrases.items() if words[i:i + len(p.split())] == p.split()]
        r = found[doc_id]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(hits), min(hits)[0] if hits else None, max(hits)[0] if hits else None, ",".join(sorted({h[1] for h in hits})))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1
    assert [found[1007 + i].labels for i in range(4)] == ["mit", "", "apache-2.0", "apache-2.0"]


def test_notices_may_be_wrapped_and_differ_in_a_word(spark):
    """Made-up files with notices as they stand in comments."""
    cases = {
        "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided": "bsd",
        "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee": "isc",
        " * This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0.": "mpl-2.0",
        "Licensed under the Apache License 2.0": "apache-2.0",
        "Licensed under the Other License, Version 2.0": "",
        "Licensed under CC BY-SA 4.0": "cc-by",
        "This work is licensed under the GNU General Public License, version 3": "gpl,gpl-3.0",
        "Permission to " + "wait " * 40 + "use, copy, modify, and distribute this software": "",
    }
    found = by_id(license_scan(spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")))
    assert [found[i].labels for i in range(len(cases))] == list(cases.values())
    assert found[4].notices == ["Licensed under the Other License, Version 2.0"]
    assert found[0].notices == ["Redistribution and use in source and binary forms, with or without\n# modification, are permitted"]


def test_every_passage_at_the_threshold_is_found(spark):
    """Made-up texts of words from the notices and others, against counting every window."""
    random.seed(11)
    notices = [re.findall(r"[a-z0-9]+", notice.lower()) for _, notice in NOTICES]
    texts = []
    for _ in range(150):
        own = [w for w in random.choice(notices) if random.random() < 0.93]
        for _ in range(random.choice([0, 1, 8, 20])):
            own.insert(random.randrange(len(own) + 1), random.choice(["one", "more", "license", "the"]))
        texts.append(" ".join(own))

    def share(words: list[str]) -> float:
        best = 0.0
        for notice in notices:
            tokens, width = set(notice), SPREAD * len(notice)
            most = max(len(tokens & set(words[i:i + width])) for i in range(len(words)))
            if most >= math.ceil(CONTAINMENT * len(tokens) - 1e-9):
                best = max(best, most / len(tokens))
        return best

    found = by_id(license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    plain = {i: share(t.split()) for i, t in enumerate(texts) if not found[i].n_base}
    assert {i: found[i].score for i in plain} == pytest.approx(plain)
    assert 20 < sum(s > 0 for s in plain.values()) < len(plain)
    assert all(bool(found[i].notices) == (s > 0) for i, s in plain.items())


def test_word_model_scores(odd_documents):
    texts = texts_of(odd_documents)
    tokens = {i: [*re.findall(WORD, t.translate(LOWER)), None] for i, t in texts.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    counts = Counter(w for i, own in tokens.items() if not held_out[i] for w in own)
    total, per_token = sum(counts.values()), math.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    for doc_id, r in by_id(lattice_scores(odd_documents)).items():
        own = tokens[doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held_out[doc_id], len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10(counts[w] + 0.5) - per_token for w in own))
        assert -math.inf < r.score < 0


def test_lattice_sums_all_segmentations():
    chance = {b"a": 0.3, b"b": 0.2, b"ab": 0.25, b"ba": 0.05, b"aba": 0.1}
    table = Pieces(list(chance), np.log(list(chance.values())))

    def total(word: bytes) -> float:
        return 1.0 if not word else sum(p * total(word[len(piece):]) for piece, p in chance.items() if word.startswith(piece))

    words = [b"", b"a", b"ab", b"abab", b"bbaab", b"abaabab"]
    assert np.exp(log_marginals(words, table)) == pytest.approx([total(w) for w in words])
    assert log_marginals([b"ac"], table)[0] == -np.inf


def test_lattice_uses_the_longest_pieces_and_scores_long_words(monkeypatch):
    """Made-up probabilities for a whole public vocabulary, against a plain recursion."""
    vocabulary = Encoder(tokenizer_dir()).pieces()
    logs = np.log(np.random.default_rng(4).dirichlet(np.ones(len(vocabulary))))
    chance, longest = dict(zip(vocabulary, logs, strict=True)), max(map(len, vocabulary))

    def plain(word: bytes) -> float:
        upto = [0.0]
        for end in range(1, len(word) + 1):
            upto.append(np.logaddexp.reduce([upto[start] + chance[word[start:end]] for start in range(max(0, end - longest), end)
                                             if word[start:end] in chance]))
        return upto[-1]

    words = [b" responsibilities", b" telecommunications", b"=" * 200, " 東京都の人口".encode(), b" a", b"", b" internationalisation" * 30]
    table = Pieces(vocabulary, logs)
    expected = [plain(w) for w in words]
    assert log_marginals(words, table) == pytest.approx(expected)
    monkeypatch.setattr("strata.llm.lattice.BLOCK_ENDS", 7)
    monkeypatch.setattr("strata.llm.lattice.SLICE_BYTES", 40)
    assert log_marginals(words, table) == pytest.approx(expected)
    monkeypatch.undo()
    began = time.process_time()
    assert np.isfinite(log_marginals([b" abcdefghi" * 10_000], table)).all()
    assert time.process_time() - began < 20


def test_lookup_finds_every_key_and_nothing_else():
    keys = np.random.default_rng(3).integers(0, 1 << 63, 20_000, dtype=np.uint64)
    table = Lookup(keys[:10_000])
    assert (table.find(keys) == np.where(np.arange(20_000) < 10_000, np.arange(20_000), -1)).all()
    assert (Lookup(keys[:0]).find(keys[:5]) == -1).all()


def test_no_documents(no_documents):
    for run in (repetition_measures, near_duplicates, license_scan, lattice_scores):
        assert run(no_documents).count() == 0


def test_rows_are_sorted_out_by_their_keys_before_a_join(spark):
    rows = spark.range(-20_000, 20_000).selectExpr("id AS doc_id", "id AS other").unionByName(
        spark.createDataFrame([(None, 1), (7, 2)], "doc_id long, other long"))
    ids = spark.range(-7_000, 7_001, 7).selectExpr("id AS doc_id")
    found = likely_among(rows, ids.union(ids), "doc_id")
    assert found.columns == rows.columns
    assert found.join(ids, "doc_id", "left_semi").count() == 2_002
    assert found.count() < 2_002 + 2_000
    assert likely_among(rows, ids.limit(0), "doc_id").isEmpty()


def test_licence_scan_cuts_texts_at_gaps(spark):
    """Made-up texts. Collecting the words as matches of a pattern took most of the scan's time."""
    texts = ["", " ", "...", "a", " a", "a ", "\n\tFree  copy--of ÄÖ\u00a0x é1_2\U0001f600, Ik.", "mit", "(MIT)\x7f", "\x00free\x00"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "doc_id int, text string")
    scanned = {r.doc_id: r.n_words for r in license_scan(docs).collect()}
    assert scanned == {i: len(re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", t or "")) for i, t in enumerate([*texts, None])}

    places = docs.select("doc_id", _surroundings(F.col("text"), ["free", "mit"], 2).alias("places"))
    found = {r.doc_id: [(p.token, p.at, p.around) for p in r.places] for r in places.collect() if r.places}
    assert found == {6: [("free", 1, ["Free  ", "copy--", "of "])], 7: [("mit", 1, ["mit"])], 8: [("mit", 1, ["MIT)\x7f"])],
                     9: [("free", 1, ["free\x00"])]}
    assert "regexp_extract_all" not in places._jdf.queryExecution().optimizedPlan().toString()
