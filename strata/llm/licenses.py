"""Find licence notices: fixed phrases, and passages that contain most of a known notice.

A passage is a window of words, whatever lines they stand on. The tokens of all
notices are ordered by how many documents hold them, rarest first. A passage can
contain a notice to the threshold only if it has one of the notice's first few
tokens (prefix filter), so only the windows around these are counted. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import stored

_OTHER = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD = f"[^{_OTHER}]+"
GAP = f"[{_OTHER}]+"

# Phrases that name a licence wherever their words stand consecutively.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Usual notices of public licences, with the label each one gives. Words with a
# capital or a digit, but for the first, tell the licence from others: a passage
# without them is found, but gets no label. Of the other words some may differ.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache license, version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("creative-commons", "This work is licensed under a Creative Commons license"),
    ("gpl-2.0", "This work is licensed under the GNU General Public license, version 2"),
    ("gpl-3.0", "This work is licensed under the GNU General Public license, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("mit", "Released under the MIT license"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public license"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]
CONTAINMENT = 0.83  # lets a notice of 12 words differ in two, and one of 5 in none
SPREAD = 2  # words of a passage for each word of the notice


def _words(text: Column) -> Column:
    """The words of a text, cut at the gaps: collecting matches of ``WORD`` costs several times more."""
    return F.array_remove(F.split(text, GAP), "")


def _lowered(text: Column) -> Column:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def _phrase_starts(text: Column, phrases: dict[str, str]) -> Column:
    """For each phrase, the word numbers where it starts. Only texts that a
    pattern finds to have some phrase are cut into words."""
    some = "(?i)" + "|".join(GAP.join(p.split()) for p in phrases)

    def starts(words: Column, phrase: str) -> Column:
        first, *rest = phrase.split()
        at = F.filter(F.transform(words, lambda word, i: F.when(word == first, i)), lambda i: i.isNotNull())
        for k, word in enumerate(rest, 1):
            at = F.filter(at, _follows(words, k, word))
        return at

    # The array around the words makes them a variable, cut once per text.
    found = F.get(F.transform(F.array(_words(_lowered(text))), lambda words: F.array(*[starts(words, p) for p in phrases])), F.lit(0))
    return F.when(text.rlike(some), found).otherwise(F.array(*[F.array().cast("array<int>") for _ in phrases]))


def _follows(words: Column, k: int, word: str):
    return lambda i: F.coalesce(F.get(words, i + k) == word, F.lit(False))


def _known_notices(docs: DataFrame, notices: list[tuple[str, str]], threshold: float) -> list[tuple]:
    """Label, tokens, needed overlap, tokens that the label needs, width of a passage
    and tokens to look for, of every notice."""
    words = [re.findall(r"[A-Za-z0-9]+", notice) for _, notice in notices]
    every = sorted({w.lower() for own in words for w in own})
    held = F.array_intersect(_words(F.lower("text")), F.array(*map(F.lit, every)))
    counts = docs.select(F.explode(held).alias("token")).groupBy("token").count()
    frequency = dict.fromkeys(every, 0) | {r.token: r["count"] for r in counts.collect()}
    known = []
    for (label, _), own in zip(notices, words, strict=True):
        rarest = lambda some: sorted({w.lower() for w in some}, key=lambda t: (frequency[t], t))
        tokens, must = rarest(own), rarest(w for w in own[1:] if w != w.lower() or w.isdigit())
        need = math.ceil(threshold * len(tokens) - 1e-9)
        known.append((label, tokens, need, must, SPREAD * len(own), tokens[:len(tokens) - need + 1]))
    return known


def license_scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", phrases: dict[str, str] | None = None,
                 notices: list[tuple[str, str]] | None = None, threshold: float = CONTAINMENT) -> DataFrame:
    """Scan every whole text for licence phrases and notices.

    Returns per row: ``doc_id``, ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start, from 0),
    ``base_labels`` and ``labels`` (with those of notices whose telling words are
    there; distinct, sorted, comma-joined), ``score`` (1 with a phrase, else the largest share of a notice
    that a passage contains, 0 below ``threshold``) and ``notices`` (the passages found).
    A NULL text counts as empty. Repeated rows are scanned each.
    """
    phrases = phrases or PHRASES
    texts = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    known = _known_notices(texts, notices or NOTICES, threshold)
    firsts = sorted({t for *_, sought in known for t in sought})
    reach = max(width for *_, width, _ in known) - 1
    starts = _phrase_starts(F.col("text"), phrases)
    rows = stored(texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.size(_words(_lowered(F.col("text")))).cast("long").alias("n_words"),
        starts.alias("starts"),
        _surroundings(F.col("text"), firsts, reach).alias("places")), "license-rows")

    matches = _contained(rows.select("row", F.inline("places")), known)
    found = matches.groupBy("row").agg(F.collect_set("label").alias("more"), F.max("share").alias("share"),
                                       F.collect_set("passage").alias("notices"))
    places = F.flatten("starts")
    base = F.filter(F.array(*[F.when(F.size(F.get("starts", F.lit(i))) > 0, label) for i, label in enumerate(phrases.values())]),
                    lambda label: label.isNotNull())
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    none = F.array().cast("array<string>")
    return rows.join(found, "row", "left").select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, F.coalesce("more", none))).alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
        F.coalesce("notices", none).alias("notices"))


def _surroundings(text: Column, tokens: list[str], reach: int) -> Column:
    """Every place of one of ``tokens``, with up to ``reach`` words on both sides as
    they are written (``around``, each with what follows it) and its own number there (``at``)."""
    sought = F.array(*map(F.lit, tokens))

    def places(both: Column) -> Column:
        hits = F.filter(F.transform(both.words, lambda w, i: F.when(F.array_contains(sought, w), i)), lambda i: i.isNotNull())
        return F.transform(hits, lambda i: F.struct(
            F.get(both.words, i).alias("token"), (F.least(i, F.lit(reach)) + 1).alias("at"),
            F.slice(both.written, F.greatest(i - reach, F.lit(0)) + 1, F.least(i, F.lit(reach)) + 1 + reach).alias("around")))

    words = _words(_lowered(text))
    written = F.array_remove(F.split(F.regexp_replace(text, f"^{GAP}", ""), f"(?<=[{_OTHER}])(?=[^{_OTHER}])"), "")
    both = F.array(F.struct(words.alias("words"), written.alias("written")))
    return F.when(F.arrays_overlap(words, sought), F.get(F.transform(both, places), F.lit(0)))


def _contained(places: DataFrame, known: list[tuple]) -> DataFrame:
    """The passage around each place that has most of a notice, if it has enough,
    with the notice's label and the share of it."""
    index = places.sparkSession.createDataFrame(
        [(t, label, tokens, need, must, width) for label, tokens, need, must, width, sought in known for t in sought],
        "token string, label string, tokens array<string>, need int, must array<string>, width int")
    plain = F.transform("around", lambda w: _lowered(F.regexp_extract(w, WORD, 0)))
    # Among the windows that hold the place: those with all that the label needs
    # first, then by most tokens, then the latest start.
    common = "size(array_intersect(tokens, slice(words, s, width)))"
    windows = f"""transform(sequence(greatest(at - width + 1, 1), at), s -> struct(
        {common} >= need AND size(array_except(must, slice(words, s, width))) = 0 AS named, {common} AS common, s AS start))"""
    shortest = "filter(sequence(1, width), n -> size(array_intersect(tokens, slice(words, best.start, n))) = best.common)[0]"
    return (places.withColumn("words", plain).join(F.broadcast(index), "token").where("size(array_intersect(tokens, words)) >= need")
            .withColumn("windows", F.expr(windows)).withColumn("best", F.array_max("windows")).where("best.common >= need")
            .select("row", F.when(F.col("best.named"), F.col("label")).alias("label"),
                    (F.array_max("windows.common") / F.size("tokens")).alias("share"),
                    F.regexp_replace(F.array_join(F.expr(f"slice(around, best.start, {shortest})"), ""), f"[{_OTHER}]+$", "").alias("passage")))
