"""SimHash fingerprints and their groups against plain-Python versions."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from strata.llm.simhash import _links, fingerprint, masks, similar_fingerprints
from tests.llm.test_texts import LOWER, WORD, by_id, texts_of


def plain_fingerprint(text: str) -> int:
    words = re.findall(WORD, text.translate(LOWER))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int]) -> dict[int, int]:
    """The smallest key of each key's group."""
    group = {key: key for key in prints}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def test_every_pair_of_bits_is_left_out_by_some_mask():
    assert len(masks()) == 7
    for a, b in combinations(range(64), 2):
        assert any(not m >> a & 1 and not m >> b & 1 for m in masks())


def test_documents_are_grouped_by_fingerprint(odd_documents):
    prints = {doc_id: plain_fingerprint(text) for doc_id, text in texts_of(odd_documents).items()}
    groups = plain_groups(prints)
    found = by_id(similar_fingerprints(odd_documents))
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}


@pytest.mark.parametrize("bucket", [2, 1000])
def test_links_join_all_fingerprints_within_two_bits(spark, bucket):
    """Made-up fingerprints: chains that change one or two bits a step, and others three bits away."""
    random.seed(11)
    prints = set()
    for _ in range(12):
        value = random.getrandbits(64)
        for _ in range(25):
            for bit in random.sample(range(64), random.choice([1, 2, 2, 3])):
                value ^= 1 << bit
            prints.add(value - (1 << 64) if value >> 63 else value)
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = [(r.a, r.b) for r in _links(frame, bucket).collect()]
    group = {p: p for p in prints}
    while any(group[a] != group[b] for a, b in links):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert group == plain_groups({p: p & (1 << 64) - 1 for p in prints})


def test_rows_without_id_and_repeated_ids(spark, no_documents):
    """Made-up texts: one twice under an id, and once without any."""
    rows = [(None, "one two three four"), (7, "one two three four"), (7, "five six seven"), (9, "five six seven"), (8, None)]
    found = similar_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (7, 7), (7, 7), (8, 8), (9, 7)]
    assert [r.fingerprint for r in found if r.doc_id == 8] == ["0" * 16]
    assert similar_fingerprints(no_documents).count() == 0


def test_long_texts_are_counted_in_parts():
    """A made-up text with more shingles than one part."""
    random.seed(3)
    text = " ".join(str(random.randrange(1000)) for _ in range(70_000))
    assert fingerprint(text) == plain_fingerprint(text)
