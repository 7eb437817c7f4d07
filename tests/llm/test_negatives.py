"""Hard negatives and the tree that finds them, against exhaustive search."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from strata.llm.hyperplane_tree import Index, Probes
from strata.llm.negatives import hard_negatives, labelled_vectors


def plain_negatives(rows: dict[int, tuple[int, list[int]]], anchors: list[int]) -> set[tuple]:
    out = set()
    for anchor in anchors:
        label, own = rows[anchor]
        scores = sorted((-sum(a * b for a, b in zip(own, v, strict=True)), i) for i, (_, v) in rows.items())
        positives = [(i, -s) for s, i in scores if rows[i][0] == label and i != anchor][:5]
        for positive, score in positives:
            fits = [(i, -s) for s, i in scores if rows[i][0] != label and 30 * score <= -100 * s <= 90 * score]
            out |= {(anchor, positive, rank, i, score, s) for rank, (i, s) in enumerate(fits[:10], 1)}
    return out


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_tree_finds_all_of_a_window(spread):
    """Made-up clusters of whole-number vectors, a third of them equal."""
    rng = np.random.default_rng(4)
    vectors = np.floor(100 * (rng.normal(size=(20, 6))[rng.integers(0, 20, 6000)] + spread * rng.normal(size=(6000, 6))))
    vectors[::3] = vectors[0]
    index = Index(vectors)
    queries = vectors[rng.integers(0, 6000, 40)]
    scores = queries @ vectors.T
    high = np.quantile(scores, 0.8, axis=1)
    low = np.quantile(scores, 0.5, axis=1)
    compared = []
    probe, row, score = index.search(Probes(queries, low, high, 10),
                                     lambda own, rows: compared.append(len(own) * len(rows)) or (rows % 7 != 0)[None, :])
    for i in range(len(queries)):
        fits = scores[i][(scores[i] >= low[i]) & (scores[i] <= high[i]) & (np.arange(6000) % 7 != 0)]
        assert sorted(score[probe == i])[::-1][:10] == sorted(fits)[::-1][:10]
    assert (scores[probe, row] == score).all()
    if spread < 0.1:
        assert sum(compared) < 0.5 * scores.size  # most subtrees are left out


def test_negatives_equal_exhaustive_search(spark):
    """Made-up vectors: clusters, copies under two labels, a zero vector, and rows that take no part."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 8))
    rows = [(i, int(i * 7 % 4), [float(x) for x in (centres[i % 6] + 0.4 * rng.normal(size=8)) / 4]) for i in range(600)]
    rows += [(600 + i, i % 2, rows[3][2]) for i in range(90)] + [(700, 1, [0.0] * 8), (701, 9, rows[5][2])]
    odd = [(800, None, rows[1][2]), (801, 1, None), (802, 1, [math.nan] * 8), (803, 1, [1.0] * 7 + [None]), (804, 1, [1.0]),
           (None, 1, rows[1][2]), (805, 2, [1e300] * 8), (806, 2, []), rows[9]]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, embedding array<double>, score string")
    usable = labelled_vectors(frame)
    found = hard_negatives(usable, usable.where("vec_id % 20 = 0")).collect()
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows}
    expected = plain_negatives(whole, [i for i in whole if i % 20 == 0])
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert Counter(r.anchor_id for r in found)[620]  # an anchor among the copies


def test_no_vectors(spark):
    usable = labelled_vectors(spark.createDataFrame([], "vec_id long, label int, embedding array<double>"))
    assert hard_negatives(usable, usable).count() == 0
