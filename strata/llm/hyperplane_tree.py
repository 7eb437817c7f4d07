"""A multiway hyperplane tree over vectors of equal length, in numpy.

A node has several split points, and each of its vectors belongs to the subtree
of the nearest one. The node keeps, for every pair of a split point and a
subtree, the range of distances between them. A search wants the vectors within
a window of distances, an annulus around its query. A subtree whose range for
some split point doesn't meet the annulus, as seen from that point, holds none.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WAYS = 12
SAMPLE = 4  # vectors that are looked at for each split point
DEEPEST = 40
LEAF = 256  # vectors that aren't split any further
SLACK = 1e-6  # for rounding, as a share of the length of the vectors


@dataclass
class Node:
    """``rows`` of a leaf, or the ``points`` and ``children`` of a split with
    ``near`` and ``far``: distances of each point (row) to each subtree (column)."""

    rows: np.ndarray | None = None
    points: np.ndarray | None = None
    near: np.ndarray | None = None
    far: np.ndarray | None = None
    children: list[Node] | None = None


@dataclass
class Probes:
    """Searches that advance together: each wants its ``count`` best ``allowed``
    vectors with scores from ``low`` to ``high``, all those that tie included."""

    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    count: int

    def __post_init__(self) -> None:
        self.best = np.full((len(self.low), self.count), -np.inf)
        self.found: list[np.ndarray] = []

    def floor(self, probes: np.ndarray) -> np.ndarray:
        """The least score that can still be among the best of each probe."""
        return np.maximum(self.low[probes], self.best[probes].min(axis=1))


def distances(points: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    squares = (points ** 2).sum(axis=1)[:, None] + (vectors ** 2).sum(axis=1)[None, :] - 2 * points @ vectors.T
    return np.sqrt(np.maximum(squares, 0))


def build(vectors: np.ndarray, rows: np.ndarray | None = None, depth: int = 0) -> Node:
    """The tree of ``vectors[rows]`` (all, if not given)."""
    rows = np.arange(len(vectors)) if rows is None else rows
    if len(rows) <= LEAF or depth == DEEPEST:
        return Node(rows=rows)
    # Each next split point is the one of a small sample that is farthest from those before it.
    sample = vectors[rows[np.linspace(0, len(rows) - 1, SAMPLE * WAYS).astype(np.int64)]]
    chosen, gap = [0], distances(sample[:1], sample)[0]
    while len(chosen) < WAYS and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, distances(sample[chosen[-1:]], sample)[0])
    away = distances(sample[chosen], vectors[rows])
    owner = away.argmin(axis=0)
    used = np.unique(owner)
    if len(used) == 1:  # equal vectors can't be told apart
        return Node(rows=rows)
    parts, away = [owner == i for i in used], away[used]
    return Node(points=sample[chosen][used],
                near=np.stack([away[:, part].min(axis=1) for part in parts], axis=1),
                far=np.stack([away[:, part].max(axis=1) for part in parts], axis=1),
                children=[build(vectors, rows[part], depth + 1) for part in parts])


class Index:
    """Vectors in a tree. The score of a vector is its inner product with the query.

    One more component brings all vectors to the same length, so that a window of
    scores is a window of distances from the query.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        squares = (vectors ** 2).sum(axis=1)
        self.square = float(squares.max(initial=0))
        self.lifted = np.column_stack([vectors, np.sqrt(self.square - squares)])
        self.root = build(self.lifted)

    def search(self, probes: Probes, allowed) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probe, row and score of at least each probe's best vectors.
        ``allowed(probes, rows)`` says which rows each of the probes may find."""
        query = np.column_stack([probes.vectors, np.zeros(len(probes.vectors))])
        length = (probes.vectors ** 2).sum(axis=1) + self.square
        slack = SLACK * np.sqrt(length)

        def visit(node: Node, own: np.ndarray) -> None:
            if node.rows is not None:
                for at in range(0, len(node.rows), 16 * LEAF):
                    self._leaf(probes, own, node.rows[at:at + 16 * LEAF], allowed)
                return
            away = distances(query[own], node.points)
            inner = np.sqrt(np.maximum(length[own] - 2 * probes.high[own], 0))
            # Subtrees about as far away as the window's inner edge hold the best vectors; they come first.
            for child in np.argsort(np.abs(away - inner[:, None]).mean(axis=0), kind="stable"):
                outer = np.sqrt(np.maximum(length[own] - 2 * probes.floor(own), 0))
                least = np.maximum(inner[:, None] - away, away - outer[:, None])
                most = away + outer[:, None]
                meets = ((node.far[:, child] >= least - slack[own, None]) & (node.near[:, child] <= most + slack[own, None])).all(axis=1)
                if meets.any():
                    visit(node.children[child], own[meets])

        if len(self.vectors):
            visit(self.root, np.flatnonzero(probes.low <= probes.high))
        found = np.concatenate(probes.found, axis=1) if probes.found else np.zeros((3, 0))
        return found[0].astype(np.int64), found[1].astype(np.int64), found[2]

    def _leaf(self, probes: Probes, own: np.ndarray, rows: np.ndarray, allowed) -> None:
        score = probes.vectors[own] @ self.vectors[rows].T
        fits = (score >= probes.floor(own)[:, None]) & (score <= probes.high[own][:, None]) & allowed(own, rows)
        some = np.flatnonzero(fits.any(axis=1))
        both = np.concatenate([probes.best[own[some]], np.where(fits[some], score[some], -np.inf)], axis=1)
        probes.best[own[some]] = -np.partition(-both, probes.count - 1, axis=1)[:, :probes.count]
        at, row = np.nonzero(fits & (score >= probes.floor(own)[:, None]))
        probes.found.append(np.stack([own[at], rows[row], score[at, row]]).astype(np.float64))
