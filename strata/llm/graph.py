"""Hierarchical navigable small-world graphs over unit vectors, in numpy.

Nodes are numbered by falling level, so each layer holds the first so many
nodes, and a layer is one flat array of neighbour numbers (-1: none). Many
searches advance together, one step of all at a time, both for queries and for
the nodes of a batch that is inserted.
"""

from __future__ import annotations

import numpy as np

LINKS = 16  # per node and insertion; the lowest layer keeps twice as many
BEAM = 64
STEP = 4  # nodes that each search opens at a time
BATCH = 256
_LOW = np.float32(-4)  # under any inner product of unit vectors


def search(links: np.ndarray, vectors: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int,
           nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes that a search from ``entry`` meets among the
    first ``nodes``, nearest first, and their inner products; -1 fills up."""
    n, rows = len(queries), np.arange(len(queries))
    seen = np.zeros((n, nodes), bool)
    seen[rows, entry] = True
    pool = np.full((n, beam), -1, np.int64)
    near = np.full((n, beam), _LOW, np.float32)
    open_ = np.zeros((n, beam), bool)
    pool[:, 0], open_[:, 0] = entry, True
    near[:, 0] = np.einsum("nd,nd->n", vectors[entry], queries)
    while len(rows := np.flatnonzero(open_.any(axis=1))):
        best = np.argsort(np.where(open_[rows], -near[rows], 9), axis=1, kind="stable")[:, :min(STEP, beam)]
        chosen = np.where(np.take_along_axis(open_[rows], best, 1), np.take_along_axis(pool[rows], best, 1), -1)
        open_[rows[:, None], best] = False
        met = np.where(chosen[:, :, None] >= 0, links[chosen], -1).reshape(len(rows), -1)
        met.sort(axis=1)
        fresh = (met >= 0) & (met < nodes)
        fresh[:, 1:] &= met[:, 1:] != met[:, :-1]
        fresh &= ~seen[rows[:, None], np.clip(met, 0, nodes - 1)]
        at, col = np.nonzero(fresh)
        seen[rows[at], met[at, col]] = True
        score = np.full(met.shape, _LOW, np.float32)
        score[at, col] = np.einsum("nd,nd->n", vectors[met[at, col]], queries[rows[at]])
        both = np.concatenate([near[rows], score], 1)
        keep = np.argsort(-both, axis=1, kind="stable")[:, :beam]
        near[rows] = np.take_along_axis(both, keep, 1)
        pool[rows] = np.take_along_axis(np.concatenate([pool[rows], np.where(fresh, met, -1)], 1), keep, 1)
        open_[rows] = np.take_along_axis(np.concatenate([open_[rows], fresh], 1), keep, 1)
    return pool, near


def diverse(vectors: np.ndarray, around: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Choose up to ``most`` of each row of neighbours (nearest first): those nearer
    to the row's node than to any one chosen before, then the nearest of the rest."""
    own = vectors[around]
    between = np.einsum("nad,nbd->nab", own, own)
    chosen = np.zeros(around.shape, bool)
    for i in range(around.shape[1]):
        blocked = (chosen & (between[:, i] > near[:, i, None])).any(axis=1)
        chosen[:, i] = (around[:, i] >= 0) & ~blocked & (chosen.sum(axis=1) < most)
    order = np.argsort(np.where(chosen, 0, np.where(around >= 0, 1, 2)), axis=1, kind="stable")[:, :most]
    out = np.take_along_axis(around, order, 1)
    return np.pad(out, ((0, 0), (0, most - out.shape[1])), constant_values=-1)


def _link_back(links: np.ndarray, vectors: np.ndarray, new: np.ndarray) -> None:
    """Add each new node to the lists of the nodes it chose."""
    source, target = np.repeat(new, links.shape[1]), links[new].reshape(-1)
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    turn = np.arange(len(target)) - np.searchsorted(target, target)
    for t in range(int(turn.max(initial=-1)) + 1):  # a list takes one new node at a time
        s, to = source[turn == t], target[turn == t]
        known = (links[to] == s[:, None]).any(axis=1)
        s, to = s[~known], to[~known]
        around = np.concatenate([links[to], s[:, None]], 1)
        near = np.where(around >= 0, np.einsum("nad,nd->na", vectors[around], vectors[to]), _LOW)
        order = np.argsort(-near, axis=1, kind="stable")
        around, near = np.take_along_axis(around, order, 1), np.take_along_axis(near, order, 1)
        full = (around >= 0).all(axis=1)
        links[to[~full]] = around[~full, :-1]
        if full.any():
            links[to[full]] = diverse(vectors, around[full], near[full], links.shape[1])


def layer_sizes(n: int) -> list[int]:
    """Nodes in each layer, the lowest first: every next one has 1 in LINKS."""
    sizes = [n]
    while sizes[-1] > 2 * LINKS:
        sizes.append(-(-sizes[-1] // LINKS))
    return sizes


def build(vectors: np.ndarray) -> list[np.ndarray]:
    """The neighbour arrays of all layers, the lowest first. ``vectors`` are unit
    vectors in random order."""
    layers: list[np.ndarray] = []
    for n in reversed(layer_sizes(len(vectors))):
        links = np.full((n, LINKS * (1 if n < len(vectors) else 2)), -1, np.int32)
        done = 0
        while done < n:
            new = np.arange(done, min(n, done + max(1, min(BATCH, done))))
            if done:
                entry = descend(layers, vectors, vectors[new], done)
                around, near = search(links, vectors, vectors[new], entry, BEAM, done)
                # Nodes of one batch can choose each other, the later the earlier.
                mutual = np.where(new[:, None] > new[None, :], vectors[new] @ vectors[new].T, _LOW)
                around = np.concatenate([around, np.where(mutual > _LOW, new[None, :], -1)], 1)
                near = np.concatenate([near, mutual], 1)
                order = np.argsort(-near, axis=1, kind="stable")[:, :BEAM]
                links[new, :LINKS] = diverse(vectors, np.take_along_axis(around, order, 1),
                                             np.take_along_axis(near, order, 1), LINKS)
                _link_back(links, vectors, new)
            done = int(new[-1]) + 1
        layers.insert(0, links)
    return layers


def descend(upper: list[np.ndarray], vectors: np.ndarray, queries: np.ndarray, nodes: int) -> np.ndarray:
    """The nearest node that a greedy walk through the upper layers reaches."""
    entry = np.zeros(len(queries), np.int64)
    for links in reversed(upper):
        entry = search(links, vectors, queries, entry, 1, min(nodes, len(links)))[0][:, 0]
    return entry


def nearest(layers: list[np.ndarray], vectors: np.ndarray, queries: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` nearest nodes found for each query, nearest first; -1 fills up."""
    out = []
    for at in range(0, len(queries), BATCH):
        part = queries[at:at + BATCH]
        entry = descend(layers[1:], vectors, part, len(vectors))
        out.append(search(layers[0], vectors, part, entry, max(BEAM, 2 * count), len(vectors))[0][:, :count])
    return np.concatenate(out) if out else np.zeros((0, count), np.int64)
