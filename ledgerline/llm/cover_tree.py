"""Nested covers of unit vectors, and the pairs of nodes that can hold near vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

LEAF_ROWS = 64
_CHUNK = 256
_ROUNDING = 1e-7


@dataclass
class Node:
    """A ball that covers ``rows``; its children's balls have at most half its radius."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)

    def depth(self) -> int:
        return 1 + max((child.depth() for child in self.children), default=0)


def distances(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors - centre, axis=1)


def farthest_first(vectors: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` different vectors, each the farthest from those picked before it."""
    picked, gaps = [0], distances(vectors, vectors[0])
    while len(picked) < most and gaps.max() > _ROUNDING:
        picked.append(int(gaps.argmax()))
        gaps = np.minimum(gaps, distances(vectors, vectors[picked[-1]]))
    return vectors[picked]


def _balls(vectors: np.ndarray, rows: np.ndarray, radius: float) -> list[np.ndarray]:
    """Deal rows into balls of that radius; each begins with its centre."""
    least = 1 - radius ** 2 / 2
    centres, count = np.empty((len(rows), vectors.shape[1])), 0
    ball = np.empty(len(rows), dtype=np.int64)
    for at in range(0, len(rows), _CHUNK):
        some = vectors[rows[at:at + _CHUNK]]
        free = np.ones(len(some), dtype=bool)
        if count:
            cosines = some @ centres[:count].T
            nearest = cosines.argmax(axis=1)
            free = cosines[np.arange(len(some)), nearest] < least
            ball[at:at + _CHUNK] = nearest
        among = some @ some.T >= least
        for row in np.flatnonzero(free):
            if free[row]:
                own = free & among[row]
                own[row] = True
                ball[at:at + _CHUNK][own] = count
                centres[count] = some[row]
                free &= ~own
                count += 1
    order = np.argsort(ball, kind="stable")
    return np.split(rows[order], np.cumsum(np.bincount(ball, minlength=count))[:-1])


def cover_tree(vectors: np.ndarray, least_radius: float, rows: np.ndarray | None = None,
               leaf_rows: int = LEAF_ROWS) -> Node:
    """Cover unit vectors level by level, each with half the radius of the one above.

    A node stays a leaf once it has few rows or a radius of at most ``least_radius``.
    """
    rows = np.arange(len(vectors)) if rows is None else rows
    centre = vectors[rows[0]]
    node = Node(rows, centre, float(distances(vectors[rows], centre).max()) if len(rows) > 1 else 0.0)
    if len(rows) > leaf_rows and node.radius > max(least_radius, _ROUNDING):
        node.children = [cover_tree(vectors, least_radius, part, leaf_rows)
                         for part in _balls(vectors, rows, node.radius / 2)]
    return node


def near_rows(one: Node, other: Node, within: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``one``, each time with all rows of some leaves of ``other`` that may lie at most ``within`` apart.

    Walks both trees at once. Of two nodes that may hold near vectors, all children are
    held against each other by the distances of their centres; a pair whose balls lie too
    far apart is left with all that is below it.
    """
    waiting = [(one, other)]
    while waiting:
        a, b = waiting.pop()
        hosts, guests = a.children or [a], b.children or [b]
        centres, radii = np.array([x.centre for x in guests]), np.array([x.radius for x in guests])
        for at in range(0, len(hosts), _CHUNK):
            some = hosts[at:at + _CHUNK]
            reach = np.array([x.radius for x in some])[:, None] + radii + within + _ROUNDING
            near = np.array([x.centre for x in some]) @ centres.T >= 1 - np.minimum(reach, 2) ** 2 / 2 - _ROUNDING ** 2
            for host, met in zip(some, near, strict=True):
                found = [guests[k] for k in np.flatnonzero(met)]
                leaves = [] if host.children else [x.rows for x in found if not x.children]
                if leaves:
                    yield host.rows, np.concatenate(leaves)
                waiting.extend((host, x) for x in found if host.children or x.children)
