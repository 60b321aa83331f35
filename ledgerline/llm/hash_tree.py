"""Hash trees of ``FANOUT`` children a node, stored in blocks of a few levels.

A block holds all nodes above a run of up to ``FANOUT ** height`` leaves as one binary
value, in van Emde Boas order: the levels are split at half height, the upper half
comes first, then each lower subtree, and every part is laid out the same way. Nodes
that are used together so lie near each other at any scale of memory, and a node's
place follows from its level and number alone. The root comes first.

Hashes are SHA-256 as 64 bytes of lower-case hex text. Only a tree's last node on a
level can have fewer children than ``FANOUT``.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np

FANOUT = 16
NODE = np.dtype("V64")


def levels_above(leaves: int) -> int:
    """How often the leaves have to be hashed together until one node remains."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FANOUT), levels + 1
    return levels


def tree_size(leaves: np.ndarray | int, height: int) -> np.ndarray | int:
    """The number of nodes on the leaf level and ``height`` levels above it."""
    return sum(-(-leaves // FANOUT**level) for level in range(height + 1))


def node_places(level: int, numbers: np.ndarray, leaves: np.ndarray | int, height: int) -> np.ndarray:
    """Where the nodes with these numbers on a level (0: leaves) stand in their block."""
    if height == 0:
        return np.zeros_like(numbers)
    low = (height - 1) // 2
    above = -(-leaves // FANOUT ** (low + 1))
    if level > low:
        return node_places(level - low - 1, numbers, above, height - low - 1)
    subtree, inside = np.divmod(numbers, FANOUT ** (low - level))
    own_leaves = np.minimum(FANOUT**low, leaves - subtree * FANOUT**low)
    return (tree_size(above, height - low - 1) + subtree * tree_size(FANOUT**low, low)
            + node_places(level, inside, own_leaves, low))


class Block:
    """A tree over ``leaves`` hashes, ``height`` levels high."""

    def __init__(self, nodes: np.ndarray, leaves: int, height: int) -> None:
        self.nodes, self.leaves, self.height = nodes, leaves, height

    @classmethod
    def build(cls, hashes: list[bytes], height: int) -> Block:
        """Hash each run of ``FANOUT`` nodes into their parent, level by level."""
        block = cls(np.zeros(tree_size(len(hashes), height), dtype=NODE), len(hashes), height)
        nodes = b"".join(hashes)
        run = FANOUT * NODE.itemsize
        for level in range(height + 1):
            if level:
                nodes = b"".join(sha256(nodes[at:at + run]).hexdigest().encode() for at in range(0, len(nodes), run))
            row = np.frombuffer(nodes, dtype=NODE)
            block.nodes[node_places(level, np.arange(len(row)), block.leaves, height)] = row
        return block

    def family(self, level: int, number: int) -> bytes:
        """The hashes of a node and its siblings, in order."""
        first = number - number % FANOUT
        width = -(-self.leaves // FANOUT**level)
        numbers = np.arange(first, min(first + FANOUT, width))
        return self.nodes[node_places(level, numbers, self.leaves, self.height)].tobytes()

    def path(self, number: int, first_level: int = 0) -> list[tuple[int, bytes]]:
        """A leaf's way up from a level: each ancestor's place among its siblings, and their hashes."""
        return [(number // FANOUT**level % FANOUT, self.family(level, number // FANOUT**level))
                for level in range(first_level, self.height)]


def siblings(path: list[tuple[int, bytes]]) -> bytes:
    """The hashes beside each node of a path, from the leaf to the root."""
    size = NODE.itemsize
    return b"".join(family[:place * size] + family[(place + 1) * size:] for place, family in path)


def folded(node: bytes, path: list[tuple[int, bytes]]) -> bytes:
    """The root that follows from a node and the siblings on its path."""
    size = NODE.itemsize
    for place, family in path:
        node = sha256(family[:place * size] + node + family[(place + 1) * size:]).hexdigest().encode()
    return node
