"""Canonical Huffman codes of limited length, with numpy coding of whole id arrays.

A coded array has a checkpoint, the bit where the next id begins, every
``STRIDE`` ids. Decoding looks up ``limit`` bits at a time in a table and works on
all stretches between checkpoints side by side.
"""

from __future__ import annotations

import numpy as np

MOST_BITS = 16
STRIDE = 64


def code_lengths(counts: np.ndarray, limit: int = MOST_BITS) -> np.ndarray:
    """The best code length of each symbol, at most ``limit`` bits; 0 where the count is 0.

    Package-merge: each level offers all symbols and the pairs of the level below, by
    weight. A symbol's length is the number of levels that take it.
    """
    lengths = np.zeros(len(counts), dtype=np.int64)
    used = np.flatnonzero(counts)
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols don't fit into codes of {limit} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    symbols = counts[used].astype(np.float64)
    offers, levels = symbols, [np.ones(len(symbols), dtype=bool)]
    for _ in range(limit - 1):
        pairs = offers[:len(offers) // 2 * 2].reshape(-1, 2).sum(axis=1)
        offers = np.concatenate([symbols, pairs])
        order = np.argsort(offers, kind="stable")
        offers = offers[order]
        levels.append(order < len(symbols))
    taken = 2 * len(symbols) - 2
    for is_symbol in reversed(levels):
        own = int(is_symbol[:taken].sum())
        lengths[used[:own]] += 1
        taken = 2 * (taken - own)
    return lengths


class Codebook:
    """Canonical codes: by length, then by symbol, they count upwards."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = np.asarray(lengths, dtype=np.int64)
        self.limit = max(1, int(self.lengths.max(initial=0)))
        ordered = np.flatnonzero(self.lengths)
        ordered = ordered[np.argsort(self.lengths[ordered], kind="stable")]
        spans = 1 << (self.limit - self.lengths[ordered])
        starts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(self.lengths), dtype=np.int64)
        self.codes[ordered] = starts >> (self.limit - self.lengths[ordered])
        self.symbol_at = np.zeros(1 << self.limit, dtype=np.uint32)
        self.symbol_at[:spans.sum()] = np.repeat(ordered, spans)
        self.length_at = np.maximum(self.lengths[self.symbol_at], 1)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The packed codes, first bit highest, and the checkpoints."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        first_byte = starts >> 3
        width = (self.limit + 7 + 7) // 8
        window = self.codes[ids] << (width * 8 - lengths - (starts & 7))
        size = (int(ends[-1]) + 7) // 8 if len(ids) else 0
        packed = np.zeros(size + width)
        for byte in range(width):
            part = (window >> (8 * (width - 1 - byte))) & 0xFF
            packed += np.bincount(first_byte + byte, part, size + width)
        return packed[:size].astype(np.uint8).tobytes(), starts[::STRIDE]

    def decode(self, packed: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """The first ``count`` ids of the packed codes."""
        width = (self.limit + 7 + 7) // 8
        data = np.frombuffer(packed + bytes(STRIDE * self.limit // 8 + width + 1), dtype=np.uint8).astype(np.int64)
        at = np.array(checkpoints, dtype=np.int64)
        out = np.empty((len(at), STRIDE), dtype=np.uint32)
        for step in range(STRIDE):
            first_byte = at >> 3
            window = data[first_byte]
            for byte in range(1, width):
                window = (window << 8) | data[first_byte + byte]
            prefix = (window >> (width * 8 - self.limit - (at & 7))) & ((1 << self.limit) - 1)
            out[:, step] = self.symbol_at[prefix]
            at += self.length_at[prefix]
        return out.reshape(-1)[:count]
