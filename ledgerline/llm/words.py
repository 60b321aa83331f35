"""Words, shingles and their hashes of many texts at once, as flat numpy arrays.

A word is a run of bytes other than space and the controls 0x09 to 0x0D. Texts
stay UTF-8 bytes throughout: the multi-byte sequences hold none of those bytes,
so words never split a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
SLICE_ROWS = 1000
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C13
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can serve as a bucket."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    up = np.full(length, _BASE, dtype=np.uint64)
    down = np.full(length, pow(_BASE, -1, 2**64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _powers_for(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(21, len(data).bit_length()))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of up to ``SLICE_ROWS`` rows and ``max_bytes`` of text; a longer text has its own."""
    lengths = np.asarray(pc.binary_length(texts).fill_null(0))
    start = total = 0
    for row, length in enumerate(lengths.tolist()):
        if row - start == SLICE_ROWS or (row > start and total + length > max_bytes):
            yield start, row
            start, total = row, 0
        total += length
    if start < len(lengths):
        yield start, len(lengths)


class Words:
    """The words of a slice of texts; a null text has none.

    ``data`` holds the texts' bytes one after the other and ``bounds`` where each
    text begins. ``starts`` and ``ends`` delimit the words in ``data``,
    ``first`` is each text's first word, with the word count as last entry.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False) -> None:
        values = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[values.offset:values.offset + len(values) + 1]
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = raw[bounds[0]:bounds[-1]]
        self.bounds = bounds - bounds[0]
        if fold_case:
            self.data = _FOLDED[self.data]
        inside = ~_IS_SPACE[self.data]
        edges = np.zeros(len(inside) + 1, dtype=bool)
        edges[self.bounds] = True
        before = np.concatenate(([False], inside))
        after = np.concatenate((inside, [False]))
        self.starts = np.flatnonzero(after & (~before | edges))
        self.ends = np.flatnonzero(before & (~after | edges))
        self.first = np.searchsorted(self.starts, self.bounds)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def _sums(self) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _powers_for(self.data)[0][:len(self.data)], out=sums[1:])
        return sums

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span, wherever it stands."""
        return mixed((self._sums[ends] - self._sums[starts]) * _powers_for(self.data)[1][starts])

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.span_hashes(self.starts, self.ends)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words in a text, and each text's first one.

        A text of fewer words has its whole word sequence as its only shingle;
        one without words has none.
        """
        words, counts = self.hashes(), self.counts
        shingles_of = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
        first = np.concatenate(([0], np.cumsum(shingles_of)))
        at = np.arange(first[-1]) + np.repeat(self.first[:-1] - first[:-1], shingles_of)
        left = np.repeat(np.minimum(counts, size), shingles_of)
        out = left.astype(np.uint64)
        for step in range(size):
            there = step < left
            word = words[np.minimum(at + step, max(len(words) - 1, 0))]
            out = np.where(there, (out + word) * _STEP, out)
        return mixed(out), first


def distinct_per_text(hashes: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct hashes of each text."""
    return [np.unique(hashes[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
