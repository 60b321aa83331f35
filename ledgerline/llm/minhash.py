"""One-permutation MinHash signatures and their band keys."""

from __future__ import annotations

import numpy as np

from ledgerline.llm.words import mixed

BINS = 128
BANDS = 32

_EDGES = (np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1))
_DONORS = np.argsort(np.random.default_rng(5).random((BINS, BINS)), axis=1)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least hash in each of the equal ranges that divide the hash space.

    ``hashes`` are sorted, distinct and not empty. A range without a hash takes
    over the value of the first filled range in its own fixed random order, so
    that two sets agree there as often as they overlap.
    """
    at = np.searchsorted(hashes, _EDGES)
    filled = np.diff(np.append(at, len(hashes))) > 0
    if not filled.all():
        empty = np.flatnonzero(~filled)
        donors = _DONORS[empty]
        at[empty] = at[donors[np.arange(len(empty)), filled[donors].argmax(axis=1)]]
    return hashes[at]


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One key for each band of a signature; sets that agree in a whole band share its key."""
    rows = BINS // BANDS
    bands = signatures.reshape(len(signatures), BANDS, rows)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for row in range(rows):
        keys = mixed(keys * np.uint64(0xD6E8FEB86659FD93) + bands[:, :, row])
    return keys
