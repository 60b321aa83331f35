"""A minimal perfect hash over a fixed set of byte strings."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from xxhash import xxh3_64_intdigest

KEYS_PER_BUCKET = 2


class PerfectHash:
    """Give each of ``n`` distinct keys its own number from 0 to ``n`` - 1.

    A first hash picks a bucket. Buckets of several keys, the largest first, get the
    first seed that hashes all their keys to free places; a bucket of one key gets a
    free place directly, stored as a negative seed. ``find`` compares the key at the
    place, so unknown strings aren't mistaken for known ones.
    """

    def __init__(self, keys: list[bytes]) -> None:
        size = len(keys)
        self.seeds = [0] * max(1, size // KEYS_PER_BUCKET)
        self.keys: list[bytes | None] = [None] * size
        buckets = defaultdict(list)
        for key in keys:
            buckets[xxh3_64_intdigest(key) % len(self.seeds)].append(key)
        taken = np.zeros(size, dtype=bool)
        alone = []
        for bucket, own in sorted(buckets.items(), key=lambda x: -len(x[1])):
            if len(own) == 1:
                alone.append((bucket, own[0]))
                continue
            seed = 1
            while True:
                places = {xxh3_64_intdigest(key, seed) % size for key in own}
                if len(places) == len(own) and not any(taken[place] for place in places):
                    break
                seed += 1
            self.seeds[bucket] = seed
            for key in own:
                place = xxh3_64_intdigest(key, seed) % size
                taken[place], self.keys[place] = True, key
        for (bucket, key), place in zip(alone, np.flatnonzero(~taken).tolist(), strict=True):
            self.seeds[bucket], self.keys[place] = -place - 1, key

    def find(self, key: bytes) -> int | None:
        """The key's number, or None for a string that isn't among the keys."""
        if not self.keys:
            return None
        seed = self.seeds[xxh3_64_intdigest(key) % len(self.seeds)]
        place = -seed - 1 if seed < 0 else xxh3_64_intdigest(key, seed) % len(self.keys)
        return place if self.keys[place] == key else None
