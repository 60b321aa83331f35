"""Counts that tell prose from junk, for whole texts or their lines."""

from __future__ import annotations

import numpy as np

from ledgerline.llm.words import Words, mixed

WINDOW_WORDS = 5
SYMBOLS = b"#*$%&|<>"

_LINE_END = 0x0A


def _flags(*ranges: tuple[int, int]) -> np.ndarray:
    flags = np.zeros(256, dtype=bool)
    for low, high in ranges:
        flags[low:high + 1] = True
    return flags


_SYMBOL = _flags(*((x, x) for x in SYMBOLS))
_CLASSES = {
    "symbols": _SYMBOL,
    "capitals": _flags((65, 90)),
    "digits": _flags((48, 57)),
    "stops": _flags((33, 33), (46, 46), (63, 63)),
    "marks": _flags((34, 34), (39, 45), (47, 47), (58, 64), (91, 96), (123, 126)),
    "bars": _flags((124, 124)),
    "shouts": _flags((33, 33)),
}
_CHARACTER_START = ~_flags((0x80, 0xBF))
_SPACE = _flags((0x20, 0x20), (0x09, 0x0D))
FEATURES = (*_CLASSES, "words", "word_length", "repeated")


def count_in(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many flags are set in each span."""
    sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return sums[ends] - sums[starts]


def seen_before(values: np.ndarray, owners: np.ndarray, first_too: bool) -> np.ndarray:
    """Which hashes occur earlier with the same owner; ``first_too``: or later."""
    keys = mixed(owners.astype(np.uint64) + np.uint64(1)) ^ values
    order = np.argsort(keys, kind="stable")
    equal = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), dtype=bool)
    again[order[1:]] = equal
    if first_too:
        again[order[:-1]] |= equal
    return again


class Measures:
    """Counts over a slice of texts and over their lines that hold a word.

    Lines end at line feeds only. ``repeat_words`` marks the words that lie in a run of
    ``WINDOW_WORDS`` words found twice or more in the same text.
    """

    def __init__(self, words: Words) -> None:
        self.words = words
        data, bounds = words.data, words.bounds
        breaks = np.flatnonzero(data == _LINE_END)
        starts = np.unique(np.concatenate((bounds[:-1], breaks + 1)))
        starts = starts[starts < len(data)]
        ends = np.minimum(np.append(starts[1:], len(data)), len(data))
        ends = ends - ((ends > starts) & (data[ends - 1] == _LINE_END) if len(data) else 0)
        used = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
        self.line_starts, self.line_ends = starts[used], ends[used]
        self.first_line = np.searchsorted(self.line_starts, bounds)
        self.line_text = np.searchsorted(bounds, self.line_starts, side="right") - 1
        self.repeated_line = seen_before(words.span_hashes(self.line_starts, self.line_ends), self.line_text, False)
        self.repeat_words = self._repeat_words()

    def _repeat_words(self) -> np.ndarray:
        windows, first = self.words.shingles(WINDOW_WORDS)
        counts = np.diff(first)
        owner = np.repeat(np.arange(len(counts)), counts)
        again = np.flatnonzero(seen_before(windows, owner, True))
        at = again + (self.words.first[:-1] - first[:-1])[owner[again]]
        cover = np.zeros(len(self.words.starts) + WINDOW_WORDS + 1, dtype=np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + WINDOW_WORDS, -1)
        return np.cumsum(cover)[:len(self.words.starts)] > 0

    def per_text(self) -> dict[str, np.ndarray]:
        """Each text's exact counts."""
        words, starts, ends = self.words, self.words.bounds[:-1], self.words.bounds[1:]
        return {
            "n_words": words.counts,
            "word_chars": count_in((_CHARACTER_START & ~_SPACE)[words.data], starts, ends),
            "n_symbols": count_in(_SYMBOL[words.data], starts, ends),
            "n_dup_lines": count_in(self.repeated_line, self.first_line[:-1], self.first_line[1:]),
            "n_repeat_words": count_in(self.repeat_words, words.first[:-1], words.first[1:]),
        }

    def features(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A row of ``FEATURES`` for each span: shares of its characters and words, and its length."""
        words = self.words
        first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
        characters = np.maximum(count_in((_CHARACTER_START & ~_SPACE)[words.data], starts, ends), 1)
        count = np.maximum(last - first, 1)
        columns = [count_in(flags[words.data], starts, ends) / characters for flags in _CLASSES.values()]
        return np.column_stack([*columns, np.log1p(last - first), characters / count,
                                count_in(self.repeat_words, first, last) / count])
