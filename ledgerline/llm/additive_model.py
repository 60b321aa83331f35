"""A generalised additive model with pairwise terms, kept as lookup tables."""

from __future__ import annotations

import numpy as np

from ledgerline.llm.logistic import chance

BINS = 32
COARSE = 8
PAIRS = 6
ROUNDS = 120
RATE = 0.2
_SHRINK = 1.0


def _step(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + _SHRINK)


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient**2 / (weight + _SHRINK)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A shallow tree over ordered bins: each bin's step after the best cuts."""
    out = np.full(len(gradient), _step(gradient.sum(), weight.sum()))
    if depth and len(gradient) > 1:
        g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gains = _gain(g, w) + _gain(gradient.sum() - g, weight.sum() - w)
        cut = int(gains.argmax()) + 1
        if gains[cut - 1] > _gain(gradient.sum(), weight.sum()) + 1e-9:
            out[:cut] = _tree(gradient[:cut], weight[:cut], depth - 1)
            out[cut:] = _tree(gradient[cut:], weight[cut:], depth - 1)
    return out


def _grid_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best pair of cuts, one per axis, of a grid of bins, and what it gains."""
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    quarters = []
    for sums in (g, w):
        top, left = sums[:-1, :-1], sums[:-1, -1:]
        above = sums[-1:, :-1]
        quarters.append((top, left - top, above - top, sums[-1, -1] - left - above + top))
    gains = sum(_gain(a, b) for a, b in zip(*quarters, strict=True))
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    steps = [_step(a[row, column], b[row, column]) for a, b in zip(*quarters, strict=True)]
    out = np.empty_like(gradient)
    out[:row + 1, :column + 1], out[:row + 1, column + 1:] = steps[0], steps[1]
    out[row + 1:, :column + 1], out[row + 1:, column + 1:] = steps[2], steps[3]
    return out, float(gains[row, column])


class AdditiveModel:
    """The chance of label 1 as a sum of one table per feature and per chosen pair.

    Trees of a few leaves are boosted on one feature after the other, over and over,
    and added to that feature's table. The pairs that explain most of what is left
    then get tables of their own in the same way.
    """

    def __init__(self, rows: np.ndarray, labels: np.ndarray) -> None:
        cuts = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
        self.edges = [np.unique(column) for column in cuts.T]
        bins, width = self._bins(rows), rows.shape[1]
        self.tables = np.zeros((width, BINS))
        average = (labels.sum() + 0.5) / (len(labels) + 1)
        self.base = float(np.log(average / (1 - average)))
        score = np.full(len(rows), self.base)
        for _ in range(ROUNDS):
            for k in range(width):
                now = chance(score)
                step = RATE * _tree(np.bincount(bins[:, k], labels - now, BINS),
                                    np.bincount(bins[:, k], now * (1 - now), BINS))
                self.tables[k] += step
                score += step[bins[:, k]]
        places = {(a, b): self._cell(bins, a, b) for a in range(width) for b in range(a)}
        gains = {pair: self._grid_step(place, labels, score)[1] for pair, place in places.items()}
        self.pairs = {pair: np.zeros(COARSE * COARSE) for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]}
        for _ in range(ROUNDS // 2):
            for pair, table in self.pairs.items():
                step = RATE * self._grid_step(places[pair], labels, score)[0].ravel()
                table += step
                score += step[places[pair]]

    @staticmethod
    def _grid_step(place: np.ndarray, labels: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, float]:
        now = chance(score)
        shape = (COARSE, COARSE)
        return _grid_tree(np.bincount(place, labels - now, COARSE * COARSE).reshape(shape),
                          np.bincount(place, now * (1 - now), COARSE * COARSE).reshape(shape))

    @staticmethod
    def _cell(bins: np.ndarray, one: int, other: int) -> np.ndarray:
        return bins[:, one] * COARSE // BINS * COARSE + bins[:, other] * COARSE // BINS

    def _bins(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(edges, rows[:, k], side="left")
                                for k, edges in enumerate(self.edges)])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Add up the table entries of each row's bins."""
        bins = self._bins(rows)
        total = self.base + sum(table[bins[:, k]] for k, table in enumerate(self.tables))
        for (one, other), table in self.pairs.items():
            total = total + table[self._cell(bins, one, other)]
        return chance(total)
