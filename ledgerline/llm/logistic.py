"""Logistic regression on the driver, for bounded training samples."""

from __future__ import annotations

import numpy as np


def fit_logistic(rows: np.ndarray, labels: np.ndarray, penalty: float = 1e-5, steps: int = 300) -> np.ndarray:
    """Weights, with the intercept as last row, for each column of 0/1 ``labels``.

    Accelerated gradient descent with the step that the rows' lengths allow.
    """
    rows = np.column_stack([rows, np.ones(len(rows))]).astype(np.float64)
    weights = np.zeros((rows.shape[1], labels.shape[1]))
    ahead = weights
    step = 1 / (0.25 * np.linalg.norm(rows.T @ rows / len(rows), 2) + penalty)
    for turn in range(steps):
        gradient = rows.T @ (chance(rows @ ahead) - labels) / len(rows) + penalty * ahead
        last, weights = weights, ahead - step * gradient
        ahead = weights + turn / (turn + 3) * (weights - last)
    return weights


def chance(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -50, 50)))
