"""Linear models for a sample that fits into memory."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def _descend(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, step: float, rounds: int) -> np.ndarray:
    """Nesterov's accelerated gradient descent."""
    at = ahead = start
    for i in range(rounds):
        new = ahead - step * gradient(ahead)
        ahead = new + i / (i + 3) * (new - at)
        at = new
    return at


def _centred(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Rows less their mean, with a constant column; the mean; and the largest curvature of a squared loss."""
    mean = rows.mean(axis=0)
    centred = np.hstack([rows - mean, np.full((len(rows), 1), 0.1, rows.dtype)])
    probe = np.ones(centred.shape[1], rows.dtype)
    for _ in range(20):
        probe = centred.T @ (centred @ probe)
        probe /= np.linalg.norm(probe)
    return centred, mean, 1.1 * float(np.linalg.norm(centred @ probe) ** 2) / len(rows)


def softmax_regression(rows: np.ndarray, classes: np.ndarray, penalty: float = 1e-6, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Weights and offsets, a row for each class, of a multinomial logistic regression on class numbers."""
    centred, mean, curvature = _centred(rows)
    wanted = np.eye(int(classes.max()) + 1, dtype=rows.dtype)[classes]

    def gradient(weights: np.ndarray) -> np.ndarray:
        logits = centred @ weights
        chances = np.exp(logits - logits.max(axis=1, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        return centred.T @ (chances - wanted) / len(rows) + penalty * weights

    found = _descend(gradient, np.zeros((centred.shape[1], wanted.shape[1]), rows.dtype), 2 / curvature, rounds)
    return found[:-1].T, 0.1 * found[-1] - found[:-1].T @ mean


def support_vector_machine(rows: np.ndarray, positive: np.ndarray, penalty: float = 1e-5, rounds: int = 200) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear support vector machine with squared hinge loss."""
    centred, mean, curvature = _centred(rows)
    sign = np.where(positive, 1, -1).astype(rows.dtype)

    def gradient(weights: np.ndarray) -> np.ndarray:
        short = np.maximum(0, 1 - sign * (centred @ weights))
        return -2 * centred.T @ (sign * short) / len(rows) + penalty * weights

    found = _descend(gradient, np.zeros(centred.shape[1], rows.dtype), 1 / (2 * curvature), rounds)
    return found[:-1], float(0.1 * found[-1] - found[:-1] @ mean)


def logistic_regression(rows: np.ndarray, positive: np.ndarray, penalty: float = 0.1, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic regression by Newton's method, for up to some hundred columns."""
    full = np.hstack([rows, np.ones((len(rows), 1))])
    ridge = np.diag(np.r_[np.full(rows.shape[1], penalty), 1e-6])
    weights = np.zeros(full.shape[1])
    for _ in range(rounds):
        chances = 1 / (1 + np.exp(-np.clip(full @ weights, -30, 30)))
        slope = full.T @ (chances - positive) + ridge @ weights
        bend = (full * (chances * (1 - chances) + 1e-9)[:, None]).T @ full + ridge
        weights = weights - np.linalg.solve(bend, slope)
    return weights[:-1], float(weights[-1])
