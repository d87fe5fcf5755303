"""Turn a classifier's raw output into a probability."""

from __future__ import annotations

import numpy as np


def fit_sigmoid(raw: np.ndarray, label: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve from raw outputs to 0/1 labels (Platt scaling).

    The labels are smoothed towards one half by their class size, so separable
    or one-sided data still give finite values.
    """
    ones, zeros = float((label == 1).sum()), float((label != 1).sum())
    target = np.where(label == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    x = np.column_stack([np.asarray(raw, float), np.ones(len(raw))])
    w = np.array([0.0, np.log((ones + 1) / (zeros + 1))])

    def loss(w):
        z = x @ w
        return np.logaddexp(0, z).sum() - target @ z + 1e-4 * (w @ w)

    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        gradient = x.T @ (p - target) + 2e-4 * w
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 2e-4 * np.eye(2)
        step, size = np.linalg.solve(hessian, gradient), 1.0
        while size > 1e-6 and loss(w - size * step) > loss(w):
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def sigmoid(raw: np.ndarray, curve: tuple[float, float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(curve[0] * np.asarray(raw, float) + curve[1], -500, 500)))
