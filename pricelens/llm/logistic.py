"""Logistic regression on a small, bounded sample of rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _loss(x: np.ndarray, labels: np.ndarray, penalty: np.ndarray, weights: np.ndarray) -> float:
    margin = x @ weights
    return float((np.logaddexp(0, margin) - labels * margin).sum() + (penalty * weights**2).sum() / 2)


@dataclass(frozen=True)
class Logistic:
    """Weights on standardised features, and a constant."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    constant: float

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 25) -> Logistic:
        """Newton's method with a ridge penalty. Rows of one class, or none at all, give
        their smoothed share as a constant score."""
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        width = features.shape[1]
        mean, scale = (features.mean(axis=0), features.std(axis=0)) if len(features) else (np.zeros(width), np.ones(width))
        scale = np.where(scale > 1e-9, scale, 1.0)
        out = np.zeros(width + 1)
        out[-1] = np.log(share / (1 - share))
        if 0 < labels.sum() < len(labels):
            x = np.column_stack([(features - mean) / scale, np.ones(len(features))])
            penalty = np.full(width + 1, ridge)
            penalty[-1] = 1e-6
            loss = _loss(x, labels, penalty, out)
            for _ in range(steps):
                p = sigmoid(x @ out)
                slope = x.T @ (p - labels) + penalty * out
                step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty), slope)
                while (after := _loss(x, labels, penalty, out - step)) > loss and np.abs(step).max() > 1e-4:
                    step = step / 2  # Newton's step can overshoot where classes part cleanly
                out, loss = out - step, after
                if np.abs(step).max() < 1e-4:
                    break
        return cls(mean, scale, out[:-1], float(out[-1]))

    def margin(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.scale @ self.weights + self.constant
