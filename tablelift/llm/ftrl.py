"""Sparse multinomial logistic regression trained with FTRL-Proximal, and temperature scaling.

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013), and Guo et al., "On
Calibration of Modern Neural Networks" (2017).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tablelift.llm.training import SparseRows


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with per-coordinate learning rates and elastic-net penalties."""

    rate: float = 1.0
    rate_offset: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3
    batch_rows: int = 32

    def fit(
        self,
        features: SparseRows,
        labels: np.ndarray,
        n_classes: int,
        among: np.ndarray | None = None,
    ) -> np.ndarray:
        """Fit one row of weights per class, using all rows or only the row indices in `among`.

        Weights whose accumulated gradient is within the L1 threshold are exactly zero.
        """
        z, grad_sq_sum = np.zeros((2, n_classes, features.width), np.float32)
        rng, among = np.random.default_rng(0), (
            np.arange(len(features)) if among is None else among
        )
        order = np.concatenate([rng.permutation(among) for _ in range(self.epochs)])
        for start in range(0, len(order), self.batch_rows):
            batch_indices = order[start : start + self.batch_rows]
            active_columns, batch = features.take(batch_indices).compact()
            batch_z = z[:, active_columns]
            batch_sq_sum = grad_sq_sum[:, active_columns]
            weights = self._leader(batch_z, batch_sq_sum)
            errors = softmax(compute_logits(batch, weights))
            errors[np.arange(len(batch_indices)), labels[batch_indices]] -= 1
            gradient = np.stack([batch.transposed_times(error) for error in errors.T])
            grad_sq_sum[:, active_columns] = updated_sq_sum = batch_sq_sum + gradient**2
            sigma = (np.sqrt(updated_sq_sum) - np.sqrt(batch_sq_sum)) / self.rate
            z[:, active_columns] = batch_z + gradient - sigma * weights
        return self._leader(z, grad_sq_sum)

    def _leader(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        denominator = (self.rate_offset + np.sqrt(grad_sq_sum)) / self.rate + self.l2
        return (np.clip(z, -self.l1, self.l1) - z) / denominator


def compute_logits(features: SparseRows, weights: np.ndarray) -> np.ndarray:
    """Return the logit for each row and class."""
    return np.stack(
        [features.times(class_weights) for class_weights in weights], axis=1
    ).astype(float)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out rows, or 1 if there are none.

    Label smoothing with a total weight of about one row keeps perfect predictions from driving the
    temperature to zero.
    """
    if not len(logits):
        return 1.0
    smoothing = 1 / (len(logits) + 2)
    target = (1 - smoothing) * logits[
        np.arange(len(logits)), labels
    ].mean() + smoothing * logits.mean()
    # The loss is minimal where the expected logit equals the target. The expected logit decreases
    # with temperature, so bisection finds that point.
    low, high = 1e-3, 1e3
    while high / low > 1.001:
        middle = math.sqrt(low * high)
        expected = (softmax(logits / middle) * logits).sum(axis=1).mean()
        low, high = (middle, high) if expected > target else (low, middle)
    return low
