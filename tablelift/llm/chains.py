"""Classifier chains of sparse logistic regressions (Read et al., 2011).

Each classifier predicts one category from the features and the probabilities output by earlier
classifiers in the chain. Training uses out-of-fold probabilities to avoid label leakage, so later
classifiers weight them according to how reliable they are on unseen texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from tablelift.llm.training import SparseRows, sigmoid


@dataclass(frozen=True)
class LogisticLearner:
    """Elastic-net logistic regression, fitted with accelerated proximal gradient descent."""

    l1: float = 0.03
    l2: float = 0.01
    max_steps: int = 400
    tolerance: float = 1e-3

    def fit(self, features: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return one weight per feature, then the intercept, which has no L1 penalty."""
        features, labels, counts = _deduplicate_examples(
            features.with_column(1.0), labels
        )
        l1_penalty = np.append(np.full(features.width - 1, self.l1), 0)
        squared_sums = replace(features, values=features.values**2).transposed_times(
            counts
        )
        curvature = squared_sums / 4 + self.l2

        def compute_loss(weights: np.ndarray, logits: np.ndarray) -> float:
            log_loss = (counts * (np.logaddexp(0, logits) - labels * logits)).sum()
            return log_loss + self.l2 / 2 * weights @ weights

        weights = lookahead = np.zeros(features.width)
        step_scale, momentum = 1.0, 0
        for _ in range(self.max_steps):
            logits = features.times(lookahead)
            loss = compute_loss(lookahead, logits)
            gradient = (
                features.transposed_times(counts * (sigmoid(logits) - labels))
                + self.l2 * lookahead
            )
            while True:
                step_sizes = step_scale / curvature
                candidate = lookahead - step_sizes * gradient
                candidate -= np.clip(
                    candidate, -step_sizes * l1_penalty, step_sizes * l1_penalty
                )
                step = candidate - lookahead
                loss_bound = loss + gradient @ step + step @ (step / step_sizes) / 2
                if (
                    compute_loss(candidate, features.times(candidate))
                    <= loss_bound + 1e-9
                ):
                    break
                step_scale /= 2
            delta = candidate - weights
            momentum = momentum + 1 if (step / step_sizes) @ delta > 0 else 0
            weights, lookahead, step_scale = (
                candidate,
                candidate + momentum / (momentum + 3) * delta,
                step_scale * 1.2,
            )
            if np.abs(delta).max() < self.tolerance:
                break
        return weights


@dataclass(frozen=True)
class ClassifierChain:
    """A weight vector per category, ordered as features, earlier categories, then intercept."""

    links: tuple[np.ndarray, ...]

    @classmethod
    def fit(
        cls,
        features: SparseRows,
        labels: np.ndarray,
        n_folds: int,
        learner: LogisticLearner,
    ) -> ClassifierChain:
        """Fit the chain on one label column per category. NaN marks a missing label."""
        classifiers = []
        for position, category_labels in enumerate(labels.T, 1):
            classifiers.append(
                _fit_classifier(
                    features, category_labels, np.full(len(features), True), learner
                )
            )
            if position < labels.shape[1]:
                features = features.with_column(
                    predict_out_of_fold(features, category_labels, n_folds, learner)
                )
        return cls(tuple(classifiers))

    def predict(self, features: SparseRows) -> np.ndarray:
        """Return predicted probabilities with one column per category."""
        probabilities = []
        for weights in self.links:
            probabilities.append(_predict_probabilities(features, weights))
            features = features.with_column(probabilities[-1])
        return np.column_stack(probabilities)


def predict_out_of_fold(
    features: SparseRows, labels: np.ndarray, n_folds: int, learner: LogisticLearner
) -> np.ndarray:
    """Predict each row's probability with a model fitted on the other folds."""
    fold_ids = np.arange(len(features)) % n_folds
    probabilities = np.empty(len(features))
    for fold in range(n_folds):
        holdout_idx = np.flatnonzero(fold_ids == fold)
        weights = _fit_classifier(features, labels, fold_ids != fold, learner)
        probabilities[holdout_idx] = _predict_probabilities(
            features.take(holdout_idx), weights
        )
    return probabilities


def _deduplicate_examples(
    features: SparseRows, labels: np.ndarray
) -> tuple[SparseRows, np.ndarray, np.ndarray]:
    """Return distinct examples and their counts. Duplicates are common: most rows are all zero."""
    projection = (
        features.times(np.random.default_rng(0).random(features.width)) + labels
    )
    _, first_idx, counts = np.unique(projection, return_index=True, return_counts=True)
    return features.take(first_idx), labels[first_idx], counts


def _fit_classifier(
    features: SparseRows,
    labels: np.ndarray,
    train_mask: np.ndarray,
    learner: LogisticLearner,
) -> np.ndarray:
    """Fit on the labeled rows in `train_mask`. With no positives, the model always predicts 0."""
    train_idx = np.flatnonzero(train_mask & ~np.isnan(labels))
    if not labels[train_idx].any():
        return np.append(np.zeros(features.width), -math.inf)
    return learner.fit(features.take(train_idx), labels[train_idx])


def _predict_probabilities(features: SparseRows, weights: np.ndarray) -> np.ndarray:
    return sigmoid(features.times(weights) + weights[-1])
