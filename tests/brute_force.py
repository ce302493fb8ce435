"""Brute-force reference implementations used to validate the distributed statistics."""

import numpy as np


def compute_pairwise_concordance(labels, scores) -> np.ndarray:
    """Score each pair of default (row) and non-default (column): 1 if concordant, 0.5 if tied, else 0."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    return (np.sign(scores[labels == 1, None] - scores[None, labels == 0]) + 1) / 2


def auc(labels, scores) -> float | None:
    concordance = compute_pairwise_concordance(labels, scores)
    return float(concordance.mean()) if concordance.size else None


def compute_bootstrap_std(differences: np.ndarray) -> float:
    """Return the exact standard deviation of a matrix's mean when rows and columns are resampled with replacement."""
    n_rows, n_cols = differences.shape
    variance = (
        (n_cols - 1) * differences.mean(1).var()
        + (n_rows - 1) * differences.mean(0).var()
        + differences.var()
    )
    return float(np.sqrt(variance / differences.size))


def fit_isotonic_regression(labels, scores) -> dict[float, float]:
    """Return the isotonic fit at each score, using the max-min formula over interval means."""
    unique_scores, score_indices = np.unique(scores, return_inverse=True)
    cum_defaults = np.append(0, np.bincount(score_indices, weights=labels).cumsum())
    cum_counts = np.append(0, np.bincount(score_indices).cumsum())
    return {
        score: max(
            (
                (cum_defaults[i + 1 :] - cum_defaults[start])
                / (cum_counts[i + 1 :] - cum_counts[start])
            ).min()
            for start in range(i + 1)
        )
        for i, score in enumerate(unique_scores)
    }


def add_intercept(features) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), np.asarray(features, dtype=float)])


def fit_logistic_regression(features, labels) -> np.ndarray:
    """Minimise summed log loss plus half the squared weights with Newton's method; the intercept is returned first."""
    design = add_intercept(features)
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        predicted = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (predicted - np.asarray(labels)) + penalty @ weights
        weights -= np.linalg.solve(
            (design.T * (predicted * (1 - predicted))) @ design + penalty, gradient
        )
    return weights


def predict_logistic_probabilities(features, weights) -> np.ndarray:
    return (1 + np.tanh(add_intercept(features) @ weights / 2)) / 2
