"""Cumulative-link (proportional odds) regression on sparse binary features.

All grades share one weight vector, and ordered thresholds divide the score into grades:
``P(grade > k) = sigmoid(score - thresholds[k])``.
"""

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np

_LBFGS_HISTORY_SIZE = 8
_TOLERANCE = 1e-6
_NEW_FEATURES_PER_ROUND = 300
_STEPS_PER_ROUND = 50

# Process entries in blocks of this size to avoid materialising a 64-bit copy of the whole array.
_BLOCK_ENTRIES = 1 << 16


def fit_ordinal(
    rows: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    l1: float,
    l2: float,
    max_rounds: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximise the penalised likelihood.

    The input is in coordinate (COO) format: sample ``rows[i]`` has feature ``features[i]``. ``labels`` must include
    every value from 0 to its maximum, which must be at least 1.

    The L1 penalty keeps nearly all weights at zero, so each round fits only an active set: the features with nonzero
    weights plus those with the largest gradients. Fitting stops early once no inactive feature's gradient magnitude
    exceeds the penalty.
    """
    counts = _count_features(features, int(features.max()) + 1)
    weights = np.zeros(len(counts))
    thresholds = np.arange(labels.max(), dtype=float)
    for _ in range(max_rounds):
        scores = _sum_by_key(rows, len(labels), weights, features)
        score_grad = negative_log_likelihood(scores, thresholds, labels)[1]
        abs_grad = np.abs(
            _sum_by_key(features, len(counts), score_grad - score_grad.mean(), rows)
        )
        violation = (abs_grad - l1) * _step_sizes(counts, len(labels))
        candidates = np.flatnonzero((weights == 0) & (violation > 0))
        is_active = weights != 0
        is_active[
            candidates[np.argsort(-violation[candidates])[:_NEW_FEATURES_PER_ROUND]]
        ] = True
        entry_mask = is_active[features]
        active_data = (
            rows[entry_mask],
            (np.cumsum(is_active, dtype=np.int32) - 1)[features[entry_mask]],
            labels,
        )
        weights[is_active], thresholds = _refit(
            *active_data, weights[is_active], thresholds, l1, l2
        )
        if not len(candidates):
            break
    return weights, thresholds


def _iter_blocks(entries: np.ndarray) -> Iterator[np.ndarray]:
    return (
        entries[i : i + _BLOCK_ENTRIES].astype(np.intp)
        for i in range(0, len(entries), _BLOCK_ENTRIES)
    )


def _sum_by_key(
    keys: np.ndarray, n_keys: int, values: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Sum ``values[indices[i]]`` grouped by ``keys[i]``, returning an array of length ``n_keys``."""
    sums = np.zeros(n_keys)
    for key_block, index_block in zip(_iter_blocks(keys), _iter_blocks(indices)):
        np.add.at(sums, key_block, values[index_block])
    return sums


def _count_features(features: np.ndarray, n_features: int) -> np.ndarray:
    return _sum_by_key(features, n_features, np.ones(n_features), features)


def _step_sizes(counts: np.ndarray, n_samples: int) -> np.ndarray:
    return (counts * (1 - counts / n_samples) + 10) ** -0.5


def _refit(
    rows: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    init_weights: np.ndarray,
    init_thresholds: np.ndarray,
    l1: float,
    l2: float,
) -> tuple[np.ndarray, np.ndarray]:
    n_thresholds = len(init_thresholds)
    n_features = len(init_weights)
    # Centring and scaling the features leaves the optimum unchanged but lets the optimiser take much larger steps.
    counts = _count_features(features, n_features)
    means = counts / len(labels)
    scale = np.append(
        np.full(n_thresholds, len(labels) ** -0.5), _step_sizes(counts, len(labels))
    )

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the weights, thresholds and gaps.

        Thresholds are parameterised as the first threshold plus positive gaps, which keeps them ordered.
        """
        values = params * scale
        gaps = np.exp(np.clip(values[1:n_thresholds], -30, 30))
        return (
            values[n_thresholds:],
            values[0] + means @ values[n_thresholds:] + np.append(0, np.cumsum(gaps)),
            gaps,
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds, gaps = unpack(params)
        scores = _sum_by_key(rows, len(labels), weights, features)
        loss, score_grad, threshold_grad = negative_log_likelihood(
            scores, thresholds, labels
        )
        threshold_param_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, gaps
        )
        weight_grad = (
            _sum_by_key(features, n_features, score_grad, rows)
            + threshold_param_grad[0] * means
            + l2 * weights
        )
        return (
            loss + l2 * weights @ weights / 2,
            np.append(threshold_param_grad, weight_grad) * scale,
        )

    init_params = [
        init_thresholds[0] - means @ init_weights,
        *np.log(np.diff(init_thresholds)),
        *init_weights,
    ] / scale
    penalties = np.append(np.zeros(n_thresholds), np.full(n_features, l1)) * scale
    return unpack(_minimise_owlqn(objective, penalties, init_params))[:2]


def negative_log_likelihood(
    scores: np.ndarray, thresholds: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the loss and its gradients with respect to the scores and the thresholds."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower_margin = scores - bounds[labels]
    upper_margin = bounds[labels + 1] - scores
    # P(label) = sigmoid(lower_margin) * sigmoid(upper_margin) * (1 - exp(-gap)) avoids catastrophic cancellation.
    gap_factor = -np.expm1(-np.diff(bounds))[labels]
    loss = (
        np.logaddexp(0, -lower_margin)
        + np.logaddexp(0, -upper_margin)
        - np.log(gap_factor)
    )
    lower_grad = np.exp(-np.logaddexp(0, lower_margin)) + (1 - gap_factor) / gap_factor
    upper_grad = -np.exp(-np.logaddexp(0, upper_margin)) - (1 - gap_factor) / gap_factor
    threshold_grad = (
        np.bincount(labels, lower_grad)[1:] + np.bincount(labels, upper_grad)[:-1]
    )
    return loss.sum(), -(lower_grad + upper_grad), threshold_grad


def _minimise_owlqn(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    penalties: np.ndarray,
    params: np.ndarray,
) -> np.ndarray:
    """Minimise ``objective(x) + penalties @ abs(x)``, starting from ``params``.

    Uses orthant-wise L-BFGS (OWL-QN; Andrew and Gao, 2007) for at most ``_STEPS_PER_ROUND`` iterations.
    """
    smooth_loss, gradient = objective(params)
    loss = smooth_loss + penalties @ np.abs(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_STEPS_PER_ROUND):
        grad_at_zero = np.sign(gradient) * np.maximum(np.abs(gradient) - penalties, 0)
        pseudo_grad = np.where(
            params == 0, grad_at_zero, gradient + penalties * np.sign(params)
        )
        orthant = np.where(params == 0, -np.sign(pseudo_grad), np.sign(params))
        direction = -_apply_inverse_hessian(history, pseudo_grad)
        direction[(params == 0) & (direction * pseudo_grad >= 0)] = 0
        for step_size in 0.5 ** np.arange(30):
            trial = params + step_size * direction
            trial[(trial * orthant <= 0) & (penalties > 0)] = 0
            smooth_loss, trial_gradient = objective(trial)
            improvement = loss - smooth_loss - penalties @ np.abs(trial)
            if improvement > max(1e-4 * pseudo_grad @ (params - trial), 0):
                break
        else:
            break
        step = trial - params
        grad_diff = np.where(trial == params, 0, trial_gradient - gradient)
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        params = trial
        loss = loss - improvement
        gradient = trial_gradient
        if improvement < _TOLERANCE * loss:
            break
    return params


def _apply_inverse_hessian(
    history: deque[tuple[np.ndarray, np.ndarray]], vector: np.ndarray
) -> np.ndarray:
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector
