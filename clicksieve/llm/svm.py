"""Linear SVM training and probability calibration on a bounded sample of examples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_MAX_NEWTON_STEPS = 200


def fit_svm(features: np.ndarray, signed_labels: np.ndarray, cost: float) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by Newton's method (Keerthi and DeCoste, 2005)."""

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + cost
            * np.square(np.maximum(1 - signed_labels * (features @ weights), 0)).sum()
        )

    def newton_step(weights: np.ndarray) -> np.ndarray:
        # Update the sums in small batches, using only the examples that enter or leave the margin.
        active_delta = (signed_labels * (features @ weights) < 1) - active
        active[:] += active_delta
        for rows in np.array_split(
            np.flatnonzero(active_delta), 1 + np.count_nonzero(active_delta) // 512
        ):
            signed_features = features[rows].T * active_delta[rows]
            hessian[:] += signed_features @ features[rows]
            rhs[:] += signed_features @ signed_labels[rows]
        return np.linalg.solve(hessian, rhs) - weights

    active = np.zeros(len(signed_labels))
    rhs = np.zeros(features.shape[1])
    hessian = np.eye(features.shape[1]) / cost
    return _minimize_newton(loss, newton_step, np.zeros(features.shape[1]))


def fit_platt_scaling(
    scores: np.ndarray, labels: np.ndarray, prior: float
) -> np.ndarray:
    """Return the Platt scaling slope and intercept, with classes reweighted to match ``prior``."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    prior_params = np.array([0, np.log(prior / (1 - prior))])
    if not (n_positive and n_negative and np.ptp(scores)):
        return prior_params
    inputs = np.stack([scores, np.ones(len(scores))], axis=1)
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    sample_weights = np.where(labels, prior / n_positive, (1 - prior) / n_negative)

    def loss(params: np.ndarray) -> float:
        return sample_weights @ (
            np.logaddexp(0, inputs @ params) - targets * (inputs @ params)
        )

    def newton_step(params: np.ndarray) -> np.ndarray:
        probs = sigmoid(inputs @ params)
        hessian = inputs.T * (
            sample_weights * probs * (1 - probs)
        ) @ inputs + 1e-12 * np.eye(2)
        return np.linalg.solve(hessian, inputs.T @ (sample_weights * (targets - probs)))

    return _minimize_newton(loss, newton_step, prior_params)


def _minimize_newton(
    loss: Callable[[np.ndarray], float],
    newton_step: Callable[[np.ndarray], np.ndarray],
    params: np.ndarray,
) -> np.ndarray:
    """Minimise a convex loss using Newton's method with a backtracking line search."""
    for _ in range(_MAX_NEWTON_STEPS):
        previous_loss = loss(params)
        step = newton_step(params)
        while loss(params + step) > previous_loss:
            step /= 2
        params = params + step
        if loss(params) >= previous_loss * (1 - 1e-7):
            return params
    raise RuntimeError(f"the fit did not settle in {_MAX_NEWTON_STEPS} steps")


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
