"""Fit small linear models deterministically on a bounded sample, using Newton's method."""

from collections.abc import Callable

import numpy as np

# Maps signed margins to the loss and its first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

_TOLERANCE = 1e-5
_BIAS_PENALTY = 0.01


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss and return its weights and bias."""

    def squared_hinge(margins: np.ndarray):
        slack = np.maximum(1 - margins, 0)
        return slack**2, -2 * slack, 2.0 * (slack > 0)

    return _minimize(squared_hinge, features, labels, cost)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized logistic regression and return its weights and bias."""

    def log_loss(margins: np.ndarray):
        error_prob = sigmoid(-margins)
        return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)

    return _minimize(log_loss, features, labels, cost)


def _minimize(
    loss: Loss, features: np.ndarray, labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Minimize ``cost`` times the total loss, plus an L2 penalty of half the squared weights."""
    signs = np.where(labels, 1, -1).astype(features.dtype)
    signed_features = np.column_stack([features, np.ones_like(signs)])
    signed_features *= signs[:, None]
    penalty = np.append(np.ones(features.shape[1]), _BIAS_PENALTY)

    def objective(weights: np.ndarray) -> float:
        margins = signed_features @ weights.astype(signed_features.dtype)
        return cost * loss(margins)[0].sum(dtype=np.float64) + penalty @ weights**2 / 2

    weights = np.zeros(len(penalty))
    while True:
        _, slope, curvature = loss(
            signed_features @ weights.astype(signed_features.dtype)
        )
        hessian_factor = signed_features[curvature > 0]
        hessian_factor *= np.sqrt(curvature[curvature > 0])[:, None]
        gradient = cost * (slope @ signed_features) + penalty * weights
        step = np.linalg.solve(
            cost * (hessian_factor.T @ hessian_factor) + np.diag(penalty), gradient
        )
        prev_objective = objective(weights)
        while (new_objective := objective(weights - step)) > prev_objective:
            step /= 2
        weights -= step
        if prev_objective - new_objective <= _TOLERANCE * prev_objective:
            return weights[:-1], float(weights[-1])
