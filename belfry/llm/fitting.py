"""Utilities for fitting small convex models to a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

# Maps parameters to the loss value and its gradient.
Loss = Callable[[np.ndarray], tuple[float, np.ndarray]]

_MAX_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-5


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit logistic regression weights, regularized towards `prior` by an L2 `penalty`.

    `counts` gives the number of observations each row represents.
    """

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        deviation = weights - prior
        nll = (counts * (np.logaddexp(0, log_odds) - labels * log_odds)).sum()
        gradient = (counts * (logistic(log_odds) - labels)) @ features
        return nll + penalty * (deviation**2).sum() / 2, gradient + penalty * deviation

    return minimize(loss, prior)


def minimize(loss: Loss, parameters: np.ndarray) -> np.ndarray:
    """Minimize a strictly convex `loss` using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
        maxlen=_LBFGS_HISTORY_SIZE
    )
    value, gradient = loss(parameters)
    for _ in range(_MAX_ITERATIONS):
        direction, alphas = -gradient, []
        for step, grad_diff, curvature in reversed(history):
            alphas.append((step * direction).sum() / curvature)
            direction = direction - alphas[-1] * grad_diff
        if history:
            direction = direction * history[-1][2] / (history[-1][1] ** 2).sum()
        for (step, grad_diff, curvature), alpha in zip(
            history, reversed(alphas), strict=True
        ):
            direction = (
                direction + (alpha - (grad_diff * direction).sum() / curvature) * step
            )

        step = direction / max(1.0, np.abs(direction).max() / 2)
        new_value, new_gradient = loss(parameters + step)
        while (
            new_value > value + 1e-4 * (gradient * step).sum()
            and np.abs(step).max() > 1e-9
        ):
            step = step / 2
            new_value, new_gradient = loss(parameters + step)
        if value - new_value <= _TOLERANCE * abs(value):
            break
        grad_diff = new_gradient - gradient
        history.append((step, grad_diff, (step * grad_diff).sum()))
        parameters = parameters + step
        value = new_value
        gradient = new_gradient
    return parameters
