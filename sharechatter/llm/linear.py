"""In-memory solvers for a bounded sample: a linear support vector machine, and Platt scaling for its margins."""

from __future__ import annotations

import warnings

import numpy as np

_MAX_EPOCHS = 30
_MARGIN_TOLERANCE = 0.05
_MAX_SIGMOID_STEPS = 100


def fit_linear_svm(
    rows: list[tuple[np.ndarray, np.ndarray]],
    is_positive: np.ndarray,
    features: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias that minimise L2-regularised hinge loss on sparse rows of (unique indices, values).

    Uses dual coordinate descent: each row's multiplier is optimised in turn within [0, ``cost``], with the others fixed.
    The bias is the weight of a constant feature. If the margins have not converged after 30 epochs, as can happen
    with a high cost and contradictory labels, this warns and returns the current weights.
    """
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    squared_norms = [float(values @ values) + 1.0 for _, values in rows]
    weights = np.zeros(features, np.float32)
    bias = 0.0
    multipliers = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_margin_change = 0.0
        for i in rng.permutation(len(rows)).tolist():
            indices, values = rows[i]
            gradient = signs[i] * (float(weights.take(indices) @ values) + bias) - 1.0
            step = (
                min(max(multipliers[i] - gradient / squared_norms[i], 0.0), cost)
                - multipliers[i]
            )
            if step:
                multipliers[i] += step
                weights[indices] += step * signs[i] * values
                bias += step * signs[i]
                max_margin_change = max(max_margin_change, abs(step) * squared_norms[i])
        if max_margin_change < _MARGIN_TOLERANCE:
            return weights, bias
    warnings.warn(
        f"The hinge loss has not settled after {_MAX_EPOCHS} passes; try a lower cost.",
        stacklevel=2,
    )
    return weights, bias


def fit_platt_scaling(
    margins: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log odds. Smoothed targets keep them finite on separable data."""
    targets = np.where(
        is_positive,
        (is_positive.sum() + 1) / (is_positive.sum() + 2),
        1 / ((~is_positive).sum() + 2),
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])

    def loss(coefficients: np.ndarray) -> float:
        logits = inputs @ coefficients
        return np.sum(np.logaddexp(0, logits) - targets * logits)

    coefficients = np.zeros(2)
    for _ in range(_MAX_SIGMOID_STEPS):
        probabilities = sigmoid(inputs @ coefficients)
        hessian = inputs.T @ (
            inputs * (probabilities * (1 - probabilities))[:, None]
        ) + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (probabilities - targets))
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients -= step
        if np.abs(step).max() < 1e-9:
            break
    return float(coefficients[0]), float(coefficients[1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))
