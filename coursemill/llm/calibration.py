"""Probability calibration using a classifier's raw scores on held-out examples."""

from __future__ import annotations

import numpy as np

_NEWTON_STEPS = 50
_TEMPERATURES = np.geomspace(0.25, 16, 241)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def compute_class_weights(labels: np.ndarray, positive_rate: float) -> np.ndarray:
    """Return sample weights with mean 1 that restore the positive rate from before sampling."""
    sampled_rate = labels.mean()
    return np.where(
        labels == 1,
        positive_rate / sampled_rate,
        (1 - positive_rate) / (1 - sampled_rate),
    )


def fit_logistic(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Return the maximum-likelihood slope and intercept of a logistic curve (Platt scaling)."""
    design = np.column_stack([scores, np.ones(len(scores))])
    targets = _smooth_labels(labels)
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ coefficients)
        hessian = design.T @ (design * (weights * probs * (1 - probs))[:, None])
        step = np.linalg.lstsq(hessian, design.T @ (weights * (targets - probs)))[0]
        coefficients += step / max(1, np.abs(step).max() / 2)
    return float(coefficients[0]), float(coefficients[1])


def fit_temperature(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    """Return the temperature that minimizes log loss, or 1 if either class is missing."""
    if len(np.unique(labels)) < 2:
        return 1.0
    targets = _smooth_labels(labels)
    scaled_logits = (logits / temperature for temperature in _TEMPERATURES)
    losses = [
        weights @ (np.logaddexp(0, logit) - targets * logit) for logit in scaled_logits
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _smooth_labels(labels: np.ndarray) -> np.ndarray:
    """Apply Laplace smoothing so the fit stays finite even for perfectly separable classes."""
    n_positive = labels.sum()
    return np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
