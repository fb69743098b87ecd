"""Binary logistic regression on a bounded sample."""

from typing import NamedTuple

import numpy as np

TOLERANCE = 1e-8


class LinearModel(NamedTuple):
    """Weights and intercept that map feature vectors to log odds."""

    weights: np.ndarray
    intercept: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.intercept


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> LinearModel:
    """Minimise log loss plus the L2 term ``penalty / 2 * sum(weights**2)``, running damped Newton to convergence.

    Targets must be in [0, 1] and must not be all 0 or all 1.
    """
    design_matrix = np.column_stack([features, np.ones(len(features))])
    l2_penalties = np.append(np.full(features.shape[1], penalty), TOLERANCE)

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = design_matrix @ weights
        return (
            np.logaddexp(0, log_odds) - targets * log_odds
        ).sum() + l2_penalties @ weights**2 / 2

    weights = np.zeros(design_matrix.shape[1])
    while True:
        probabilities = sigmoid(design_matrix @ weights)
        gradient = design_matrix.T @ (probabilities - targets) + l2_penalties * weights
        weighted_design = (
            design_matrix * np.sqrt(probabilities * (1 - probabilities))[:, None]
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(l2_penalties), gradient
        )
        while gradient @ step > TOLERANCE and compute_loss(
            weights - step
        ) >= compute_loss(weights):
            step /= 2
        if gradient @ step <= TOLERANCE:
            return LinearModel(weights[:-1], float(weights[-1]))
        weights -= step


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Fit Platt scaling on held-out scores, one per column. Label smoothing keeps weights finite on separable data."""
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    return fit_logistic(scores, targets, penalty=1e-2)
