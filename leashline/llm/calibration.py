"""Probability calibration for classifier logits: temperature scaling and Platt scaling."""

import numpy as np

_COLDEST, _HOTTEST = 0.02, 50.0


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Fit the temperature that minimizes log loss on held-out examples (Guo et al., 2017).

    The loss is convex in the inverse temperature, so bisection on its gradient finds the minimum.
    Returns 1 if `targets` contains fewer than two classes.
    """
    if len(np.unique(targets)) < 2:
        return 1.0
    smoothed_targets = _smooth_targets(targets, logits.shape[1])
    low, high = _COLDEST, _HOTTEST
    for _ in range(30):
        mid = (low * high) ** 0.5
        is_overconfident = (
            (softmax(logits / mid) - smoothed_targets) * logits
        ).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return high


def fit_sigmoid(margins: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to log odds (Platt, 1999).

    Returns (1, 0) if `targets` contains fewer than two classes.
    """
    if len(np.unique(targets)) < 2:
        return 1.0, 0.0
    inputs = np.column_stack([margins, np.ones(len(margins))])
    smoothed_targets = _smooth_targets(targets, 2)[:, 1]
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = sigmoid(inputs @ coefficients)
        hessian = inputs.T @ (
            inputs * (probabilities * (1 - probabilities))[:, None]
        ) + 1e-3 * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, inputs.T @ (probabilities - smoothed_targets)
        )
    return float(coefficients[0]), float(coefficients[1])


def _smooth_targets(targets: np.ndarray, num_classes: int) -> np.ndarray:
    """One-hot encode targets with Laplace smoothing, so a separable sample does not yield probabilities of 0 or 1."""
    smoothing = 1 / (len(targets) + 2)
    return np.where(
        np.arange(num_classes) == targets[:, None],
        1 - smoothing,
        smoothing / (num_classes - 1),
    )
