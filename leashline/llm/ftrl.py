"""Sparse multinomial logistic regression trained with follow-the-regularised-leader (FTRL; McMahan et al., 2013)."""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from leashline.llm.calibration import softmax
from leashline.llm.features import NUM_BUCKETS, SparseRows

# Roughly the magnitude of one entry in a unit-norm text vector, so the bias learns no faster than the weights.
_BIAS_INPUT = np.float32(0.1)


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters. `l1` and `l2` are elastic net penalties. Small samples run extra epochs to reach `min_steps`."""

    rate: float = 0.2
    smoothing: float = 0.1
    l1: float = 0.1
    l2: float = 0.5
    epochs: int = 2
    min_steps: int = 2_000


class LinearModel(NamedTuple):
    """Sparse linear model. `slots` maps buckets to rows of `weights`; zero-weight buckets share the all-zero row 0."""

    slots: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def logits(self, vectors: SparseRows) -> np.ndarray:
        return (
            vectors._replace(buckets=self.slots.take(vectors.buckets)).dot(self.weights)
            + self.bias
        )


def fit_ftrl(
    vectors: SparseRows,
    targets: np.ndarray,
    train_indices: np.ndarray,
    num_classes: int,
    settings: FtrlSettings,
) -> LinearModel:
    """Train on the rows in `train_indices` one example at a time, with per-coordinate learning rates."""
    seen = np.zeros(NUM_BUCKETS, bool)
    seen[vectors.buckets] = True
    # Row 0 of the optimiser state is the bias, treated as a feature present in every example.
    bucket_to_row = np.cumsum(seen)
    z, sqrt_n = np.zeros((2, bucket_to_row[-1] + 1, num_classes), np.float32)

    epochs = max(
        settings.epochs, math.ceil(settings.min_steps / max(len(train_indices), 1))
    )
    for index in np.tile(train_indices, epochs):
        buckets, values = vectors.row(index)
        active_rows = np.append(0, bucket_to_row[buckets])
        inputs = np.append(_BIAS_INPUT, values)
        old_z = z.take(active_rows, axis=0)
        old_sqrt_n = sqrt_n.take(active_rows, axis=0)
        weights = _compute_weights(old_z, old_sqrt_n, settings)
        error = softmax(inputs @ weights)
        error[targets[index]] -= 1
        gradient = np.outer(inputs, error)
        sqrt_n[active_rows] = new_sqrt_n = np.sqrt(
            old_sqrt_n * old_sqrt_n + gradient * gradient
        )
        z[active_rows] = (
            old_z + gradient - (new_sqrt_n - old_sqrt_n) / settings.rate * weights
        )

    weights = _compute_weights(z, sqrt_n, settings)
    is_nonzero = weights[1:].any(axis=1)
    slots = np.zeros(NUM_BUCKETS, np.int32)
    slots[np.flatnonzero(seen)[is_nonzero]] = np.arange(1, is_nonzero.sum() + 1)
    return LinearModel(
        slots,
        np.vstack([np.zeros_like(weights[:1]), weights[1:][is_nonzero]]),
        _BIAS_INPUT * weights[0],
    )


def _compute_weights(
    z: np.ndarray, sqrt_n: np.ndarray, settings: FtrlSettings
) -> np.ndarray:
    """Return the weights that minimise the cumulative loss plus penalties. A weight is exactly 0 where `|z| <= l1`."""
    thresholded_z = z - np.clip(z, -settings.l1, settings.l1)
    return -thresholded_z / (
        (settings.smoothing + sqrt_n) / settings.rate + settings.l2
    )
