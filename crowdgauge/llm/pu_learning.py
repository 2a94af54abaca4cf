"""Train a linear classifier from positive and unlabeled (PU) examples.

Uses the non-negative risk estimator of Kiryo, Niu, du Plessis and Sugiyama (NeurIPS 2017). With
class prior `p`, and `l(z)` the loss of an example with logit `z` against a negative label:

    p * mean_P l(-z)  +  max(0, mean_U l(z) - p * mean_P l(z))

The second term is the risk on the negative class, which has no labeled examples. An estimate below
zero indicates overfitting, in which case the step performs gradient ascent on that term instead.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-5


class SparseRows(NamedTuple):
    """A sparse matrix with `n_rows` rows in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    n_rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.n_rows)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def risk_gradients(
    logits: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the next step's objective with respect to each example's logit.

    `l` is the sigmoid loss, which is bounded and therefore robust to an inaccurate prior.
    """
    pos_weights = prior * is_positive / is_positive.sum()
    neg_weights = ~is_positive / (~is_positive).sum() - pos_weights
    losses = sigmoid(logits)
    is_overfitting = (neg_weights * losses).sum() < 0
    return (
        (-neg_weights if is_overfitting else neg_weights - pos_weights)
        * losses
        * (1 - losses)
    )


def fit_non_negative_pu(
    features: SparseRows, is_positive: np.ndarray, prior: float, n_features: int
) -> tuple[np.ndarray, float]:
    """Fit and return the weights and bias using full-batch Adam.

    Weights are constrained to be non-negative, so features only add evidence for the positive class.
    """
    weights, first_moment, second_moment = np.zeros((3, n_features + 1))
    weights[-1] = np.log(prior / (1 - prior))
    for step in range(1, _TRAINING_STEPS + 1):
        dlogits = risk_gradients(
            features.times(weights) + weights[-1], is_positive, prior
        )
        gradient = np.bincount(
            features.column, features.value * dlogits[features.row], n_features
        )
        gradient = np.append(gradient + _WEIGHT_DECAY * weights[:-1], dlogits.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
        weights -= _LEARNING_RATE * first_moment / (1 - 0.9**step) / scale
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return weights[:-1], float(weights[-1])
