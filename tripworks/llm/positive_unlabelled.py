"""A linear classifier trained with positive-unlabelled (PU) learning.

Uses the risk estimator from Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk
Estimator" (2017). Unlabelled rows are treated as negative, the expected loss from the positives
among them is subtracted, and the result is clipped at zero.
"""

from dataclasses import dataclass

import numpy as np

from tripworks.llm.boosting import sigmoid


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product `A @ weights`."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Return the transposed matrix-vector product `A.T @ weights`."""
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )


@dataclass(frozen=True)
class OptimizerConfig:
    """Adam settings and L1/L2 penalties, which are normalized by the number of positives."""

    steps: int = 200
    learning_rate: float = 0.15
    l1_penalty: float = 0.25
    l2_penalty: float = 0.005


def compute_risk_gradient(
    margins: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative sigmoid-loss risk with respect to each row's margin.

    A negative-class risk estimate below zero means that the model is overfitting the labelled
    positives. It is clipped to zero so that further overfitting does not reduce the loss.
    """
    positive_weight = is_positive * (prior / is_positive.sum())
    negative_weight = ~is_positive / (~is_positive).sum() - positive_weight
    predicted = sigmoid(margins)
    is_clipped = negative_weight @ predicted < 0
    return (
        predicted
        * (1 - predicted)
        * ((0 if is_clipped else negative_weight) - positive_weight)
    )


def fit_positive_unlabelled(
    features: SparseMatrix,
    is_positive: np.ndarray,
    prior: float,
    config: OptimizerConfig = OptimizerConfig(),
) -> tuple[np.ndarray, float]:
    """Fit the classifier and return its weights and bias.

    `prior` is the fraction of positives among the unlabelled rows. Every feature is treated as
    evidence for the positive class, so weights are constrained to be non-negative.
    """
    parameters = np.append(np.zeros(features.shape[1]), np.log(prior / (1 - prior)))
    weights = parameters[:-1]
    moment1, moment2 = np.zeros((2, len(parameters)))
    has_both_classes = is_positive.any() and not is_positive.all()
    for step in range(1, config.steps * has_both_classes + 1):
        margin_grad = compute_risk_gradient(
            features.times(weights) + parameters[-1], is_positive, prior
        )
        penalty = (
            (config.l1_penalty + config.l2_penalty * weights)
            * prior
            / is_positive.sum()
        )
        gradient = np.append(
            features.transposed_times(margin_grad) + penalty, margin_grad.sum()
        )
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.01 * (gradient**2 - moment2)
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-12)
        )
        parameters -= config.learning_rate * (1 - (step - 1) / config.steps) * direction
        np.maximum(weights, 0, out=weights)
    return weights, float(parameters[-1])
