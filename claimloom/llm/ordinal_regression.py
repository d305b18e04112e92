"""Cumulative-link (proportional-odds) regression on sparse features, following McCullagh (1980).

``P(grade > k) = sigmoid(features . weights - thresholds[k])``, where the thresholds are increasing
and share one weight vector.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_STEPS, _FIRST_STEP_SIZE = 600, 0.3


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format: row, column and value of each non-zero entry."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> SparseRows:
        return SparseRows(self.shape[::-1], self.columns, self.rows, self.values)


@dataclass(frozen=True)
class CumulativeLink:
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls, features: SparseRows, labels: np.ndarray, lasso: np.ndarray, ridge: float
    ) -> CumulativeLink:
        """Maximise the penalised likelihood of ordinal ``labels`` (0, 1, ...) with projected Adam.

        Weights with a positive ``lasso`` penalty are also constrained to be non-negative. The gaps
        between thresholds are fitted in log space, which keeps the thresholds ordered.
        """
        n_features = features.shape[1]
        n_thresholds = int(labels.max(initial=0))
        lower_bounds = np.append(
            np.where(lasso > 0, 0, -np.inf), np.full(n_thresholds, -np.inf)
        )
        parameters, first_moment, second_moment = np.zeros(
            (3, n_features + n_thresholds)
        )

        def build_model() -> CumulativeLink:
            first_threshold = parameters[n_features:][:1]
            log_gaps = parameters[n_features:][1:]
            return cls(
                parameters[:n_features],
                np.cumsum(np.append(first_threshold, np.exp(log_gaps))),
            )

        for step in range(1, _STEPS + 1 if n_thresholds else 0):
            model = build_model()
            weight_grad, threshold_grad = model.loss_gradient(features, labels)
            gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
                1, np.diff(model.thresholds)
            )
            gradient = np.append(weight_grad + lasso + ridge * model.weights, gap_grad)
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.95 * second_moment + 0.05 * gradient**2
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
            )
            step_size = _FIRST_STEP_SIZE * (1 - step / _STEPS)
            parameters = np.maximum(parameters - step_size * direction, lower_bounds)
        return build_model()

    def exceedance(self, features: SparseRows) -> np.ndarray:
        """Return ``P(grade > k)`` for each row and threshold ``k``."""
        margins = features.times(self.weights)[:, None] - self.thresholds
        return np.exp(-np.logaddexp(0, -margins))

    def loss_gradient(
        self, features: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the negative log-likelihood gradients with respect to weights and thresholds."""
        rows = np.arange(len(labels))
        n_bins = len(self.thresholds) + 2
        exceedance_probs = np.pad(
            self.exceedance(features), ((0, 0), (1, 1)), constant_values=(1, 0)
        )
        p_at_least = exceedance_probs[rows, labels]
        p_above = exceedance_probs[rows, labels + 1]
        # A label's probability is p_at_least * (1 - p_above) * (1 - exp(-gap)). This form avoids
        # dividing by a difference of probabilities that could round to 0.
        gap_term = (
            1
            / np.expm1(np.diff(self.thresholds, prepend=-np.inf, append=np.inf))[labels]
        )
        lower_grad = np.bincount(labels, 1 - p_at_least + gap_term, n_bins)
        upper_grad = np.bincount(labels + 1, -p_above - gap_term, n_bins)
        return (
            features.transposed().times(p_at_least + p_above - 1),
            (lower_grad + upper_grad)[1:-1],
        )
