"""A quality classifier: regularised quadratic discriminant analysis of text statistics.

The shrinkage follows Friedman, "Regularized Discriminant Analysis" (1989). High-quality text forms
one tight cluster surrounded by low-quality text, so the classes are not linearly separable.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.columns import sanitize_text
from claimloom.llm.labelled import sample_labelled_docs
from claimloom.llm.tasks import apply_arrow_udf, list_array
from claimloom.llm.text_statistics import compute_text_statistics

# Variance floor: lets a feature that was constant in training deviate by about 0.01 without
# dominating the prediction.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal distribution with a precomputed Cholesky factor of its covariance."""

    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return each row's log-density, up to a constant that depends only on the dimension."""
        # Whiten by forward substitution; the squared norm is then the squared Mahalanobis distance.
        whitened = (features - self.mean).T.copy()
        for i, factors in enumerate(self.cholesky.T):
            whitened[i] /= factors[i]
            whitened[i + 1 :] -= np.outer(factors[i + 1 :], whitened[i])
        return (
            -0.5 * np.square(whitened).sum(axis=0)
            - np.log(self.cholesky.diagonal()).sum()
        )


@dataclass(frozen=True)
class QualityClassifier:
    """The log prior odds of high quality, plus the low- and high-quality Gaussians if fitted."""

    log_prior_odds: float
    classes: tuple[Gaussian, Gaussian] | None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        *,
        sample_rows: int = 20_000,
        pooling: float = 0.5,
        ridge: float = 0.01,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> QualityClassifier:
        """Fit on at most ``sample_rows`` documents labelled 1 (high quality) or 0 (low quality).

        Other labels are ignored, and features come only from the text. If either class is missing,
        every text scores the smoothed fraction of positive labels, or 0.5 if there are no labels.
        """

        def extract_features(texts: pa.Array) -> pa.Array:
            matrix = compute_text_statistics(texts)
            return list_array(
                matrix.reshape(-1), np.arange(len(matrix) + 1) * matrix.shape[1]
            )

        valid_labels = labels.filter(F.col(label_column).cast("int").isin(0, 1))
        sample = sample_labelled_docs(
            docs, valid_labels, label_column, sample_rows, id_column, text_column
        )
        features_df = sample.withColumn(
            "text", apply_arrow_udf(extract_features, "text", "array<double>")
        )
        _, targets, features = features_df.toArrow().sort_by("id").columns
        return cls.from_points(
            np.array(features.to_pylist()), targets.to_numpy() == 1, pooling, ridge
        )

    @classmethod
    def from_points(
        cls, features: np.ndarray, is_positive: np.ndarray, pooling: float, ridge: float
    ) -> QualityClassifier:
        """Fit on a feature matrix, shrinking class covariances towards the pooled covariance.

        Each is then shrunk towards the diagonal of the overall covariance, so feature scale does
        not matter and a feature that is constant within a class cannot make the matrix singular.
        """
        if not (0 <= pooling <= 1 and 0 < ridge <= 1):
            raise ValueError(
                "pooling must be from 0 to 1, and ridge above 0 and at most 1"
            )
        log_prior_odds = math.log((is_positive.sum() + 1) / ((~is_positive).sum() + 1))
        if is_positive.all() or not is_positive.any():
            return cls(log_prior_odds, None)
        class_features = features[~is_positive], features[is_positive]
        covariances = [np.cov(rows, rowvar=False, bias=True) for rows in class_features]
        pooled = np.average(
            covariances, axis=0, weights=[len(rows) for rows in class_features]
        )
        diagonal = np.diag(features.var(axis=0) + _MIN_VARIANCE)

        def fit_gaussian(rows: np.ndarray, covariance: np.ndarray) -> Gaussian:
            shrunk_covariance = (1 - pooling) * covariance + pooling * pooled
            cholesky = np.linalg.cholesky(
                (1 - ridge) * shrunk_covariance + ridge * diagonal
            )
            return Gaussian(rows.mean(axis=0), cholesky)

        return cls(
            log_prior_odds, tuple(map(fit_gaussian, class_features, covariances))
        )

    def posterior(self, features: np.ndarray) -> np.ndarray:
        """Return each row's probability of being high quality, using the log-likelihood ratio."""
        log_odds = np.full(len(features), self.log_prior_odds)
        if self.classes:
            negative, positive = self.classes
            log_odds += positive.log_density(features) - negative.log_density(features)
        return 0.5 + 0.5 * np.tanh(log_odds / 2)

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality; null and empty texts are scored too."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self.posterior(compute_text_statistics(texts)))

        return apply_arrow_udf(score_batch, sanitize_text(text), "double")

    def keep_good(
        self, docs: DataFrame, text_column: str = "text", min_score: float = 0.5
    ) -> DataFrame:
        """Return rows scoring at least ``min_score``, unchanged; duplicates get the same result."""
        return docs.filter(self.score(text_column) >= min_score)
