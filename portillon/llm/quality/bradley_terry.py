"""The Bradley-Terry model: the log-odds that one text is preferred to another is the difference of their strengths."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit

# The quantiles of each feature between which the strength is linear in it.
_KNOT_QUANTILES = (0.01, 0.1, 0.3, 0.5, 0.7, 0.9, 0.99)
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Ranker:
    """Strength as a weighted sum of ramps, each rising from 0 at ``low`` to 1 at ``high`` in one ``feature``.

    Several ramps per feature let both too little and too much count against a text, and keep outliers in bounds.
    """

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, winners: np.ndarray, losers: np.ndarray, penalty: float = 0.001
    ) -> Self:
        """Minimise the logistic loss on the differences within pairs. Without pairs, every strength is 0."""
        if not len(winners):
            return cls(np.zeros(0, int), *np.zeros((3, 0)))
        knots = np.quantile(np.concatenate([winners, losers]), _KNOT_QUANTILES, axis=0)
        segment, feature = np.nonzero(knots[1:] > knots[:-1])
        ramps = feature, knots[segment, feature], knots[segment + 1, feature]
        differences = _compute_ramp_features(winners, *ramps)
        differences -= _compute_ramp_features(losers, *ramps)
        return cls(
            *ramps, fit_logistic_regression(differences, np.ones(len(winners)), penalty)
        )

    def strengths(self, features: np.ndarray) -> np.ndarray:
        """The strength of each row of a matrix of features."""
        return (
            _compute_ramp_features(features, self.feature, self.low, self.high)
            @ self.weights
        )

    def strength(self, features: Column) -> Column:
        """The strength of an array column of features."""
        total = lit(0.0)
        for feature, low, high, weight in zip(
            *(part.tolist() for part in vars(self).values()), strict=True
        ):
            total += weight * least(
                greatest((features[feature] - low) / (high - low), lit(0.0)), lit(1.0)
            )
        return total


def fit_platt_scaling(strengths: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn a strength into the log-odds of being good (Platt, 1999)."""
    positives, negatives = good.sum(), (~good).sum()
    if not positives or not negatives:
        return 0.0, float(np.log((positives + 1) / (negatives + 1)))
    targets = np.where(good, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    slope, intercept = fit_logistic_regression(
        np.column_stack([strengths, np.ones(len(good))]), targets, 1e-9
    )
    return float(slope), float(intercept)


def fit_logistic_regression(
    inputs: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """The weights that minimise the mean logistic loss plus a ridge ``penalty``, by damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        margins = inputs @ weights
        return (
            np.mean(np.logaddexp(0, margins) - targets * margins)
            + penalty / 2 * weights @ weights
        )

    weights = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        chances = (1 + np.tanh(inputs @ weights / 2)) / 2
        gradient = inputs.T @ (chances - targets) / len(inputs) + penalty * weights
        curvature = (inputs.T * (chances * (1 - chances))) @ inputs / len(
            inputs
        ) + penalty * np.eye(len(weights))
        step = np.linalg.solve(curvature, gradient)
        if gradient @ step < 1e-12:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


def _compute_ramp_features(
    features: np.ndarray, feature: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    ramps = features[:, feature]
    ramps -= low
    ramps /= high - low
    return ramps.clip(0, 1, out=ramps)
