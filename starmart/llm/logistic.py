"""Logistic regression on a small table of features, and its prediction as a column."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit

_NEWTON_STEPS = 100


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class LogisticModel:
    intercept: float
    weights: tuple[float, ...]

    def fitted(
        self, features: np.ndarray, targets: np.ndarray, counts: np.ndarray
    ) -> LogisticModel:
        """The likeliest model under a standard normal prior around this one.

        Targets may be probabilities, and each row counts `counts` times. A weight that the rows say
        nothing about stays as it is.
        """
        prior = np.array([self.intercept, *self.weights])
        design = np.column_stack(
            [np.ones(len(targets)), features.reshape(-1, len(self.weights))]
        )

        def loss(model: np.ndarray) -> float:
            log_odds = design @ model
            misfit = counts @ (np.logaddexp(0, log_odds) - targets * log_odds)
            return misfit + ((model - prior) ** 2).sum() / 2

        model = prior
        for _ in range(_NEWTON_STEPS):
            chances = sigmoid(design @ model)
            slope = design.T @ (counts * (chances - targets)) + model - prior
            curvature = (design.T * counts * chances * (1 - chances)) @ design + np.eye(
                len(model)
            )
            step = np.linalg.solve(curvature, slope)
            current = loss(model)
            while loss(model - step) > current:
                step /= 2
            model = model - step
            if np.abs(step).max() < 1e-8:
                break
        return LogisticModel(float(model[0]), tuple(model[1:].tolist()))

    def probability(self, features: Sequence[Column]) -> Column:
        terms = (
            weight * feature
            for weight, feature in zip(self.weights, features, strict=True)
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))
