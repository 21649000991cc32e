"""Estimate weak labeler accuracies and true labels from the labelers' votes alone.

Uses expectation-maximisation as in Dawid and Skene, "Maximum likelihood estimation of observer
error-rates using the EM algorithm" (1979), with a single accuracy parameter per labeler.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starmart.llm.logistic import sigmoid

# Prior accuracy of each labeler, and the strength of that prior as a pseudo-count of votes.
PRIOR_ACCURACY = 0.8
PRIOR_VOTES = 20
_MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class LabelModel:
    """Each labeler's accuracy when it does not abstain. Votes are 1, -1, or 0 (abstain)."""

    accuracies: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model to distinct rows of votes, weighted by their frequencies in `counts`."""
        # Rows with a single vote carry no information about accuracy and only slow convergence.
        counts = counts * (np.count_nonzero(votes, axis=1) > 1)
        model = cls(np.full(votes.shape[1], PRIOR_ACCURACY))
        for _ in range(_MAX_ITERATIONS):
            posteriors = model.posteriors(votes)[:, None]
            correct_votes = counts @ (
                (votes > 0) * posteriors + (votes < 0) * (1 - posteriors)
            )
            num_votes = counts @ (votes != 0)
            previous_model = model
            model = cls(
                (correct_votes + PRIOR_ACCURACY * PRIOR_VOTES)
                / (num_votes + PRIOR_VOTES)
            )
            if np.allclose(
                model.accuracies, previous_model.accuracies, rtol=0, atol=1e-9
            ):
                break
        return model

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the true label is 1 for each row of votes."""
        return sigmoid(votes @ np.log(self.accuracies / (1 - self.accuracies)))
