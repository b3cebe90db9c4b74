"""Weak supervision: estimate label probabilities from noisy labeler votes, without hand-labeled data.

Both models are fit from the counts of each combination of votes and features. Spark aggregates these
over the full corpus, and the number of combinations does not grow with corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Priors for labeler accuracy and the positive class rate, and their weight in pseudo-observations.
PRIOR_RELIABILITY = 0.9
PRIOR_SHARE = 0.25
PRIOR_WEIGHT = 20.0

_TOLERANCE = 1e-9
_MAX_STEPS = 10_000


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))


def logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


@dataclass(frozen=True)
class LabelModel:
    """Each labeler's accuracy when it does not abstain, and the fraction of candidates that are positive."""

    reliabilities: np.ndarray
    share: float

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the positive class probability for each row of votes (1 positive, -1 negative, 0 abstain)."""
        return sigmoid(logit(self.share) + votes @ logit(self.reliabilities))


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the model by expectation-maximization, assuming independent labeler errors (Dawid and Skene, 1979).

    Labeler accuracy is clamped to at least 0.5, which rules out the label-flipped solution.
    Candidates on which all labelers abstain carry no information about either parameter and are excluded.
    """
    counts = counts * votes.any(axis=1)
    model = LabelModel(np.full(votes.shape[1], PRIOR_RELIABILITY), PRIOR_SHARE)
    for _ in range(_MAX_STEPS):
        expected_positives = model.posterior(votes) * counts
        expected_correct = expected_positives @ (votes > 0) + (
            counts - expected_positives
        ) @ (votes < 0)
        reliabilities = np.maximum(
            _smoothed_rate(expected_correct, counts @ (votes != 0), PRIOR_RELIABILITY),
            0.5,
        )
        positive_rate = _smoothed_rate(
            expected_positives.sum(), counts.sum(), PRIOR_SHARE
        )
        max_delta = max(
            np.abs(reliabilities - model.reliabilities).max(),
            abs(positive_rate - model.share),
        )
        model = LabelModel(reliabilities, positive_rate)
        if max_delta < _TOLERANCE:
            break
    return model


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to soft ``labels``, using a unit-variance Gaussian prior with mean ``prior``."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            counts @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + np.sum((weights - prior) ** 2) / 2
        )

    weights = prior
    for _ in range(_MAX_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - labels)) + weights - prior
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior_rate: float
) -> np.ndarray:
    return (successes + PRIOR_WEIGHT * prior_rate) / (trials + PRIOR_WEIGHT)
