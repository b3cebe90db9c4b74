"""Cumulative-link (proportional odds) regression on sparse features."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

from curbline.llm.arrays import sizes_to_offsets
from curbline.llm.label_model import sigmoid

_NUM_FITS = 2
# Number of standard errors subtracted from a feature's log odds ratio to discount sampling noise.
_NOISE_Z_SCORE = 2.0
# Feature selection cutoffs: minimum evidence for the first fit, then minimum fraction of the largest weight.
_MIN_EVIDENCE = 1.0
_NEGLIGIBLE = 0.03
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 0.04


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style feature matrix. ``sizes`` holds the number of ``columns`` and ``values`` entries per row."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.sizes))
        nonempty = self.sizes > 0
        sums[nonempty] = np.add.reduceat(
            self.values * weights[self.columns],
            sizes_to_offsets(self.sizes)[:-1][nonempty],
        )
        return sums

    def scaled(self, scales: np.ndarray) -> SparseRows:
        """Multiply each column by its scale, dropping entries whose scale is zero."""
        nonzero = scales[self.columns] != 0
        sizes = np.diff(sizes_to_offsets(nonzero)[sizes_to_offsets(self.sizes)])
        columns = self.columns[nonzero]
        return SparseRows(sizes, columns, self.values[nonzero] * scales[columns])


@dataclass(frozen=True)
class OrdinalModel:
    """A linear model with ``weights`` shared by all ``grades`` and ascending ``thresholds`` between the grades.

    The probability of a grade above the k-th is sigmoid(score - thresholds[k]).
    """

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def expected_grade(self, scores: np.ndarray) -> np.ndarray:
        return self.grades[0] + sigmoid(scores[:, None] - self.thresholds) @ np.diff(
            self.grades
        )

    def tail_probability(self, scores: np.ndarray, grade: float) -> np.ndarray:
        """Return the probability of ``grade`` or higher."""
        return sigmoid(
            scores
            - _pad_thresholds(self.thresholds)[np.searchsorted(self.grades, grade)]
        )


def fit_ordinal(
    features: SparseRows, ratings: np.ndarray, width: int, penalty: float
) -> OrdinalModel:
    """Fit an ordinal regression model with ``width`` weights to ``ratings``.

    A plain ridge penalty overfits on thousands of rare words. Each feature is therefore scaled first by
    :func:`compute_feature_evidence`, then by the square root of its previous absolute weight, which
    approximates a lasso penalty.
    """
    scales = compute_feature_evidence(features, ratings, width)
    scales[scales < _MIN_EVIDENCE] = 0
    for _ in range(_NUM_FITS):
        model = _fit_ridge(features.scaled(scales), ratings, width, penalty)
        model = replace(model, weights=model.weights * scales)
        magnitudes = np.abs(model.weights)
        scales = np.sqrt(magnitudes) * (magnitudes > _NEGLIGIBLE * magnitudes.max())
    return model


def compute_feature_evidence(
    features: SparseRows, ratings: np.ndarray, width: int
) -> np.ndarray:
    """Score each feature by how well its presence separates a grade from the higher grades.

    The score is the largest absolute log odds ratio after discounting sampling noise. A feature present
    in most rows is informative through its value rather than its presence, so it scores at least 1.
    """
    entry_ratings = np.repeat(ratings, features.sizes)
    higher_counts = np.bincount(features.columns, minlength=width)
    evidence = (2 * higher_counts > len(ratings)).astype(float)
    for grade in np.unique(ratings)[:-1]:
        grade_counts = np.bincount(
            features.columns[entry_ratings == grade], minlength=width
        )
        higher_counts = higher_counts - grade_counts
        # Additive smoothing: split one pseudocount between the groups by size, so that no count is zero.
        group_sizes = np.array([[np.sum(ratings == grade)], [np.sum(ratings > grade)]])
        present = np.stack([grade_counts, higher_counts])
        present, absent = (
            present + group_sizes / group_sizes.sum(),
            group_sizes - present + group_sizes / group_sizes.sum(),
        )
        log_odds = np.log(present / absent)
        std_error = np.sqrt(np.sum(1 / present + 1 / absent, axis=0))
        evidence = np.maximum(
            evidence, np.abs(log_odds[0] - log_odds[1]) - _NOISE_Z_SCORE * std_error
        )
    return evidence.astype(np.float32)


def _fit_ridge(
    features: SparseRows, ratings: np.ndarray, width: int, penalty: float
) -> OrdinalModel:
    """Minimize the negative log-likelihood of ``ratings`` plus ``penalty`` times half the squared parameter norm."""
    grades, ranks = np.unique(ratings, return_inverse=True)
    active = np.bincount(features.columns, minlength=width) > 0
    features = SparseRows(
        features.sizes, (np.cumsum(active) - 1)[features.columns], features.values
    )
    n_thresholds = len(grades) - 1
    # Center the scores. Otherwise frequent features are nearly collinear with the thresholds, slowing convergence.
    means = np.bincount(features.columns, features.values) / len(ratings)

    def unpack_thresholds(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the thresholds and their derivatives with respect to the parameters.

        They are parameterized as the first threshold followed by log gaps, which keeps them ordered.
        """
        gaps = np.exp(np.clip(params[1:n_thresholds], -20, 20))
        return (
            np.cumsum(np.concatenate([params[:1], gaps]))[:n_thresholds],
            np.concatenate([[1], gaps])[:n_thresholds],
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        thresholds, slopes = unpack_thresholds(params)
        scores = features.dot(params[n_thresholds:]) - _dot(
            means, params[n_thresholds:]
        )
        bounds = _pad_thresholds(thresholds)
        lower = bounds[ranks] - scores
        upper = bounds[ranks + 1] - scores
        # Factor sigmoid(upper) - sigmoid(lower) into a product to avoid catastrophic cancellation.
        gap_factor = -np.expm1(lower - upper)
        loss = np.sum(
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        )
        d_lower = sigmoid(lower) + (1 / gap_factor - 1)
        d_upper = -sigmoid(-upper) - (1 / gap_factor - 1)
        d_thresholds = (
            np.bincount(ranks, d_lower, n_thresholds + 2)
            + np.bincount(ranks + 1, d_upper, n_thresholds + 2)
        )[1:-1]
        d_entries = np.repeat(-d_lower - d_upper, features.sizes)
        d_weights = np.bincount(
            features.columns,
            np.multiply(d_entries, features.values, out=d_entries),
            len(means),
        )
        d_weights = d_weights + means * np.sum(d_lower + d_upper)
        gradient = np.concatenate(
            [np.cumsum(d_thresholds[::-1])[::-1] * slopes, d_weights]
        )
        return loss + penalty * _dot(params, params) / 2, gradient + penalty * params

    solution = _minimize(objective, np.zeros(n_thresholds + active.sum()))
    weights = np.zeros(width, np.float32)
    weights[active] = solution[n_thresholds:]
    return OrdinalModel(
        grades,
        weights,
        unpack_thresholds(solution)[0] + _dot(means, solution[n_thresholds:]),
    )


def _pad_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a single-threaded dot product, so that the model does not depend on the number of cores."""
    return np.einsum("i,i", left, right)


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search until the improvement over recent steps is within tolerance."""
    history: deque = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    losses = deque([np.inf], maxlen=_LBFGS_HISTORY_SIZE)
    while gradient.any():
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(_dot(step, direction) / _dot(step, grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1]
            if history
            else (gradient / np.sqrt(_dot(gradient, gradient)), gradient)
        )
        direction = direction * _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - _dot(grad_diff, direction) / _dot(step, grad_diff)) * step
            )

        while (trial := objective(params + direction))[0] > loss + 1e-4 * _dot(
            gradient, direction
        ):
            direction = direction / 2
        if _dot(direction, trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        params, improvement, (loss, gradient) = (
            params + direction,
            loss - trial[0],
            trial,
        )
        if improvement <= 0 or losses[0] - loss <= _TOLERANCE * max(loss, 1):
            break
        losses.append(loss)
    return params
