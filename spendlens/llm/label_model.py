"""Weak supervision from labeler votes. Each row represents all spans with the same votes and features."""

from __future__ import annotations

import numpy as np

from spendlens.llm.additive_model import sigmoid

# Prior on labeler reliability, equivalent to 80% accuracy over 20 votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.8, 20
# Labelers must beat chance to prevent label switching; the upper bound stops one from always overriding the rest.
_RELIABILITY_RANGE = (0.55, 0.99)
_MAX_STEPS = 500
_TOLERANCE = 1e-8


def compute_soft_labels(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the positive-class probability for each row of votes (1, -1, or 0 to abstain), with a uniform prior."""
    return sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation (Dawid and Skene, 1979).

    Only rows with multiple votes contribute, since a single vote has nothing to be compared against.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    vote_counts = counts @ (votes != 0)
    for _ in range(_MAX_STEPS):
        positive_probs = compute_soft_labels(votes, reliabilities)
        expected_correct = (counts * positive_probs) @ (votes > 0) + (
            counts * (1 - positive_probs)
        ) @ (votes < 0)
        estimate = (expected_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            vote_counts + _PRIOR_VOTES
        )
        reliabilities, previous = np.clip(estimate, *_RELIABILITY_RANGE), reliabilities
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior_mean: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression weights to soft ``targets``, with a unit L2 penalty centred on ``prior_mean``.

    Each row of ``features`` lists the indices of its active binary features. Updates use an upper bound on the
    Hessian, so every step decreases the loss.
    """
    hessian_bound = np.eye(len(prior_mean))
    for column in features.T:
        np.add.at(hessian_bound, (column[:, None], features), counts[:, None] / 4)
    inverse_hessian = np.linalg.inv(hessian_bound)
    weights = prior_mean
    for _ in range(_MAX_STEPS):
        residuals = counts * (targets - sigmoid(weights[features].sum(axis=1)))
        gradient = np.bincount(
            features.ravel(), np.repeat(residuals, features.shape[1]), len(prior_mean)
        )
        step = inverse_hessian @ (gradient - (weights - prior_mean))
        weights = weights + step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
