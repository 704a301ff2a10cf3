"""Weak supervision: learn from labeling function votes without ground-truth labels.

Based on Dawid and Skene (1979) and Ratner et al. (2016).

Spark counts how often each combination of votes and traits occurs in the corpus. These counts are sufficient
statistics for both models here, and their size is bounded by the number of combinations rather than the corpus size.
"""

import numpy as np

# Prior accuracy of a labeling function, and the strength of that prior as a pseudo-count of votes.
_PRIOR_RELIABILITY = 0.8
_PRIOR_VOTE_COUNT = 10

# Labeling functions are assumed to be better than chance but never perfect.
_RELIABILITY_RANGE = (0.55, 0.98)

_RIDGE_PENALTY = 1.0


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def log_odds(reliability: np.ndarray) -> np.ndarray:
    """Return each labeling function's vote weight, the log-odds of its reliability."""
    return np.log(reliability / (1 - reliability))


def posterior(votes: np.ndarray, reliability: np.ndarray) -> np.ndarray:
    """Return the positive-class probability for each row of independent votes (1 positive, -1 negative, 0 abstain)."""
    return _sigmoid(votes @ log_odds(reliability))


def estimate_reliability(
    votes: np.ndarray, counts: np.ndarray, max_iter: int = 2000
) -> np.ndarray:
    """Estimate each labeling function's accuracy when it does not abstain.

    Uses expectation-maximisation, with the rows of ``votes`` weighted by ``counts``.
    """
    reliability = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    total_votes = counts @ np.abs(votes) + _PRIOR_VOTE_COUNT
    for _ in range(max_iter):
        positive_prob = posterior(votes, reliability)
        correct_votes = (counts * positive_prob) @ (votes > 0) + (
            counts * (1 - positive_prob)
        ) @ (votes < 0)
        prev_reliability = reliability
        reliability = np.clip(
            (correct_votes + _PRIOR_VOTE_COUNT * _PRIOR_RELIABILITY) / total_votes,
            *_RELIABILITY_RANGE
        )
        if np.abs(reliability - prev_reliability).max() < 1e-9:
            break
    return reliability


def fit_classifier(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression on soft labels by Newton's method, with an L2 penalty centred on ``prior_weights``.

    Weights with no evidence in the data keep their prior values.
    """
    weights = prior_weights
    for _ in range(50):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + _RIDGE_PENALTY * (
            weights - prior_weights
        )
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return weights
