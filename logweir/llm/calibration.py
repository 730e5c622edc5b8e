"""Probability calibration for the raw scores of a binary classifier."""

from typing import NamedTuple

import numpy as np

from logweir.llm.sampling import Examples

# Weight of the raw score's sigmoid in the final probability. It breaks ties so calibration preserves the ranking.
_TIE_BREAK = 1e-6


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def base_rate_logit(sample: dict[int, Examples]) -> float:
    """Return the log-odds of label 1 across all labelled rows, with add-one smoothing."""
    negatives, positives = (
        sample[label].labelled if label in sample else 0 for label in (0, 1)
    )
    return float(np.log((positives + 1) / (negatives + 1)))


class Calibration(NamedTuple):
    """A non-decreasing curve that interpolates `probabilities` over `scores` and is constant outside that range."""

    scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> "Calibration":
        """Fit an isotonic regression with the pool adjacent violators algorithm.

        Platt's smoothed targets keep the probabilities strictly between 0 and 1.
        """
        positives = labels.sum()
        negatives = (1 - labels).sum()
        targets = np.where(
            labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        unique_scores, inverse = np.unique(scores, return_inverse=True)
        pools = []
        for total, weight in zip(
            np.bincount(inverse, weights * targets), np.bincount(inverse, weights)
        ):
            pool = np.array([total, weight, 1])
            while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
                pool += pools.pop()
            pools.append(pool)
        totals, pooled_weights, sizes = np.array(pools).T
        return cls(unique_scores, np.repeat(totals / pooled_weights, sizes.astype(int)))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return (1 - _TIE_BREAK) * np.interp(
            scores, self.scores, self.probabilities
        ) + _TIE_BREAK * sigmoid(scores)
