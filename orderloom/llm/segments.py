"""Find the maximal-scoring segments of a sequence and estimate their statistical significance."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

# The tail is fitted to the segments that score at or above this quantile.
TAIL_QUANTILE = 0.75
# True log-odds scores have a tail decay rate of 1. That prior is weighted as this many observed segments.
THEORETICAL_PRIOR_WEIGHT = 20


def find_maximal_segments(scores: Iterable[float]) -> list[tuple[int, int, float]]:
    """Return (start, stop, score) for all maximal-scoring segments in linear time (Ruzzo and Tompa, 1999).

    These are the highest-scoring segment and, recursively, the highest-scoring ones to its left and right, as long
    as their scores are positive. No segment has a prefix or suffix that sums to zero.
    """
    # Each candidate holds its start, its stop, the running total at each, and the index of the last candidate that
    # starts from a lower total.
    candidates: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for position, score in enumerate(scores):
        start, start_total, prev_idx = position, total, len(candidates) - 1
        total += score
        if score <= 0:
            continue
        while True:
            while prev_idx >= 0 and candidates[prev_idx][2] >= start_total:
                prev_idx = candidates[prev_idx][4]
            if prev_idx < 0 or candidates[prev_idx][3] >= total:
                break
            merge_idx = prev_idx
            start, _, start_total, _, prev_idx = candidates[merge_idx]
            del candidates[merge_idx:]
        candidates.append((start, position + 1, start_total, total, prev_idx))
    return [
        (start, stop, stop_total - start_total)
        for start, stop, start_total, stop_total, _ in candidates
    ]


@dataclass(frozen=True)
class GumbelTail:
    """Extreme value distribution of segment scores (Karlin and Altschul, 1990).

    Under the null hypothesis, n tokens are expected to contain `n * exp(log_rate - decay * s)` segments that score
    at least s.
    """

    decay: float
    log_rate: float

    @classmethod
    def fit(cls, scores: np.ndarray, num_tokens: int) -> "GumbelTail":
        """Fit the tail to the scores of all maximal segments in `num_tokens` tokens of text with no true positives."""
        threshold = float(np.quantile(scores, TAIL_QUANTILE)) if len(scores) else 0.0
        excesses = scores[scores >= threshold] - threshold
        decay = float(
            (len(excesses) + THEORETICAL_PRIOR_WEIGHT)
            / (excesses.sum() + THEORETICAL_PRIOR_WEIGHT)
        )
        return cls(
            decay,
            float(np.log((len(excesses) + 1) / (num_tokens + 1)) + decay * threshold),
        )

    def surprise(self, scores: np.ndarray, num_tokens: np.ndarray) -> np.ndarray:
        """Return the negative log probability that the best segment in `num_tokens` tokens reaches each score."""
        log_expected = np.log(num_tokens) + self.log_rate - self.decay * scores
        # In the far tail the p-value approaches the expected count, so use its log directly to avoid underflow.
        return -np.where(
            log_expected < -30,
            log_expected,
            np.log(-np.expm1(-np.exp(log_expected.clip(-30, 30)))),
        )
