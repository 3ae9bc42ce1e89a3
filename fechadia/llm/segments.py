"""Maximal-scoring segments of a sequence and their statistical significance.

Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring Subsequences" (1999);
Karlin and Altschul, "Applications and statistics for multiple high-scoring segments" (1993).
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

# Candidate decay rates: 1 for log-odds of independent tokens, lower when tokens occur in bursts.
_DECAYS = np.geomspace(0.02, 1.0, 100)


class Segment(NamedTuple):
    """An inclusive range of positions from ``first`` to ``last``, with its total score."""

    first: int
    last: int
    score: float


class _OpenSegment(NamedTuple):
    """A segment that may still be extended, with the cumulative score before and after it."""

    first: int
    last: int
    before: float
    after: float
    lower: int


def find_maximal_segments(
    hits: Iterable[tuple[int, float]], background_score: float
) -> list[Segment]:
    """Return all maximal segments from left to right, in time linear in the number of ``hits``.

    ``hits`` holds (position, positive score) pairs sorted by position. All other positions get
    ``background_score``, which is negative, so no maximal segment starts or ends on one.
    """
    candidates: list[_OpenSegment] = []
    total, prev_position = 0.0, -1
    for position, score in hits:
        first = position
        total_before = total + (position - prev_position - 1) * background_score
        total = total_before + score
        prev_position = position
        lower_index = len(candidates) - 1
        while True:
            # Each segment links to the nearest earlier one that starts at a lower cumulative score.
            while lower_index >= 0 and candidates[lower_index].before >= total_before:
                lower_index = candidates[lower_index].lower
            if lower_index < 0 or candidates[lower_index].after >= total:
                break
            merged = candidates[lower_index]
            del candidates[lower_index:]
            first = merged.first
            total_before = merged.before
            lower_index = merged.lower
        candidates.append(
            _OpenSegment(first, position, total_before, total, lower_index)
        )
    return [Segment(seg.first, seg.last, seg.after - seg.before) for seg in candidates]


class ExtremeValueDistribution(NamedTuple):
    """Null model: expect ``n * exp(log_rate - decay * s)`` segments scoring > s in n positions."""

    decay: float
    log_rate: float

    def surprise(self, scores: Sequence[float], length: int) -> np.ndarray:
        """Return the negative log of each score's E-value (segments expected by chance)."""
        return self.decay * np.array(scores) - self.log_rate - np.log(max(length, 1))

    def p_values(self, scores: Sequence[float], length: int) -> np.ndarray:
        return -np.expm1(-np.exp(-self.surprise(scores, length).clip(min=-50)))

    def evidence(self, scores: Sequence[float], length: int) -> float:
        """Return the sum statistic of the top r segments, maximized over r and floored at 0."""
        normalized_scores = self.surprise(sorted(scores, reverse=True), length)
        return np.cumsum(normalized_scores + np.log(np.arange(len(scores)) + 1)).max(
            initial=0.0
        )


def fit_extreme_values(
    best_scores: np.ndarray, lengths: np.ndarray
) -> ExtremeValueDistribution:
    """Fit the distribution by maximum likelihood to each sequence's best score and length.

    A score of 0 means no segment. The model only applies to the tail, so scores below the median
    positive score are left-censored. One pseudo-observation with a score of 1 keeps the fit well
    defined when no sequence has a segment.
    """
    scores, lengths = np.append(best_scores, 1.0), np.append(lengths, 1.0)
    tail_start = np.median(scores[scores > 0])
    excess = np.maximum(scores - tail_start, 0)
    n_uncensored = np.count_nonzero(scores >= tail_start)
    rates = np.array(
        [n_uncensored / (lengths @ np.exp(-decay * excess)) for decay in _DECAYS]
    )
    best_index = np.argmax(
        n_uncensored * np.log(rates * _DECAYS) - _DECAYS * excess.sum()
    )
    decay = _DECAYS[best_index]
    return ExtremeValueDistribution(
        float(decay), float(np.log(rates[best_index]) + decay * tail_start)
    )
