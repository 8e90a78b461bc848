"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """A half-open index range ``[start, stop)`` and the sum of its scores."""

    start: int
    stop: int
    score: float


class _Candidate(NamedTuple):
    start: int
    stop: int
    total_before: float
    total_after: float
    # Index of the nearest earlier candidate with a lower total_before, used as a skip pointer.
    lower: int


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal scoring segments, ordered by position.

    These are the highest-scoring segment and, recursively, those to its left and right.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive_indices = np.flatnonzero(scores > 0)
    candidates: list[_Candidate] = []
    for index in positive_indices.tolist():
        total_before, total_after = prefix_sums[index : index + 2].tolist()
        start, lower = index, len(candidates) - 1
        while True:
            while lower >= 0 and candidates[lower].total_before >= total_before:
                lower = candidates[lower].lower
            if lower < 0 or candidates[lower].total_after >= total_after:
                break
            to_merge = candidates[lower]
            del candidates[lower:]
            start = to_merge.start
            total_before = to_merge.total_before
            lower = to_merge.lower
        candidates.append(
            _Candidate(start, index + 1, total_before, total_after, lower)
        )
    return [
        Segment(c.start, c.stop, c.total_after - c.total_before) for c in candidates
    ]
