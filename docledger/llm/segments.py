"""Find maximal-scoring segments of a sequence and estimate their statistical significance."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


def find_maximal_segments(
    positive_elements: Iterable[tuple[int, float, float]],
) -> list[tuple[int, int, float]]:
    """Return all maximal segments as (first, last, score) in linear time (Ruzzo and Tompa, 1999).

    ``positive_elements`` gives the position of each positive-scoring element and the cumulative
    score before and after it. Other elements affect the result only through these cumulative scores.
    """
    # Entries: (first, last, total before, total after, index of the nearest entry that starts lower).
    stack: list[tuple[int, int, float, float, int]] = []
    for last, start_total, end_total in positive_elements:
        first = last
        while True:
            prev_index = len(stack) - 1
            while prev_index >= 0 and stack[prev_index][2] >= start_total:
                prev_index = stack[prev_index][4]
            if prev_index < 0 or stack[prev_index][3] >= end_total:
                break
            first, start_total = stack[prev_index][0], stack[prev_index][2]
            del stack[prev_index:]
        stack.append((first, last, start_total, end_total, prev_index))
    return [
        (first, last, end_total - start_total)
        for first, last, start_total, end_total, _ in stack
    ]


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null distribution of segment scores in benign text.

    A text of n words is expected to have ``rate * n * exp(-decay * s)`` segments scoring above
    ``s``, so its maximum score follows a Gumbel distribution (Karlin and Altschul, 1990).
    """

    rate: float
    decay: float

    @classmethod
    def fit(
        cls, n_words: float, n_segments: float, total_score: float
    ) -> "ExtremeValueLaw":
        """Fit to segments of benign text. With no segments, decay is 1, as for exact log-odds."""
        return cls(
            (n_segments + 1) / (n_words + 1), (n_segments + 1) / (total_score + 1)
        )

    def surprise(self, scores: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return the negative log E-value (expected number of chance segments scoring as high)."""
        return self.decay * scores - np.log(self.rate * n_words)


def p_value(surprise: np.ndarray) -> np.ndarray:
    """Return the probability that benign text has a segment with at least this ``surprise``."""
    return -np.expm1(-np.exp(-surprise))
