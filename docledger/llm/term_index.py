"""Inverted index for finding passages that contain a given fraction of a probe's total IDF.

A probe's most frequent terms match most passages and carry little weight. They are not indexed
and are assumed present, so the overlap is never underestimated and there are no false negatives.
"""

from dataclasses import dataclass

import numpy as np

from docledger.llm.batches import enumerate_runs, sizes_to_offsets

# Fraction of the required weight that may be assumed present. Only affects performance.
_DEFAULT_ESTIMATE = 0.5


@dataclass(frozen=True)
class TermIndex:
    """Postings for term ``t`` are ``probes`` and ``weights`` at ``bounds[t]:bounds[t + 1]``."""

    bounds: np.ndarray
    probes: np.ndarray
    weights: np.ndarray
    needed: np.ndarray

    @classmethod
    def of(cls, probes: np.ndarray, idf: np.ndarray, min_overlap: float) -> "TermIndex":
        """Build the index from one row of terms per probe, counting every occurrence of a term."""
        terms = np.take_along_axis(probes, np.argsort(idf[probes], axis=1), axis=1)
        weights = idf[terms]
        required = min_overlap * weights.sum(axis=1)
        is_pruned = weights.cumsum(axis=1) <= _DEFAULT_ESTIMATE * required[:, None]
        probe_ids, positions = np.nonzero(~is_pruned)
        pairs = np.stack([terms[probe_ids, positions], probe_ids])
        (term_ids, probe_ids), term_counts = np.unique(
            pairs, axis=1, return_counts=True
        )
        return cls(
            sizes_to_offsets(np.bincount(term_ids, minlength=len(idf))),
            probe_ids,
            (idf[term_ids] * term_counts).astype(np.float32),
            required - (weights * is_pruned).sum(axis=1),
        )

    def may_hold(self, passages: np.ndarray) -> np.ndarray:
        """Return a mask of (passage, probe) pairs that may overlap enough, ignoring term order."""
        terms = np.sort(passages)
        unique_terms = terms * (np.diff(terms, prepend=0) > 0)
        overlap = np.zeros((len(passages), len(self.needed)), np.float32)
        # Each column updates a pair at most once, which bounds memory even for similar probes.
        for column in unique_terms.T:
            starts = self.bounds[column]
            rows, positions = enumerate_runs(self.bounds[column + 1] - starts)
            postings = starts[rows] + positions
            overlap[rows, self.probes[postings]] += self.weights[postings]
        return overlap >= self.needed
