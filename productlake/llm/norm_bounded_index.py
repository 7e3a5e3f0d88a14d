"""An inverted index that finds the vectors whose inner product with a query reaches a threshold.

Based on Anastasiu and Karypis, "L2AP: Fast Cosine Similarity Search with Prefix L-2 Norm Bounds" (2014). By the
Cauchy-Schwarz inequality, the unprocessed dimensions contribute at most the product of the two vectors' suffix norms.
"""

from typing import NamedTuple

import numpy as np

BANDS = 4
COMPONENTS_PER_BATCH = 2**17
# Bounds are computed in floating point, so they are relaxed by this fraction of the maximum possible score.
ROUNDING_TOLERANCE = 1e-9


class Postings(NamedTuple):
    """Posting lists for a band of dimensions: the rows with an indexed value in the band, and those values as a matrix."""

    dimensions: slice
    rows: np.ndarray
    values: np.ndarray


class NormBoundedIndex:
    """An index of integer vectors for queries whose threshold is at least ``reach`` times their norm.

    Dimensions are ordered sparsest first. Each row is indexed only up to its entry in ``cuts``, where its suffix norm
    drops below ``reach``, so no query can meet its threshold from the unindexed dimensions alone.
    """

    def __init__(self, vectors: np.ndarray, reach: float):
        self._order = np.lexsort(
            (
                -np.square(vectors, dtype=float).sum(axis=0),
                np.count_nonzero(vectors, axis=0),
            )
        )
        self._vectors = vectors[:, self._order]
        self._norms = suffix_norms(self._vectors)
        self.cuts = (self._norms[:, :-1] >= reach * (1 - ROUNDING_TOLERANCE)).sum(
            axis=1
        )
        self.postings = []
        for band in filter(len, np.array_split(np.arange(vectors.shape[1]), BANDS)):
            values = np.where(band < self.cuts[:, None], self._vectors[:, band], 0.0)
            row_idx = np.flatnonzero(values.any(axis=1))
            self.postings.append(
                Postings(slice(band[0], band[-1] + 1), row_idx, values[row_idx])
            )

    def candidates(
        self, queries: np.ndarray, thresholds: np.ndarray, allowed: np.ndarray
    ) -> np.ndarray:
        """Return the rows-by-queries mask of ``allowed`` pairs that the norm bounds cannot prune.

        Scores are accumulated band by band. After each band, a pair is pruned if its suffix norms cannot close the
        gap to the threshold. The remaining posting lists are skipped once all pairs are pruned.
        """
        queries = queries[:, self._order].astype(float)
        query_norms = suffix_norms(queries).T.copy()
        min_scores = thresholds - ROUNDING_TOLERANCE * query_norms[0] * self._norms[
            :, 0
        ].max(initial=0)
        is_candidate = allowed & (
            np.outer(self._norms[:, 0], query_norms[0]) >= min_scores
        )
        score_gap = np.tile(min_scores, (len(is_candidate), 1))
        buffer = np.empty(is_candidate.shape)
        for dimensions, row_idx, values in self.postings:
            if not is_candidate.any():
                break
            row_selector = slice(None) if len(row_idx) == len(is_candidate) else row_idx
            score_gap[row_selector] -= np.matmul(
                values, queries[:, dimensions].T, out=buffer[: len(row_idx)]
            )
            suffix_starts = np.minimum(self.cuts, dimensions.stop)
            query_norms.take(suffix_starts, axis=0, out=buffer, mode="clip")
            buffer *= np.take_along_axis(self._norms, suffix_starts[:, None], axis=1)
            is_candidate &= buffer >= score_gap
        return is_candidate

    def search(
        self, queries: np.ndarray, thresholds: np.ndarray, allowed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, query index and exact score of every allowed pair that meets its query's threshold."""
        row_idx, query_idx = self.candidates(queries, thresholds, allowed).nonzero()
        queries = queries[:, self._order]
        scores = np.empty(len(row_idx), np.int64)
        batch_size = COMPONENTS_PER_BATCH // len(self._order) + 1
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(row_idx), batch_size)
        ):
            scores[batch] = np.einsum(
                "ij,ij->i", self._vectors[row_idx[batch]], queries[query_idx[batch]]
            )
        meets_threshold = scores >= thresholds[query_idx]
        return (
            row_idx[meets_threshold],
            query_idx[meets_threshold],
            scores[meets_threshold],
        )


def suffix_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of every suffix of each vector, ending with 0 for the empty suffix."""
    squares = np.pad(np.square(vectors, dtype=float), ((0, 0), (0, 1)))
    return np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1])
