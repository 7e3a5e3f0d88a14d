"""A learned rank/select index that stores increasing offsets as a piecewise linear model plus one-byte residuals.

Based on Boffa, Ferragina and Vinciguerra, "A Learned Approach to Design Compressed Rank/Select Data Structures" (2022).
"""

from collections.abc import Iterable

import numpy as np

from productlake.llm.arrays import concat_ranges

MAX_ERROR = np.iinfo(np.int8).max


class RankIndex:
    """Rank/select index over a non-empty, strictly increasing sequence of offsets.

    Ranks are zero-based, and the prediction error never exceeds ``max_error``. Offsets are supplied in chunks, which
    are fitted one at a time and not retained.
    """

    def __init__(self, chunks: Iterable[np.ndarray], max_error: int = MAX_ERROR):
        if not 0 <= max_error <= MAX_ERROR:
            raise ValueError(
                f"A residual is one byte, so max_error must be from 0 to {MAX_ERROR}."
            )
        self.max_error = max_error
        self.size = 0
        fitted_chunks = []
        for offsets in filter(len, chunks):
            starts, slopes, residuals = _fit_segments(offsets, max_error)
            fitted_chunks.append(
                (self.size + starts, offsets[starts], slopes, residuals)
            )
            self.size += len(offsets)
        self.firsts, self.bases, self.slopes, self.residuals = map(
            np.concatenate, zip(*fitted_chunks)
        )

    def predict(self, ranks: np.ndarray) -> np.ndarray:
        """Return the predicted offset for each rank, without the residual correction."""
        segments = np.searchsorted(self.firsts, ranks, "right") - 1
        return _predict_offsets(
            self.bases[segments], self.slopes[segments], ranks - self.firsts[segments]
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the exact offset for each rank."""
        return self.predict(ranks) + self.residuals[ranks]

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the offsets below each position. Inverting the linear model narrows the binary search to a short range."""
        segments = np.maximum(np.searchsorted(self.bases, positions, "right") - 1, 0)
        start = self.firsts[segments]
        end = np.append(self.firsts, self.size)[segments + 1]
        estimate = start + (
            (positions - self.bases[segments]) / self.slopes[segments]
        ).astype(np.int64)
        low, high = (
            np.clip(estimate + sign * (self.max_error + 2), start, end)
            for sign in (-1, 1)
        )
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = self.select(middle) < positions[active]
            low[active[is_below]], high[active[~is_below]] = (
                middle[is_below] + 1,
                middle[~is_below],
            )
        return low


def _predict_offsets(
    bases: np.ndarray, slopes: np.ndarray, rank_deltas: np.ndarray
) -> np.ndarray:
    return bases + (slopes * rank_deltas).astype(np.int64)


def _fit_segments(
    offsets: np.ndarray, max_error: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start rank and slope of each segment, and the residual of each offset.

    Each segment interpolates between its first and last offset. Every pass bisects all segments that exceed
    ``max_error``, until none do.
    """
    residuals = np.empty(len(offsets), np.int8)
    slope_by_start = np.zeros(len(offsets))
    starts = np.array([0])
    sizes = np.array([len(offsets)])
    while len(starts):
        slopes = np.maximum(
            (offsets[starts + sizes - 1] - offsets[starts]) / np.maximum(sizes - 1, 1),
            1,
        )
        ranks = concat_ranges(starts, sizes)
        deltas = ranks - np.repeat(starts, sizes)
        errors = offsets[ranks] - _predict_offsets(
            np.repeat(offsets[starts], sizes), np.repeat(slopes, sizes), deltas
        )
        residuals[ranks] = errors
        within_bound = (
            np.maximum.reduceat(np.abs(errors), np.cumsum(sizes) - sizes) <= max_error
        )
        slope_by_start[starts[within_bound]] = slopes[within_bound]
        starts, sizes, half_sizes = (
            starts[~within_bound],
            sizes[~within_bound],
            sizes[~within_bound] // 2,
        )
        starts = np.append(starts, starts + half_sizes)
        sizes = np.append(half_sizes, sizes - half_sizes)
    starts = np.flatnonzero(slope_by_start)
    return starts, slope_by_start[starts], residuals
