"""Streaming top-k selection within multiple score windows, updated as a task processes its rows."""

import numpy as np

from productlake.llm.arrays import concat_ranges

# Sentinel score for an unused slot. Unlike the minimum int64, it can be negated without overflow.
EMPTY_SLOT = -np.iinfo(np.int64).max


class ScoreWindows:
    """Tracks the ``top_k`` rows in each score window from ``min_scores`` to ``max_scores``, inclusive.

    Windows are listed in anchor order, and ``counts`` gives the number of windows per anchor (at least one).

    An anchor's batches must arrive in increasing id order. Ties go to the lower id, so a full window only accepts
    scores above its current minimum, and the anchor's threshold rises accordingly.
    """

    def __init__(
        self,
        counts: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
        top_k: int,
    ):
        self._counts = counts
        self._firsts = np.cumsum(counts) - counts
        self._lows = min_scores.copy()
        self._highs = max_scores
        self._wanted = top_k
        self._ids, self._scores = np.full((2, len(min_scores), top_k), EMPTY_SLOT)

    def thresholds(self, anchors: np.ndarray) -> np.ndarray:
        """Return, for each anchor, the lowest score that any of its windows would still accept."""
        counts = self._counts[anchors]
        return np.minimum.reduceat(
            self._lows[concat_ranges(self._firsts[anchors], counts)],
            np.cumsum(counts) - counts,
        )

    def offer(self, anchors: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge each scored row into the top k of every window of its anchor that accepts the score."""
        counts = self._counts[anchors]
        windows = concat_ranges(self._firsts[anchors], counts)
        ids = np.repeat(ids, counts)
        scores = np.repeat(scores, counts)
        in_range = (self._lows[windows] <= scores) & (scores <= self._highs[windows])
        updated = np.unique(windows[in_range])
        windows = np.append(np.repeat(updated, self._wanted), windows[in_range])
        ids = np.append(self._ids[updated], ids[in_range])
        scores = np.append(self._scores[updated], scores[in_range])
        order = np.lexsort((ids, -scores, windows))
        top_rows = order[
            np.searchsorted(windows[order], updated)[:, None] + np.arange(self._wanted)
        ]
        self._ids[updated], self._scores[updated] = ids[top_rows], scores[top_rows]
        self._lows[updated] = np.maximum(
            self._lows[updated], (scores[top_rows] + 1).min(axis=1, initial=-EMPTY_SLOT)
        )

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the window index, id and score of every retained row."""
        is_used = self._scores > EMPTY_SLOT
        return is_used.nonzero()[0], self._ids[is_used], self._scores[is_used]
