"""Blockwise suffix sorting with a difference cover, applied to one task's shard of the corpus.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). Only a sample of the suffixes is
ranked globally. The rest are sorted one bucket at a time by their first ``PERIOD`` bytes. Any two suffixes that are
still tied reach a pair of sampled suffixes within that many bytes, whose ranks break the tie regardless of the length
of the common prefix.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from productlake.llm.arrays import find_run_starts

# A minimal difference cover modulo 64: every residue is the difference of two of its elements.
PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)
SUFFIXES_PER_BUCKET = 2**15

_IS_COVERED = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)
_COVER_INDEX = np.cumsum(_IS_COVERED) - 1
_IS_COVERED_AT_OFFSET = _IS_COVERED[
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD
]
# For each pair of residues, the smallest offset that puts both in the cover.
_COVER_OFFSETS = (_IS_COVERED_AT_OFFSET[:, None] & _IS_COVERED_AT_OFFSET).argmax(axis=2)


class PartialOrdering:
    """A partially sorted permutation: ``order`` holds item indices and ``begins`` flags the start of each tie group."""

    def __init__(self, size: int):
        self.order = np.arange(size)
        self.begins = np.arange(size) == 0

    def refine(self, keys: np.ndarray) -> None:
        """Break ties using ``keys``, given in the current order. Only groups whose keys differ are sorted."""
        key_changes = (keys[1:] != keys[:-1]) & ~self.begins[1:]
        if not key_changes.any():
            return
        group_ids = np.cumsum(self.begins)
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[1:][key_changes]] = True
        positions = np.flatnonzero(needs_sort[group_ids])
        by_key = positions[np.argsort(keys[positions])]
        by_group_and_key = by_key[
            np.sort(group_ids[by_key] << 32 | np.arange(len(positions))) & 0xFFFFFFFF
        ]
        self.order[positions], keys = (
            self.order[by_group_and_key],
            keys[by_group_and_key],
        )
        self.begins[positions[1:]] |= keys[1:] != keys[:-1]

    def ranks(self) -> np.ndarray:
        """Return the zero-based dense rank of each item."""
        ranks = np.empty(len(self.order), np.int32)
        ranks[self.order] = np.cumsum(self.begins) - 1
        return ranks


class SuffixSorter:
    """Sorts the suffixes of a text by their first ``depth`` bytes, treating the text as zero-padded at the end."""

    def __init__(self, text: np.ndarray, depth: int):
        self._depth = depth
        num_periods = (len(text) + depth) // PERIOD + 2
        padded = np.pad(text, (0, (num_periods + 1) * PERIOD - len(text)))
        self._heads = sliding_window_view(padded, PERIOD)
        self._first_words = np.ndarray(len(text), ">u8", padded, strides=1)
        if depth > PERIOD:
            self._rank_sample(
                np.add.outer(np.arange(num_periods) * PERIOD, DIFFERENCE_COVER).ravel()
            )

    def buckets(
        self, starts: np.ndarray, size: int = SUFFIXES_PER_BUCKET
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the suffix array of ``starts`` in consecutive buckets of about ``size`` suffixes.

        Equal suffixes always share a bucket. Each bucket comes with a mask of the suffixes that differ from the
        previous one.
        """
        words = self._first_words[starts] >> np.uint64(8 * max(8 - self._depth, 0))
        stride = max(size // 64, 1)
        splitters = np.unique(
            np.sort(words[::stride])[size // stride :: size // stride]
        )
        bucket_ids = np.searchsorted(splitters, words).astype(np.int32)
        for bucket_id in np.flatnonzero(np.bincount(bucket_ids)):
            suffixes = starts[bucket_ids == bucket_id]
            ordering = self._by_heads(suffixes)
            if self._depth > PERIOD:
                self._resolve_ties(suffixes, ordering)
            yield suffixes[ordering.order], ordering.begins

    def _by_heads(self, starts: np.ndarray) -> PartialOrdering:
        prefixes = self._heads[starts]
        ordering = PartialOrdering(len(starts))
        prefixes[:, self._depth :] = 0
        for words in prefixes.view(">u8").T.astype(np.uint64, order="C"):
            ordering.refine(words[ordering.order])
        return ordering

    def _rank_sample(self, sample: np.ndarray) -> None:
        """Rank the sample by prefix doubling and build a longest common prefix (LCP) lookup for any two ranks.

        Advancing a sampled suffix by a multiple of ``PERIOD`` gives another sampled suffix, so no others are needed.
        """
        ordering = self._by_heads(sample)
        ranks_by_level = [np.append(ordering.ranks(), 0)]
        while (num_periods := 2 ** (len(ranks_by_level) - 1)) * PERIOD < self._depth:
            ordering.refine(
                ranks_by_level[-1].take(
                    ordering.order + num_periods * len(DIFFERENCE_COVER), mode="clip"
                )
            )
            ranks_by_level.append(np.append(ordering.ranks(), 0))
        self._ranks = ranks_by_level.pop()
        distinct = ordering.order[ordering.begins]
        pairs = np.array([distinct[:-1], distinct[1:]])
        lcp = np.zeros(len(distinct) - 1, np.int64)
        for level, ranks in reversed(list(enumerate(ranks_by_level))):
            num_periods = np.equal(*ranks.take(pairs, mode="clip")) * 2**level
            pairs = pairs + num_periods * len(DIFFERENCE_COVER)
            lcp = lcp + num_periods * PERIOD
        lcp += np.not_equal(*self._heads[sample.take(pairs, mode="clip")]).argmax(
            axis=1
        )
        self._shared = _RangeMinimumQuery(
            np.minimum(lcp, self._depth).astype(np.min_scalar_type(self._depth))
        )

    def _resolve_ties(self, starts: np.ndarray, ordering: PartialOrdering) -> None:
        """Quicksort all groups with equal ``PERIOD``-byte prefixes at once, pivoting on each group's middle suffix."""
        is_unresolved = np.ones(len(starts), bool)
        while len(
            positions := np.flatnonzero(
                is_unresolved[ordering.order] & ~_is_singleton(ordering.begins)
            )
        ):
            tied = ordering.order[positions]
            group_starts = find_run_starts(np.cumsum(ordering.begins[positions]))
            sizes = np.diff(group_starts, append=len(positions))
            signs = np.zeros(len(starts), np.int32)
            signs[positions] = self._compare(
                starts[tied], np.repeat(starts[tied[group_starts + sizes // 2]], sizes)
            )
            is_unresolved[tied] = signs[positions] != 0
            ordering.refine(signs)

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return -1, 0 or 1 for each pair of suffixes with equal ``PERIOD``-byte prefixes, without reading the text."""
        offsets = _COVER_OFFSETS[left % PERIOD, right % PERIOD]
        left = self._rank_at(left + offsets)
        right = self._rank_at(right + offsets)
        signs = np.sign(left - right)
        unequal = np.flatnonzero(signs)
        lcp = self._shared.between(
            np.minimum(left, right)[unequal], np.maximum(left, right)[unequal]
        )
        signs[unequal[offsets[unequal] + lcp >= self._depth]] = 0
        return signs

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        periods = positions // PERIOD
        return self._ranks[
            periods * len(DIFFERENCE_COVER) + _COVER_INDEX[positions - periods * PERIOD]
        ]


class _RangeMinimumQuery:
    """Sparse table that answers range minimum queries from two overlapping ranges of power-of-two length."""

    def __init__(self, values: np.ndarray):
        self._table = np.tile(values, (max(len(values).bit_length(), 1), 1))
        for level, (prev_row, next_row) in enumerate(zip(self._table, self._table[1:])):
            np.minimum(
                prev_row[: -(2**level)],
                prev_row[2**level :],
                out=next_row[: -(2**level)],
            )

    def between(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        levels = np.frexp(stops - starts)[1] - 1
        return np.minimum(
            self._table[levels, starts], self._table[levels, stops - (1 << levels)]
        )


def _is_singleton(is_group_start: np.ndarray) -> np.ndarray:
    return is_group_start & np.append(is_group_start[1:], True)
