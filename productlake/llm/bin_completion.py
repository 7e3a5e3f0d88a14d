"""Bin packing by bin completion (Korf, "A New Algorithm for Optimal Bin Packing", 2002).

Items of equal size are interchangeable, so the input is a histogram ``counts[size]`` and a bin is a tuple
of item sizes. The bin capacity is ``len(counts) - 1``.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, islice

import numpy as np

Bin = tuple[int, ...]

# Only this many of the deepest search levels keep their iterators in memory. The others recreate them on backtracking.
LIVE_LEVELS = 64


def best_fit_decreasing(counts: list[int]) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    capacity = len(counts) - 1
    bins = []
    bins_by_residual = defaultdict(list)
    residuals = []
    for size in reversed(np.repeat(np.arange(len(counts)), counts).tolist()):
        index = bisect_left(residuals, size)
        if index == len(residuals):
            bins.append([])
            residual, target_bin = capacity, bins[-1]
        else:
            residual = residuals.pop(index)
            target_bin = bins_by_residual[residual].pop()
        target_bin.append(size)
        if residual > size:
            insort(residuals, residual - size)
            bins_by_residual[residual - size].append(target_bin)
    return [tuple(sizes) for sizes in bins]


def lower_bound(counts: list[int]) -> int:
    """Return a lower bound on the bin count, accounting for space next to large items that smaller ones cannot fill."""
    capacity = len(counts) - 1
    waste = carry = 0
    for residual in range((capacity + 1) // 2):
        carry += residual * (counts[residual] - counts[capacity - residual])
        waste = waste + max(-carry, 0)
        carry = max(carry, 0)
    return -(-(_total_size(counts) + waste) // capacity)


def pack_counts(counts: list[int], steps: float) -> list[Bin]:
    """Return the best packing found by branch and bound within a budget of about ``steps`` steps.

    The result is never worse than best-fit decreasing, and is optimal if the budget is not exhausted. Each search
    level completes the bin of the largest remaining item, least waste first. A branch is pruned once it wastes more
    space than a packing with one bin fewer than the incumbent allows.
    """
    capacity = len(counts) - 1
    total_size = _total_size(counts)
    min_bins = lower_bound(counts)
    incumbent = best_fit_decreasing(counts)
    state = _SearchState(list(counts), steps)
    path = []
    iterators = [None]
    num_tried = [0]
    total_waste = 0
    while len(incumbent) > min_bins and iterators and state.steps > 0:
        max_waste = (len(incumbent) - 1) * capacity - total_size - total_waste
        iterators[-1] = iterators[-1] or islice(
            state.completions(max_waste), num_tried[-1], None
        )
        candidate = next(iterators[-1], None)
        if candidate is not None and capacity - sum(candidate) <= max_waste:
            num_tried[-1] += 1
            state.add(candidate, -1)
            path.append(candidate)
            total_waste += capacity - sum(candidate)
            iterators.append(None)
            num_tried.append(0)
            if len(iterators) > LIVE_LEVELS:
                iterators[-LIVE_LEVELS] = None
            if len(path) * capacity - total_waste < total_size:
                continue
            incumbent = list(path)
        del iterators[-1], num_tried[-1]
        if path:
            total_waste -= capacity - sum(path[-1])
            state.add(path.pop(), 1)
    return (
        min(incumbent, path + best_fit_decreasing(state.counts), key=len)
        if path
        else incumbent
    )


def _total_size(counts: list[int]) -> int:
    return sum(size * count for size, count in enumerate(counts))


class _SearchState:
    """Tracks the unpacked items and the remaining step budget."""

    def __init__(self, counts: list[int], steps: float):
        self.counts, self.steps = counts, steps
        self._present = sum(1 << size for size, count in enumerate(counts) if count)

    def add(self, sizes: Bin, delta: int) -> None:
        for size in sizes:
            self.counts[size] += delta
            self._present = (
                self._present | 1 << size
                if self.counts[size]
                else self._present & ~(1 << size)
            )

    def completions(self, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated bins that contain the largest item and waste at most ``max_waste``, fullest first."""
        self.steps -= 1
        largest = self._present.bit_length() - 1
        residual = len(self.counts) - 1 - largest
        if not residual or self.counts[residual] > (residual == largest):
            yield (largest, residual) if residual else (largest,)
            return
        size_counts = [
            (size, self.counts[size] - (size == largest))
            for size in compress(range(residual + 1), self.counts)
        ]
        sums = _subset_sums(size_counts, residual)
        for total in range(residual, max(residual - max_waste, 0) - 1, -1):
            if sums[-1] >> total & 1:
                for completion in _enumerate_completions(
                    total, size_counts, len(size_counts), sums
                ):
                    self.steps -= 1
                    if self.steps < 0:
                        return
                    if not self._is_dominated(largest, completion, residual - total):
                        yield largest, *completion

    def _is_dominated(self, largest: int, completion: Bin, waste: int) -> bool:
        """Check whether an item outside the bin could replace one smaller item, or several of no greater total size."""
        self.add((largest, *completion), -1)
        excluded_sizes = self._present
        self.add((largest, *completion), 1)
        single_sums = multi_sums = 0
        for size in completion:
            multi_sums |= (single_sums | multi_sums) << size
            single_sums |= 1 << size
        return bool(excluded_sizes & multi_sums) or any(
            excluded_sizes & (single_sums | multi_sums) << gain
            for gain in range(1, waste + 1)
        )


def _subset_sums(size_counts: list[tuple[int, int]], max_sum: int) -> list[int]:
    """Return a bitset of the reachable subset sums up to ``max_sum`` for each prefix of ``size_counts``, empty first."""
    sums, full_mask = [1], (2 << max_sum) - 1
    for size, count in size_counts:
        reachable = sums[-1]
        count = min(count, max_sum // size)
        batch = 1
        while count > 0 and reachable != full_mask:
            reachable |= reachable << size * min(batch, count) & full_mask
            count, batch = count - batch, 2 * batch
        sums.append(reachable)
    return sums


def _enumerate_completions(
    total: int, size_counts: list[tuple[int, int]], num_sizes: int, sums: list[int]
) -> Iterator[Bin]:
    """Yield every combination of the ``num_sizes`` smallest sizes that sums to ``total``, largest items first."""
    if not total:
        yield ()
        return
    for index in reversed(
        range(bisect_left(size_counts, (total + 1, 0), hi=num_sizes))
    ):
        if not sums[index + 1] >> total & 1:
            return
        size, count = size_counts[index]
        for copies in range(min(count, total // size), 0, -1):
            if sums[index] >> (total - copies * size) & 1:
                for rest in _enumerate_completions(
                    total - copies * size, size_counts, index, sums
                ):
                    yield (size,) * copies + rest
