"""A hierarchical k-means tree and its best-bin-first traversal.

Based on Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data" (2014).
"""

import heapq
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np

LLOYD_ITERATIONS = 12


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree stored in breadth-first order. Node ``n`` has the children ``range(firsts[n], firsts[n + 1])``."""

    centers: np.ndarray
    firsts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, leaf_size: float, branching: int) -> "KMeansTree":
        """Build a tree by splitting the distinct sample vectors until no leaf has more than ``leaf_size`` of them."""
        rng = np.random.default_rng(0)
        centers = [np.zeros(sample.shape[1])]
        child_offsets = []
        queue = deque([np.unique(sample, axis=0)])
        while queue:
            vectors = queue.popleft()
            child_offsets.append(len(centers))
            if len(vectors) > leaf_size:
                centroids = _fit_kmeans(
                    vectors, min(branching, ceil(len(vectors) / leaf_size)), rng
                )
                labels = _find_nearest_centers(vectors, centroids)
                if len(used_labels := np.unique(labels)) > 1:
                    centers.extend(centroids[used_labels])
                    queue.extend(vectors[labels == child] for child in used_labels)
        return cls(np.array(centers), np.array([*child_offsets, len(centers)]))

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int64)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, row_indices = stack.pop()
            start, end = self.firsts[node : node + 2]
            leaves[row_indices] = node
            if start < end:
                labels = _find_nearest_centers(
                    vectors[row_indices], self.centers[start:end]
                )
                stack += [
                    (start + child, row_indices[labels == child])
                    for child in np.unique(labels)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order: descend to a leaf, then resume at the nearest unexplored branch."""
        heap = [(0.0, 0)]
        while heap:
            _, node = heapq.heappop(heap)
            while (start := self.firsts[node]) < (end := self.firsts[node + 1]):
                distances = np.square(self.centers[start:end] - query).sum(axis=1)
                (_, node), *siblings = sorted(
                    zip(distances.tolist(), range(start, end))
                )
                for branch in siblings:
                    heapq.heappush(heap, branch)
            yield node


def _find_nearest_centers(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centre.

    Distances are computed relative to the first centre to avoid losing precision when vectors are very close together.
    """
    offsets = centers - centers[0]
    return (
        (offsets * (centers + centers[0])).sum(axis=1) - 2 * (vectors @ offsets.T)
    ).argmin(axis=1)


def _fit_kmeans(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = rng.choice(vectors, num_clusters, replace=False)
    for _ in range(LLOYD_ITERATIONS):
        membership = (
            _find_nearest_centers(vectors, centroids)
            == np.arange(num_clusters)[:, None]
        )
        sizes = membership.sum(axis=1, keepdims=True)
        centroids = np.where(
            sizes > 0,
            membership.astype(float) @ vectors / np.maximum(sizes, 1),
            centroids,
        )
    return centroids
