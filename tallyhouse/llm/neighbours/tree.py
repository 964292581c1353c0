"""A hierarchical k-means tree with best-bin-first traversal, based on Muja and Lowe (2009)."""

import heapq
from collections.abc import Iterator

import numpy as np

_LLOYD_STEPS = 10
# Bins are ranked by an optimistic estimate: the inner product this many standard deviations above the centroid's.
_OPTIMISM = 2.0


class KMeansTree:
    """A k-means tree fitted on a sample. Node ids are assigned depth first, so leaves with nearby ids are close in space.

    Nodes are split recursively into up to `branching` clusters until they hold at most `leaf_size` distinct sample vectors.
    """

    def __init__(self, sample: np.ndarray, branching: int, leaf_size: int, seed: int):
        rng = np.random.default_rng(seed)
        sample = np.unique(sample, axis=0)
        self._children: list[list[int]] = []
        centroids, std_devs = [], []
        stack = [(None, sample.mean(axis=0), sample)]
        while stack:
            parent, centroid, members = stack.pop()
            node = len(centroids)
            centroids.append(centroid)
            std_devs.append(np.sqrt(np.mean((members - centroid) ** 2)))
            self._children.append([])
            if parent is not None:
                self._children[parent].append(node)
            if (
                len(members) > leaf_size
                and len(clusters := _k_means(members, branching, rng)) > 1
            ):
                stack += [(node, *cluster) for cluster in clusters]
        self._centres = np.array(centroids)
        self._spreads = np.array(std_devs)
        self.node_count = len(centroids)
        self.leaf_count = sum(not children for children in self._children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest centroid at each level."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, row_indices = stack.pop()
            if not self._children[node]:
                leaves[row_indices] = node
            elif len(row_indices):
                labels = _nearest(
                    vectors[row_indices], self._centres[self._children[node]]
                )
                stack += [
                    (child, row_indices[labels == label])
                    for label, child in enumerate(self._children[node])
                ]
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield leaves in best-bin-first order, using a priority queue of unexplored branches."""
        queue = [(0.0, 0)]
        std_weight = _OPTIMISM * np.linalg.norm(query)
        while queue:
            _, node = heapq.heappop(queue)
            if children := self._children[node]:
                priorities = (
                    self._centres[children] @ query
                    + std_weight * self._spreads[children]
                )
                for branch in zip((-priorities).tolist(), children):
                    heapq.heappush(queue, branch)
            else:
                yield node


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centroids.T - 0.5 * (centroids**2).sum(axis=1), axis=1)


def _k_means(
    vectors: np.ndarray, count: int, rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Run k-means and return the centroid and members of each non-empty cluster."""
    centroids = vectors[
        rng.choice(len(vectors), min(count, len(vectors)), replace=False)
    ]
    for _ in range(_LLOYD_STEPS):
        labels = _nearest(vectors, centroids)
        centroids = np.array(
            [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    labels = _nearest(vectors, centroids)
    return [(centroids[label], vectors[labels == label]) for label in np.unique(labels)]
