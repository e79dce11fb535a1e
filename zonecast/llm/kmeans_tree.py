"""A hierarchical k-means tree over unit vectors, with best-bin-first search (Muja and Lowe, 2014)."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LLOYD_ITERATIONS = 10


def _spherical_kmeans(
    vectors: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Run spherical k-means and return the centroids of non-empty clusters and each vector's cluster index."""
    centroids = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(LLOYD_ITERATIONS):
        sums = np.eye(k)[(vectors @ centroids.T).argmax(axis=1)].T @ vectors
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    non_empty_clusters, labels = np.unique(
        (vectors @ centroids.T).argmax(axis=1), return_inverse=True
    )
    return centroids[non_empty_clusters], labels


@dataclass(frozen=True)
class KMeansTree:
    """A tree node. ``centres`` holds the centroids of its ``children``, if any; ``leaves`` is its leaf id range."""

    leaves: range
    centres: np.ndarray | None = None
    children: tuple[KMeansTree, ...] = ()

    @classmethod
    def fit(
        cls, vectors: np.ndarray, branching: int, leaf_size: int, first_leaf: int = 0
    ) -> KMeansTree:
        """Recursively split the vectors into at most ``branching`` clusters, down to about ``leaf_size`` per leaf."""
        k = min(branching, math.floor(len(vectors) / leaf_size + 0.5))
        if k >= 2:
            centroids, labels = _spherical_kmeans(
                vectors, k, np.random.default_rng([first_leaf, len(vectors)])
            )
            if len(centroids) >= 2:
                children, next_leaf = [], first_leaf
                for cluster_id in range(len(centroids)):
                    children.append(
                        cls.fit(
                            vectors[labels == cluster_id],
                            branching,
                            leaf_size,
                            next_leaf,
                        )
                    )
                    next_leaf = children[-1].leaves.stop
                return cls(range(first_leaf, next_leaf), centroids, tuple(children))
        return cls(range(first_leaf, first_leaf + 1))

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id by descending to the nearest centroid at every level."""
        leaf_ids = np.full(len(vectors), self.leaves.start, np.int32)
        if self.children:
            labels = (vectors @ self.centres.T).argmax(axis=1)
            for cluster_id in np.unique(labels):
                leaf_ids[labels == cluster_id] = self.children[cluster_id].assign(
                    vectors[labels == cluster_id]
                )
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order.

        The search descends to the nearest centroid at each level and adds its siblings to a priority queue.
        After each leaf, it resumes from the queued branch whose centroid is nearest to the query.
        """
        queue = [(0.0, 0, self)]
        while queue:
            node = heapq.heappop(queue)[-1]
            while node.children:
                distances = (1 - node.centres @ query).tolist()
                branches = zip(
                    distances,
                    (child.leaves.start for child in node.children),
                    node.children,
                    strict=True,
                )
                (*_, node), *siblings = sorted(branches)
                for branch in siblings:
                    heapq.heappush(queue, branch)
            yield node.leaves.start
