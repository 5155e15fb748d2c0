"""A hierarchical k-means tree with best-bin-first search (Muja and Lowe, VISAPP 2009)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

_LLOYD_ITERATIONS = 8


@dataclass
class Node:
    """A numbered leaf, or an internal node with a centroid and a score margin for each child.

    ``reaches`` holds the margins: how much a child's best leaf is expected to exceed its centroid
    in inner product with a unit query. They make scores comparable across tree depths.
    """

    leaf_no: int = -1
    children: list["Node"] = field(default_factory=list)
    centres: np.ndarray | None = None
    reaches: np.ndarray | None = None


class KMeansTree:
    """Recursively splits a sample up to ``branching`` ways into leaves of about ``leaf_size``.

    Leaves are numbered depth-first, so leaves with nearby numbers are close in vector space.
    """

    def __init__(self, sample: np.ndarray, leaf_size: float, branching: int, seed: int):
        self.n_leaves = 0
        self.root = self._grow(
            sample, leaf_size, branching, np.random.default_rng(seed)
        )[0]

    def _grow(
        self,
        points: np.ndarray,
        leaf_size: float,
        branching: int,
        rng: np.random.Generator,
    ) -> tuple[Node, np.ndarray]:
        """Build the subtree for ``points`` and return its root and leaf centroids."""
        n_children = min(branching, round(len(points) / leaf_size))
        centroids, labels = (
            _fit_kmeans(points, n_children, rng) if n_children > 1 else ([], [])
        )
        if len(centroids) < 2:
            self.n_leaves += 1
            return Node(self.n_leaves - 1), points.mean(axis=0, keepdims=True)
        children, leaf_centroids = zip(
            *[
                self._grow(points[labels == label], leaf_size, branching, rng)
                for label in range(len(centroids))
            ]
        )
        margins = [
            np.sqrt(leaves.var(axis=0).mean() * 2 * np.log(len(leaves)))
            for leaves in leaf_centroids
        ]
        return Node(-1, list(children), centroids, np.array(margins)), np.vstack(
            leaf_centroids
        )

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest centroid at every level."""
        leaves = np.empty(len(vectors), np.int32)
        stack = [(self.root, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if node.children:
                labels = _find_nearest_centroids(vectors[rows], node.centres)
                stack += [
                    (node.children[label], rows[labels == label])
                    for label in np.unique(labels)
                ]
            else:
                leaves[rows] = node.leaf_no
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf numbers best-bin-first, using a priority queue of unexplored branches."""
        query_norm = np.linalg.norm(query)
        queue, n_queued = [(0.0, 0, self.root)], 1
        while queue:
            node = heapq.heappop(queue)[2]
            if not node.children:
                yield node.leaf_no
                continue
            scores = node.centres @ query + query_norm * node.reaches
            for score, child in zip(scores.tolist(), node.children):
                heapq.heappush(queue, (-score, n_queued, child))
                n_queued += 1


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - np.vecdot(centroids, centroids) / 2).argmax(axis=1)


def _fit_kmeans(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids of up to ``k`` non-empty clusters and each point's cluster label."""
    centroids = points[rng.choice(len(points), k, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        non_empty, labels = np.unique(
            _find_nearest_centroids(points, centroids), return_inverse=True
        )
        one_hot = np.eye(len(non_empty))[labels]
        centroids = one_hot.T @ points / one_hot.sum(axis=0)[:, None]
    return centroids, labels
