"""A hierarchical k-means tree over unit vectors, with best-bin-first search."""

import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 12


@dataclass(frozen=True)
class KMeansTree:
    """Stores each node's centroid and children. Node 0 is the root; parents precede children."""

    centres: np.ndarray
    children: list[range]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            leaves[indices] = node
            if children := self.children[node]:
                nearest = _nearest_centroids(
                    vectors[indices], self.centres[children.start : children.stop]
                )
                stack += [
                    (children[n], indices[nearest == n]) for n in np.unique(nearest)
                ]
        return leaves

    def grafted(self, subtrees: Mapping[int, "KMeansTree"]) -> "KMeansTree":
        """Return a copy of this tree with each leaf in `subtrees` expanded into its subtree."""
        centroids = [self.centres]
        children = list(self.children)
        for leaf, subtree in sorted(subtrees.items()):
            offset = len(children) - 1
            reindexed = [
                range(ids.start + offset, ids.stop + offset) for ids in subtree.children
            ]
            children[leaf] = reindexed[0]
            children += reindexed[1:]
            centroids.append(subtree.centres[1:])
        return KMeansTree(np.concatenate(centroids), children)

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, using a priority queue of unvisited nodes."""
        heap = [(0.0, 0)]
        while heap:
            _, node = heapq.heappop(heap)
            children = self.children[node]
            if not children:
                yield node
                continue
            distances = _distances(query, self.centres[children.start : children.stop])
            for branch in zip(distances.tolist(), children, strict=True):
                heapq.heappush(heap, branch)


def fit_tree(sample: np.ndarray, branching: int, leaf_size: int) -> KMeansTree:
    """Split `sample` with k-means until each leaf has at most `leaf_size` distinct vectors."""
    rng = np.random.default_rng(0)
    queue = [np.unique(sample, axis=0)]
    centroids = [np.zeros(sample.shape[1])]
    children = []
    while queue:
        vectors = queue.pop(0)
        num_clusters = min(branching, -(-len(vectors) // leaf_size))
        clusters = _k_means(vectors, num_clusters, rng) if num_clusters > 1 else []
        clusters = clusters if len(clusters) > 1 else []
        children.append(range(len(centroids), len(centroids) + len(clusters)))
        centroids += [cluster.mean(axis=0) for cluster in clusters]
        queue += clusters
    return KMeansTree(np.array(centroids), children)


def _k_means(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    centroids = rng.choice(vectors, num_clusters, replace=False)
    for _ in range(_LLOYD_ITERATIONS):
        nearest = _nearest_centroids(vectors, centroids)
        clusters = [vectors[nearest == cluster] for cluster in np.unique(nearest)]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return _distances(vectors, centroids).argmin(axis=1)


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, omitting the unit vectors' constant norm term of 1."""
    return (centroids**2).sum(axis=1) - 2 * vectors @ centroids.T
