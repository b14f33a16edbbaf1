"""A forest of random-projection trees over unit vectors (Dasgupta and Freund, 2008)."""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Complete binary trees stored in heap layout: node n has children 2n and 2n + 1.

    A vector is routed right if its projection onto the node's normal exceeds the node's offset.
    Leaf ids are unique across the forest.
    """

    normals: np.ndarray  # indexed by (tree, node, dimension)
    offsets: np.ndarray  # indexed by (tree, node)
    sizes: np.ndarray  # sample point counts, indexed by (tree, leaf)

    @classmethod
    def grow(cls, sample: np.ndarray, n_trees: int, depth: int, seed: int) -> "Forest":
        """Build the trees, splitting each node at the median along the line between two of its points.

        A little noise keeps the direction defined when the points are equal or the node is empty.
        """
        rng = np.random.default_rng(seed)
        normals = 1e-4 * rng.standard_normal(
            (n_trees, 2**depth, sample.shape[1]), np.float32
        )
        offsets = np.zeros((n_trees, 2**depth))
        sizes = np.zeros((n_trees, 2**depth), np.int64)
        stack = [(tree, 1, sample) for tree in range(n_trees)]
        while stack:
            tree, node, points = stack.pop()
            if node >= 2**depth:
                sizes[tree, node - 2**depth] = len(points)
                continue
            normal = normals[tree, node]
            if len(points):
                normal += np.subtract(*points[rng.integers(len(points), size=2)])
            normal /= np.linalg.norm(normal)
            projections = points @ normal
            offsets[tree, node] = np.median(projections) if len(points) else 0.0
            right_mask = projections > offsets[tree, node]
            stack += [
                (tree, 2 * node, points[~right_mask]),
                (tree, 2 * node + 1, points[right_mask]),
            ]
        return cls(normals, offsets, sizes)

    @property
    def dimensions(self) -> int:
        return self.normals.shape[2]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in each tree."""
        n_trees, leaves_per_tree = self.offsets.shape
        trees = np.arange(n_trees)
        nodes = np.ones((len(vectors), n_trees), np.int32)
        for _ in range(leaves_per_tree.bit_length() - 1):
            projections = np.einsum("vd,vtd->vt", vectors, self.normals[trees, nodes])
            nodes = 2 * nodes + (projections > self.offsets[trees, nodes])
        return (trees * leaves_per_tree + nodes - leaves_per_tree).astype(np.int32)

    def best_leaves(
        self, query: np.ndarray, min_leaves: int, min_rows: int
    ) -> list[int]:
        """Return the first ``min_leaves`` to probe, plus any needed to guarantee ``min_rows`` rows."""
        selected_leaves = []
        rows_by_tree = [0] * len(self.sizes)
        for leaf in self.visit(query):
            selected_leaves.append(leaf)
            rows_by_tree[leaf // self.sizes.shape[1]] += self.sizes.item(leaf)
            if len(selected_leaves) >= min_leaves and max(rows_by_tree) >= min_rows:
                break
        return selected_leaves

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees in best-first order.

        The trees share one priority queue of unexplored branches. A branch's cost is the sum of
        squared distances from the query to the splitting hyperplanes crossed to reach it.
        """
        n_trees, leaves_per_tree = self.offsets.shape
        queue = [(0.0, tree, 1) for tree in range(n_trees)]
        while queue:
            cost, tree, node = heappop(queue)
            while node < leaves_per_tree:
                margin = float(
                    self.normals[tree, node] @ query - self.offsets[tree, node]
                )
                node = 2 * node + (margin > 0)
                heappush(queue, (cost + margin**2, tree, node ^ 1))
            yield tree * leaves_per_tree + node - leaves_per_tree
