"""Random-projection trees with spill (Dasgupta and Freund, 2008; Liu et al., 2004).

Each node splits its unit vectors by a random hyperplane through their centroid. Vectors close to
the hyperplane are assigned to both children, so near neighbours are rarely separated.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count
from math import sqrt

import numpy as np

from gaugeline.llm.arrays import RaggedArray, splitmix64

_DIRECTIONS = 1024
# Overlap on each side of a split, relative to the projected distance of a pair at the threshold.
_SPILL = 0.3
_CHILD_FRACTION = 0.54
_MIN_SPLIT_SIZE = 32
_PROBES = 2048
_DEDUP_BLOCK_ROWS = 512


@dataclass(frozen=True)
class ForestSettings:
    """Settings for building a random-projection forest.

    Leaves hold about ``leaf_size`` vectors, so tree depth grows with the data. Centroids are
    estimated from at most ``sample_size`` vectors. Trees are added until pairs at the similarity
    threshold share a leaf at the target ``recall``; more similar pairs have higher recall.
    """

    leaf_size: int = 384
    min_trees: int = 8
    recall: float = 0.999
    sample_size: int = 8192
    seed: int = 0


class Tree:
    """A spill tree whose node centroids and sizes are estimated from a sample.

    Nodes deeper than the sample supports inherit their parent's centroid and a fraction of its
    size. A node is identified by a hash of its path, which also selects its projection direction.
    """

    def __init__(
        self, forest: Forest, number: int, sample: np.ndarray, rows_per_point: float
    ):
        self._directions = forest.directions
        self._spill = forest.spill
        self._leaf_size = forest.settings.leaf_size
        self._root = splitmix64(np.array([number]))
        centroids, sizes, children = [], [], []

        def build_node(points: np.ndarray, path: np.ndarray) -> int:
            node = len(centroids)
            centroids.append(points.mean(axis=0))
            sizes.append((len(points) - 1) * rows_per_point)
            children.append([node, node])
            if sizes[node] > self._leaf_size and len(points) >= _MIN_SPLIT_SIZE:
                projection = (points - centroids[node]) @ self._direction(path)[0]
                children[node] = [
                    build_node(points[mask], child_path)
                    for mask, child_path in self._sides(projection, path)
                ]
            return node

        build_node(sample, self._root)
        self._centres, self._sizes, self._children = map(
            np.array, (centroids, sizes, children)
        )

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and leaf ids, one entry per leaf assignment."""
        row = np.arange(len(vectors))
        node = np.zeros(len(vectors), np.intp)
        state, assignments = (
            row,
            self._root.repeat(len(row)),
            node,
            self._sizes[node],
        ), []
        while True:
            row, path, _, size = state
            is_leaf = size <= self._leaf_size
            assignments.append((row[is_leaf], path[is_leaf].view(np.int64)))
            if is_leaf.all():
                return tuple(map(np.concatenate, zip(*assignments)))
            row, path, node, size = (column[~is_leaf] for column in state)
            centred = vectors[row] - self._centres[node]
            projection = np.einsum("ij,ij->i", centred, self._direction(path))
            child_states = []
            for child, (mask, child_path) in zip(
                self._children[node].T, self._sides(projection, path)
            ):
                child_size = np.where(
                    child == node, size * _CHILD_FRACTION, self._sizes[child]
                )
                child_states.append(
                    (row[mask], child_path[mask], child[mask], child_size[mask])
                )
            state = tuple(map(np.concatenate, zip(*child_states)))

    def _direction(self, path: np.ndarray) -> np.ndarray:
        return self._directions[path % np.uint64(len(self._directions))]

    def _sides(
        self, projection: np.ndarray, path: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the membership mask and path hash for each child."""
        left_path = splitmix64(path + np.uint64(1))
        right_path = splitmix64(path + np.uint64(2))
        return [
            (projection <= self._spill, left_path),
            (projection >= -self._spill, right_path),
        ]


class Forest:
    """A forest of spill trees for ``total`` unit vectors, built from a uniform ``sample``."""

    def __init__(
        self, sample: np.ndarray, total: int, threshold: float, settings: ForestSettings
    ):
        rng = np.random.default_rng(settings.seed)
        dimensions = sample.shape[1]
        rows_per_point = total / len(sample)
        self.settings = settings
        self.directions = unit(rng.normal(size=(_DIRECTIONS, dimensions))).astype(
            np.float32
        )
        self.spill = _SPILL * sqrt(2 * (1 - threshold) / dimensions)
        self.trees: list[Tree] = []

        sample = _deduplicate_sample(sample.astype(np.float32), threshold)
        probes = np.resize(sample, (_PROBES, dimensions))
        neighbours = _rotate_randomly(probes, threshold, rng)
        recalled = set()
        for number in count(1):
            tree = Tree(self, number, sample, rows_per_point)
            self.trees.append(tree)
            collisions = set(zip(*tree.leaves(probes))) & set(
                zip(*tree.leaves(neighbours))
            )
            recalled.update(row for row, _ in collisions)
            if (
                number >= settings.min_trees
                and len(recalled) >= settings.recall * _PROBES
            ):
                break

    def leaves(self, vectors: np.ndarray) -> RaggedArray:
        """Return each unit vector's leaf ids across all trees."""
        vectors = vectors.astype(np.float32)
        rows, leaves = map(
            np.concatenate, zip(*(tree.leaves(vectors) for tree in self.trees))
        )
        return RaggedArray.from_counts(leaves[np.argsort(rows)], np.bincount(rows))


def unit(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero rows in double precision, avoiding overflow and underflow."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _deduplicate_sample(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Keep one vector from each group of near-duplicates in the sample.

    No hyperplane can split such a group, so it must not bias the centroids or deepen a tree.
    """
    is_duplicate = np.zeros(len(sample), bool)
    for start in range(0, len(sample), _DEDUP_BLOCK_ROWS):
        is_similar = sample[start : start + _DEDUP_BLOCK_ROWS] @ sample.T >= threshold
        for row, neighbours in enumerate(is_similar, start):
            if not is_duplicate[row]:
                is_duplicate[row + 1 :] |= neighbours[row + 1 :]
    return sample[~is_duplicate]


def _rotate_randomly(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Randomly rotate each unit vector to the given cosine similarity with the original."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-6)
    return unit(cosine * vectors + sqrt(1 - cosine**2) * orthogonal).astype(np.float32)
