"""Executor-side routines for training a random forest from histograms of bootstrap samples.

A cell is a combination of feature bins. No split separates rows in the same cell, so their
bootstrap statistics are pre-aggregated and each cell traverses each tree only once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import exp, factorial, inf

import numpy as np
import pyarrow as pa

BLOCK = "cells binary, starts binary, labels binary"
HISTOGRAM = "tree bigint, slots binary, totals binary"

# A node's children are at indices ``left`` and ``left + 1``. A leaf's ``left`` points to itself.
NODE = np.dtype(
    [(name, np.int64) for name in ("left", "feature", "bin")]
    + [(name, np.float64) for name in ("weight", "total", "gain")]
)
_BEYOND_ALL_BINS = np.iinfo(np.int64).max
_NO_GAIN = 1e-14
_BLOCKS_AT_ONCE = 128
_LEVELS_IN_A_WORD = 6

# Inverse CDF lookup table mapping a uniform 16-bit integer to a Poisson(1) bootstrap weight.
_DRAWS = np.searchsorted(
    np.cumsum([exp(-1) / factorial(n) for n in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(float)


def leaves(first_id: int, count: int) -> np.ndarray:
    nodes = np.zeros(count, NODE)
    nodes["left"], nodes["bin"] = (
        np.arange(first_id, first_id + count),
        _BEYOND_ALL_BINS,
    )
    return nodes


def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch into a ``BLOCK`` record. Expects bin columns followed by the label."""
    for batch in batches:
        *bins, labels = (column.to_numpy() for column in batch.columns)
        cells = np.column_stack(bins).astype(np.int32)
        starts = np.flatnonzero(np.diff(cells, axis=0, prepend=-1).any(axis=1)).astype(
            np.int64
        )
        block = {"cells": cells[starts], "starts": starts, "labels": labels}
        yield pa.record_batch(
            {name: [array.tobytes()] for name, array in block.items()}
        )


def generate_bootstrap_weights(
    seed: int, block: int, n_rows: int
) -> Iterator[np.ndarray]:
    """Yield the bootstrap weights for a block's rows, one array per tree."""
    rng = np.random.SFC64([seed % (1 << 64), block])
    while True:
        yield _DRAWS.take(
            rng.random_raw(-(-n_rows // 4)).view(np.uint16)[:n_rows], mode="wrap"
        )


def partial_histograms(
    batches: Iterator[pa.RecordBatch],
    trees: Sequence[np.ndarray],
    depth: int,
    n_bins: int,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each tree's bootstrap weight and label sum per non-empty (leaf, feature, bin)."""
    for blocks in _iter_block_groups(batches, seed):
        for tree_id, tree in enumerate(trees):
            totals = np.zeros((len(blocks[0].cells), len(tree) * n_bins), complex)
            finder = LeafFinder(tree, len(totals), n_bins, depth)
            for block in blocks:
                _accumulate_histograms(
                    totals, block.cells, block.next_sample(), finder, n_bins
                )
            slots = np.flatnonzero(totals.real > 0)
            yield _to_histogram_batch(tree_id, slots, totals.take(slots))


def partial_cell_totals(
    batches: Iterator[pa.RecordBatch], n_trees: int, n_bins: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield each tree's bootstrap weight and label sum per non-empty cell."""
    for blocks in _iter_block_groups(batches, seed):
        cells = np.hstack([block.cells for block in blocks])
        cell_ids = np.ravel_multi_index(cells, (n_bins,) * len(cells))
        slots, inverse = np.unique(cell_ids, return_inverse=True)
        for tree_id in range(n_trees):
            totals = np.zeros(len(slots), complex)
            np.add.at(
                totals,
                inverse,
                np.concatenate([block.next_sample() for block in blocks]),
            )
            yield _to_histogram_batch(tree_id, slots, totals)


def build_tree_from_cells(
    partials: pa.Table, n_features: int, n_bins: int, max_depth: int
) -> np.ndarray:
    """Build all levels of a tree from its :func:`partial_cell_totals`."""
    cell_totals = _merge_histograms(partials, n_bins**n_features)
    nonempty = np.flatnonzero(cell_totals.real > 0)
    cells = np.array(np.unravel_index(nonempty, (n_bins,) * n_features))
    tree = leaves(0, 1)
    for _ in range(max_depth):
        totals = np.zeros((n_features, len(tree) * n_bins), complex)
        _accumulate_histograms(
            totals,
            cells,
            cell_totals[nonempty],
            LeafFinder(tree, n_features, n_bins),
            n_bins,
        )
        previous_size = len(tree)
        tree = _apply_best_splits(totals, tree, n_features, n_bins)
        if len(tree) == previous_size:
            break
    return tree


def split_leaves(
    partials: pa.Table, tree: np.ndarray, n_features: int, n_bins: int
) -> np.ndarray:
    """Grow a tree by one level using its :func:`partial_histograms`."""
    return _apply_best_splits(
        _merge_histograms(partials, n_features * len(tree) * n_bins),
        tree,
        n_features,
        n_bins,
    )


def _to_histogram_batch(
    tree: int, slots: np.ndarray, totals: np.ndarray
) -> pa.RecordBatch:
    packed = {"slots": [slots.astype(np.int32).tobytes()], "totals": [totals.tobytes()]}
    return pa.record_batch({"tree": [tree], **packed})


def _merge_histograms(partials: pa.Table, size: int) -> np.ndarray:
    totals = np.zeros(size, complex)
    for slots, partial_totals in zip(partials["slots"], partials["totals"]):
        slots = np.frombuffer(slots.as_buffer(), np.int32)
        totals[slots] += np.frombuffer(partial_totals.as_buffer(), complex)
    return totals


def _apply_best_splits(
    totals: np.ndarray, tree: np.ndarray, n_features: int, n_bins: int
) -> np.ndarray:
    """Return the tree with each leaf split to minimize squared error, if any split reduces it."""
    totals = totals.reshape(n_features, len(tree), n_bins).swapaxes(0, 1)
    leaf_ids = np.flatnonzero(totals[:, 0].any(axis=1))
    left_totals = totals[leaf_ids].cumsum(axis=2)
    child_totals = np.stack(
        (left_totals, left_totals[..., -1:] - left_totals), axis=-1
    ).reshape(-1, n_features * n_bins, 2)
    weight, total = child_totals.real, child_totals.imag
    mean_diff = np.diff(total / np.maximum(weight, 1))[..., 0]
    gain = mean_diff**2 * weight.prod(axis=2) / weight.sum(axis=2) ** 2
    best_split = gain.argmax(axis=1)
    gain, weight, total = (
        stat[np.arange(len(leaf_ids)), best_split] for stat in (gain, weight, total)
    )

    tree, has_gain = tree.copy(), gain > _NO_GAIN
    tree["weight"][leaf_ids], tree["total"][leaf_ids] = weight.sum(axis=1), total.sum(
        axis=1
    )
    parents = leaf_ids[has_gain]
    children = leaves(len(tree), 2 * has_gain.sum())
    children["weight"], children["total"] = (
        weight[has_gain].ravel(),
        total[has_gain].ravel(),
    )
    tree["left"][parents], tree["gain"][parents] = children["left"][::2], gain[has_gain]
    tree["feature"][parents], tree["bin"][parents] = np.divmod(
        best_split[has_gain], n_bins
    )
    return np.concatenate((tree, children))


class _Block:
    """Rows encoded as complex numbers 1 + label * i, so one sum gives weight and label total."""

    def __init__(
        self, cells: bytes, starts: bytes, labels: bytes, block: int, seed: int
    ):
        self._starts = np.frombuffer(starts, np.int64)
        self._rows = 1 + np.frombuffer(labels) * 1j
        self._samples = generate_bootstrap_weights(seed, block, len(self._rows))
        self.cells = (
            np.frombuffer(cells, np.int32).reshape(len(self._starts), -1).T.copy()
        )

    def next_sample(self) -> np.ndarray:
        """Return the per-cell weight and label sum of the next tree's bootstrap sample."""
        return np.add.reduceat(next(self._samples) * self._rows, self._starts)


def _iter_block_groups(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[list[_Block]]:
    for batch in batches:
        for start in range(0, len(batch), _BLOCKS_AT_ONCE):
            rows = batch.slice(start, _BLOCKS_AT_ONCE).to_pylist()
            yield [_Block(**row, seed=seed) for row in rows]


class LeafFinder:
    """Map cells to their leaves in one tree, or to their nodes at ``depth``.

    Paths through the top levels are encoded as a 64-bit mask. Each feature's bin clears the paths
    to the left of every split it exceeds, and the lowest remaining bit gives the cell's path. The
    deeper levels are traversed node by node.
    """

    def __init__(
        self, tree: np.ndarray, n_features: int, n_bins: int, depth: float = inf
    ):
        self._left, self._feature, self._bin = (
            tree[n].copy() for n in ("left", "feature", "bin")
        )
        is_split = self._left != np.arange(len(tree))
        children = np.column_stack((self._left, self._left + is_split))
        levels, nodes = 0, np.zeros(1, np.intp)
        while levels < depth and is_split[nodes].any():
            levels = levels + 1
            nodes = children[nodes[is_split[nodes]]].ravel()
        mask_levels = min(levels, _LEVELS_IN_A_WORD)
        self._steps = levels - mask_levels
        self._exits = np.zeros(1, np.intp)
        excluded = np.zeros((n_features, n_bins), np.uint64)
        for level in range(mask_levels):
            n_paths = 1 << (mask_levels - level - 1)
            for index in np.flatnonzero(is_split[self._exits]).tolist():
                node = self._exits[index]
                left_mask = ((1 << n_paths) - 1) << (2 * index * n_paths)
                excluded[self._feature[node], self._bin[node] + 1 :] |= np.uint64(
                    left_mask
                )
            self._exits = children[self._exits].ravel()
        self._open = [
            (feature, ~masks) for feature, masks in enumerate(excluded) if masks.any()
        ]

    def leaves(self, cells: np.ndarray) -> np.ndarray:
        n_cells = cells.shape[1]
        paths = np.full(n_cells, ~np.uint64(0))
        cell_idx = np.arange(n_cells)
        for feature, masks in self._open:
            paths &= masks.take(cells[feature], mode="wrap")
        node = self._exits.take(np.bitwise_count(~paths & (paths - 1)), mode="wrap")
        for _ in range(self._steps):
            go_right = (
                cells.ravel()[(self._feature * n_cells)[node] + cell_idx]
                > self._bin[node]
            )
            node = self._left[node] + go_right
        return node


def _accumulate_histograms(
    totals: np.ndarray,
    cells: np.ndarray,
    cell_totals: np.ndarray,
    finder: LeafFinder,
    n_bins: int,
) -> None:
    """Add each cell's bootstrap weight and label sum to its leaf's histograms, in place."""
    leaf_offsets = finder.leaves(cells) * n_bins
    for feature_totals, cell_bins in zip(totals, cells):
        np.add.at(feature_totals, leaf_offsets + cell_bins, cell_totals)
