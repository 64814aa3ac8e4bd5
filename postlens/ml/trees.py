"""Regression trees as flat arrays: drawing a tree's sample, growing a subtree, and descending.

All of this runs inside a task. Matrices have one row per feature.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from copy import copy
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from postlens.ml.ragged import parent_indices, start_offsets, unpacked

LEAF = -1
# Trees are stored in parts. A subtree hangs below the leaf `root` of the part `CROWN`, in which
# tree n begins at node n. `gains` has the squared error that each feature's splits remove.
TREE_PART_SCHEMA = (
    "root int, n_nodes bigint, depth int, gains array<double>, "
    "feature binary, value binary, left binary"
)
TOP_TREE_ID = -1
# From this many rows on, it is cheaper to lead them through their node apart from all others.
CROWD = 2_000
# A tree with up to this many leaves is passed with one bit per row. Their numbers fit a byte.
SMALL_TREE_MAX_LEAVES = 256
# This many comparisons of all rows are kept for other nodes, at one bit per row.
MAX_CACHED_COMPARISONS = 2_000

_ARRAY_DTYPES = {"feature": "i1", "value": "<f8", "left": "<i4"}
# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX64_CONSTANTS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(n)) for n in range(16)])
_POISSON_THRESHOLDS = (_POISSON_CDF * 2**53).astype(np.uint64)
_MAX_COMMON_DRAWS = 4


@dataclass(frozen=True)
class TreeNodes:
    """A row whose `feature` is at most a node's `value` goes on to `left`, any other to the next.

    A `LEAF` has no feature, and its value is the prediction.
    """

    feature: np.ndarray
    value: np.ndarray
    left: np.ndarray

    @classmethod
    def of_leaves(cls, n_nodes: int) -> TreeNodes:
        return cls(
            np.full(n_nodes, LEAF, np.int8),
            np.zeros(n_nodes),
            np.zeros(n_nodes, np.int32),
        )

    @classmethod
    def of_row(cls, row: pa.RecordBatch) -> TreeNodes:
        """The nodes of one row of `PARTS`."""
        return cls(*(unpacked(row, *column) for column in _ARRAY_DTYPES.items()))

    def leaves(
        self, root: int, features: np.ndarray, rows: np.ndarray | None = None
    ) -> np.ndarray:
        """The leaf that each column of `features`, or each one in `rows`, reaches from `root`.

        Crowded nodes are passed one by one, and all others together, a level at a time.
        """
        n_rows = np.intp(features.shape[1])
        rows = np.arange(n_rows) if rows is None else rows
        reached = np.empty(n_rows, np.intp)
        waiting = [(root, rows)]
        scattered = [rows[:0]]
        while waiting:
            node, going = waiting.pop()
            feature, left = self.feature[node], self.left[node]
            if feature != LEAF and len(going) >= CROWD:
                is_right = features[feature].take(going) > self.value[node]
                waiting += (left, going.compress(~is_right)), (
                    left + 1,
                    going.compress(is_right),
                )
                continue
            reached[going] = node
            if feature != LEAF:
                scattered.append(going)

        going, values = np.concatenate(scattered), features.ravel()
        node = reached.take(going)
        while len(going):
            feature = self.feature.take(node)
            if feature.min() == LEAF:
                reached[going], inner = node, np.flatnonzero(feature != LEAF)
                going, node, feature = (
                    one.take(inner) for one in (going, node, feature)
                )
            is_right = values.take(feature * n_rows + going) > self.value.take(node)
            node = np.add(self.left.take(node), is_right, dtype=np.intp)
        return reached.take(rows)

    def predict(
        self, root: int, features: np.ndarray, rows: np.ndarray | None = None
    ) -> np.ndarray:
        return self.value.take(self.leaves(root, features, rows))

    def grafted(self, subtrees: Mapping[int, TreeNodes]) -> TreeNodes:
        """These nodes with each of `subtrees` in the place of the leaf that it is listed under."""
        parts = [self, *subtrees.values()]
        sizes = np.array([len(part.left) for part in parts])
        arrays = [
            np.concatenate([getattr(part, name) for part in parts])
            for name in _ARRAY_DTYPES
        ]
        arrays[-1] += np.repeat(start_offsets(sizes).astype(np.int32), sizes)
        for array in arrays:
            array[list(subtrees)] = array[start_offsets(sizes)[1:]]
        return TreeNodes(*arrays)


class CachedTreeTraversal:
    """Leads the same rows through many small trees, which often make the same comparisons."""

    def __init__(self, nodes: TreeNodes, features: np.ndarray):
        self._nodes, self._features = nodes, features
        self._everyone = np.packbits(np.ones(features.shape[1], bool))
        self._above = lru_cache(MAX_CACHED_COMPARISONS)(
            lambda feature, value: np.packbits(features[feature] > value)
        )

    def leaves(self, root: int, rows: np.ndarray) -> np.ndarray:
        """What `Nodes.leaves` gives. A node's rows are a set of bits, and never listed."""
        nodes = self._nodes
        leaves = []
        waiting = [(root, self._everyone)]
        # Plane n has the rows whose leaf has bit n in its place among `leaves`.
        planes = np.zeros((8, len(self._everyone)), np.uint8)
        while waiting:
            if len(leaves) + len(waiting) > SMALL_TREE_MAX_LEAVES:
                return nodes.leaves(root, self._features, rows)
            node, held = waiting.pop()
            if (feature := int(nodes.feature[node])) != LEAF:
                left = int(nodes.left[node])
                right = held & self._above(feature, nodes.value[node])
                waiting += (left, held ^ right), (left + 1, right)
                continue
            for bit in range(len(leaves).bit_length()):
                if len(leaves) >> bit & 1:
                    planes[bit] |= held
            leaves.append(node)

        place = np.zeros(self._features.shape[1], np.uint8)
        for bit in range((len(leaves) - 1).bit_length()):
            place += np.unpackbits(planes[bit], count=len(place)) * np.uint8(2**bit)
        return np.take(leaves, place.take(rows))


class TreePart:
    """A part of a forest while it grows, from `n_roots` leaves to at most `capacity` nodes."""

    def __init__(self, n_roots: int, mean: float, capacity: int, n_features: int):
        self._all = TreeNodes.of_leaves(capacity)
        self._all.value[:n_roots] = mean
        self._level = np.zeros(capacity, np.int32)
        # What each inner node predicted as a leaf, and the squared error that its split removed.
        self._mean, self._gain = np.zeros((2, capacity))
        self._n_features = n_features
        self.n_nodes = n_roots

    @property
    def nodes(self) -> TreeNodes:
        return TreeNodes(
            *(getattr(self._all, name)[: self.n_nodes] for name in _ARRAY_DTYPES)
        )

    def split(
        self,
        node: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
        weights: np.ndarray,
        means: np.ndarray,
    ) -> np.ndarray:
        """Give each `node` two leaves. They, their `weights` and `means` have a row per side."""
        children = self.n_nodes + np.arange(2 * len(node)).reshape(-1, 2).T
        self.n_nodes += children.size
        self._mean[node], self._level[children] = (
            self._all.value[node],
            self._level[node] + 1,
        )
        self._all.feature[node], self._all.value[node] = feature, threshold
        self._all.left[node], self._all.value[children] = children[0], means
        self._gain[node] = (means[0] - means[1]) ** 2 / (1 / weights).sum(axis=0)
        return children

    def cut(self, n_levels: float) -> TreePart:
        """The part with only its first `n_levels` of splits. Nodes keep their numbers."""
        n_nodes = int(np.flatnonzero(self._level[: self.n_nodes] <= n_levels)[-1]) + 1
        part = copy(self)
        part.n_nodes = n_nodes
        nodes = part.nodes
        is_undone = (self._level[:n_nodes] >= n_levels) & (nodes.feature != LEAF)
        value = np.where(is_undone, self._mean[:n_nodes], nodes.value)
        part._all = TreeNodes(
            np.where(is_undone, LEAF, nodes.feature), value, nodes.left
        )
        return part

    def to_row(self, root: int, depth: int) -> pa.Table:
        """The part as a row of `PARTS`, whose deepest leaf lies `depth` splits into its tree."""
        inner = np.flatnonzero(self.nodes.feature != LEAF)
        gains = np.bincount(
            self._all.feature[inner], self._gain[inner], self._n_features
        )
        described = {
            "root": pa.array([root], pa.int32()),
            "n_nodes": [self.n_nodes],
            "depth": pa.array([depth], pa.int32()),
            "gains": [gains.astype(float).tolist()],
        }
        arrays = {
            name: getattr(self.nodes, name).astype(kind)
            for name, kind in _ARRAY_DTYPES.items()
        }
        return pa.table(
            described | {name: [array.tobytes()] for name, array in arrays.items()}
        )


class TrainingSample(NamedTuple):
    """Rows with the `keys` from which each tree draws them, their `target` and their `features`."""

    keys: np.ndarray
    target: np.ndarray
    features: np.ndarray

    @classmethod
    def of_batch(cls, batch: pa.RecordBatch) -> TrainingSample:
        """From a column of whole numbers, one of targets and one for each feature."""
        keys, target, *features = (column.to_numpy() for column in batch.columns)
        return cls(keys, target, np.array(features))

    def take(self, rows: np.ndarray) -> TrainingSample:
        return TrainingSample(*(array.take(rows, axis=-1) for array in self))

    def draws(self, tree: int) -> np.ndarray:
        """How often each row is in the bootstrap sample of `tree`: Poisson with a mean of 1.

        That is a hash of its key, so any task can tell, whatever the partitioning.
        """
        return self._draws(tree).astype(float)

    def drawn(self, tree: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows that `tree` draws at all, and their `draws`."""
        draws = self._draws(tree)
        rows = np.flatnonzero(draws > 0)
        return rows, draws.take(rows).astype(float)

    def _draws(self, tree: int) -> np.ndarray:
        increment, *factors = _SPLITMIX64_CONSTANTS
        mixed = self.keys.view(np.uint64) + np.uint64((tree + 1) * increment % 2**64)
        for shift, factor in zip((30, 27), factors, strict=True):
            mixed ^= mixed >> shift
            mixed *= np.uint64(factor)
        mixed >>= 11
        # Nearly all rows stop within a few steps, so only the others are searched for.
        draws = sum(
            (mixed > step).view(np.uint8)
            for step in _POISSON_THRESHOLDS[:_MAX_COMMON_DRAWS]
        )
        further = np.flatnonzero(draws == _MAX_COMMON_DRAWS)
        draws[further] = _POISSON_THRESHOLDS.searchsorted(mixed.take(further))
        return draws


def grow(sample: TrainingSample, tree: int, max_levels: float) -> tuple[TreePart, int]:
    """The subtree for rows that `tree` draws, and its number of levels of splits.

    Every split is the best of all features and thresholds. A node stays a leaf only at the last
    level, or if its rows agree in target or in all features. Each feature is sorted once; all nodes
    of a level are then searched and divided together, which keeps those orders.
    """
    _, target, features = sample
    weight = sample.draws(tree)
    _, mean, is_open = summarize_nodes(np.zeros(len(target), int), weight, target)
    part = TreePart(1, mean[0], 2 * len(target), len(features))
    residual = weight * (target - mean)
    # Trees try the features in different orders, so that ties favour none of them.
    tried = np.roll(np.flatnonzero(features.min(axis=1) < features.max(axis=1)), tree)
    values = features[tried]
    order = np.argsort(values, axis=1)
    node = np.flatnonzero(is_open)
    sizes = np.array([len(target)])
    n_levels = 0

    while len(tried) and len(node) and n_levels < max_levels:
        splits, column, threshold = _find_best_splits(
            values, order, sizes, weight, residual
        )
        if not len(column):
            break
        rows = order[0].compress(np.repeat(splits, sizes))
        parent = parent_indices(sizes[splits])
        goes_right = values[column[parent], rows] > threshold[parent]
        child = parent + len(column) * goes_right
        weights, means, is_open = summarize_nodes(child, weight[rows], target[rows])
        by_side = weights.reshape(2, -1), means.reshape(2, -1)
        children = part.split(node[splits], tried[column], threshold, *by_side)
        residual[rows] = weight[rows] * (target[rows] - means[child])

        # The open left children come first and then the right ones. Rows in leaves drop out.
        side = np.zeros(len(target), np.int8)
        side[rows] = (1 + goes_right) * is_open[child]
        sides = side.take(order).ravel()
        order = np.hstack(
            [order.compress(sides == one).reshape(len(tried), -1) for one in (1, 2)]
        )
        node = children.ravel()[is_open]
        sizes = np.bincount(child)[is_open]
        n_levels = n_levels + 1
    return part, n_levels


def midpoint_threshold(below: np.ndarray, above: np.ndarray) -> np.ndarray:
    """The middle, unless that rounds to the upper value."""
    middle = (below + above) / 2
    return np.where(middle < above, middle, below)


def summarize_nodes(
    node: np.ndarray, weight: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Each node's weight and mean target, and whether its targets differ."""
    weights = np.bincount(node, weight)
    example = np.empty(len(weights))
    example[node] = target
    differs = np.bincount(node, target != example[node]) > 0
    means = np.where(differs, np.bincount(node, weight * target) / weights, example)
    return weights, means, differs


def _find_best_splits(
    values: np.ndarray,
    order: np.ndarray,
    sizes: np.ndarray,
    weight: np.ndarray,
    residual: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Which nodes can be split, and for those the best row of `values` and its threshold.

    Each row of `order` lists the nodes' rows, node by node, by rising value. The residuals of a
    node add up to nothing, so one running sum serves all nodes.
    """
    starts = start_offsets(sizes)
    lasts = np.cumsum(sizes) - 1
    reached = np.cumsum(weight.take(order[0]))[lasts]
    before = np.repeat(np.append(0, reached[:-1]), sizes)
    through = np.repeat(reached, sizes)
    # Nothing follows a node's last row. This keeps its merit finite until it is struck out.
    through[lasts] += 1
    merit = np.empty(order.shape)
    for column, rows in enumerate(order):
        passed = np.cumsum(weight.take(rows))
        excess = np.cumsum(residual.take(rows))
        merit[column] = excess * excess / ((passed - before) * (through - passed))
        ordered = values[column].take(rows)
        np.putmask(merit[column, :-1], ordered[:-1] == ordered[1:], -1)
    merit[:, lasts] = -1

    by_place = merit.max(axis=0)
    best = np.maximum.reduceat(by_place, starts)
    winners = np.flatnonzero(by_place == np.repeat(best, sizes))
    splits = best >= 0
    place = winners[winners.searchsorted(starts[splits])]
    column = merit[:, place].argmax(axis=0)
    below, above = (values[column, order[column, place + step]] for step in (0, 1))
    return splits, column, midpoint_threshold(below, above)
