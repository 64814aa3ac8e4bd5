"""Finding the splits of large nodes from sums per distinct value instead of from single rows.

Hours, counts and ratios repeat, so a large node has far fewer distinct values than rows. A row then
costs one addition per feature. Two sums are made at once, as the parts of a complex number.
All of this runs inside a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from postlens.ml.trees import TreePart, summarize_nodes, midpoint_threshold

# Columns are tallied together while they have at most this many combinations of values.
FEW_VALUES = 2_000

# A row adds this to its weight, so that one exact sum holds both their number and their weight.
_ROW_COUNT_UNIT = 2.0**26


class RankEncodedColumn(NamedTuple):
    """A column as its rising distinct `values`, and the `ranks` of its rows among them.

    Columns that are ranked `jointly` have one row of `values` each.
    """

    values: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, column: np.ndarray) -> RankEncodedColumn:
        """The rows are hashed, and only their distinct values are sorted."""
        encoded = pa.array(column).dictionary_encode()
        values, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
        ranks = ranks.astype(np.min_scalar_type(len(values)))
        return cls(values.astype(float), ranks.take(encoded.indices.to_numpy()))

    def take(self, rows: np.ndarray) -> RankEncodedColumn:
        return RankEncodedColumn(self.values, self.ranks.take(rows))


def rank_encode_jointly(columns: Iterable[np.ndarray]) -> list[RankEncodedColumn]:
    """The columns in order. Neighbours with few values are ranked as one, and so share a tally."""
    joint: list[RankEncodedColumn] = []
    for column in map(RankEncodedColumn.of, columns):
        n_values = len(column.values)
        if joint and max(joint[-1].values.shape[-1], n_values) <= FEW_VALUES:
            pairs, ranks = RankEncodedColumn.of(
                joint[-1].ranks.astype(np.intp) * n_values + column.ranks
            )
            if len(pairs) <= FEW_VALUES:
                before, own = np.divmod(pairs.astype(np.intp), n_values)
                values = joint.pop().values[..., before], column.values[own]
                column = RankEncodedColumn(np.vstack(values), ranks)
        joint.append(column)
    return joint


class Histograms:
    """Sums and extremes of a task's rows, by column, node and bin.

    The bins divide `width` from `start` on; both have a row per column and a column per node.
    """

    def __init__(self, start: np.ndarray, width: np.ndarray, n_bins: int):
        self._start = start
        self._width = width
        self._n_bins = n_bins
        shape = len(start), start.shape[1] * n_bins
        self._sums = np.zeros((3, *shape))
        self._least = np.full(shape, np.inf)
        self._most = np.full(shape, -np.inf)

    def add(
        self,
        place: np.ndarray,
        weight: np.ndarray,
        target: np.ndarray,
        columns: Sequence[RankEncodedColumn],
    ) -> None:
        """Count rows for the nodes at their `place`, which should lie close together."""
        nodes = slice(int(place.min()), int(place.max()) + 1)
        slots = np.subtract(place, nodes.start, dtype=np.intp)
        pairs = _pack_pairs(weight + _ROW_COUNT_UNIT, weight * target)
        numbers = count()
        for distinct, ranks in columns:
            distinct = np.atleast_2d(distinct)
            slot = slots
            sums = pairs
            n_columns, n_values = distinct.shape
            n_cells = (nodes.stop - nodes.start) * n_values
            if n_cells < n_columns * len(place):
                cells = ranks.astype(np.intp)
                if n_cells > n_values:
                    cells += slots * n_values
                cells, sums = _sum_by_cell(cells, pairs, n_cells)
                slot = cells // n_values
                ranks = cells - slot * n_values
            for values in distinct:
                self._add_values(next(numbers), nodes, slot, values.take(ranks), sums)

    def add_extremes(self, place: np.ndarray, values: np.ndarray) -> None:
        """Give the last column one bin per node, with the extremes of `values` and no sums."""
        cells = np.multiply(place, self._n_bins, dtype=np.intp)
        least, most = self._least[-1], self._most[-1]
        beyond = np.flatnonzero(
            (values < least.take(cells)) | (values > most.take(cells))
        )
        cells = cells.take(beyond)
        values = values.take(beyond)
        np.minimum.at(least, cells, values)
        np.maximum.at(most, cells, values)

    def _add_values(
        self,
        column: int,
        nodes: slice,
        slot: np.ndarray,
        values: np.ndarray,
        sums: np.ndarray,
    ) -> None:
        n_bins = self._n_bins
        own = slice(nodes.start * n_bins, nodes.stop * n_bins)
        start, width = (
            one[column, nodes].take(slot) for one in (self._start, self._width)
        )
        cells = np.minimum(((values - start) / width * n_bins).astype(int), n_bins - 1)
        cells += slot * n_bins
        np.minimum.at(self._least[column, own], cells, values)
        np.maximum.at(self._most[column, own], cells, values)
        cells, sums = _sum_by_cell(cells, sums, own.stop - own.start)
        self._sums[:, column, own.start + cells] += (
            *np.divmod(sums.real, _ROW_COUNT_UNIT),
            sums.imag,
        )

    def to_batch(self, nodes: np.ndarray) -> pa.RecordBatch:
        """The bins that hold rows, with the one of `nodes` that is at their place."""
        used = column, cell = np.nonzero(self._least <= self._most)
        n_rows, weight, total = (sums[used] for sums in self._sums)
        return pa.record_batch(
            {
                "node": nodes[cell // self._n_bins],
                "feature": column,
                "bin": cell % self._n_bins,
                "n_rows": n_rows.astype(int),
                "weight": weight,
                "total": total,
                "least": self._least[used],
                "most": self._most[used],
            }
        )


def grow_subtree(
    features: Sequence[RankEncodedColumn],
    target: np.ndarray,
    weight: np.ndarray,
    tree: int,
    max_levels: float,
) -> tuple[TreePart, int]:
    """What `trees.grow` gives, but for the choice between equally good splits."""
    slot = np.zeros(len(target), np.intp)
    weights, means, is_open = summarize_nodes(slot, weight, target)
    part = TreePart(
        1,
        means[0],
        int(min(2 * len(target), 2 ** min(max_levels + 1, 62))),
        len(features),
    )
    tried = np.roll(
        np.flatnonzero([ranks.min() < ranks.max() for _, ranks in features]), tree
    )
    columns = [_FeatureCells(features[feature].values) for feature in tried]
    cell = np.array([features[feature].ranks for feature in tried], np.intp)
    node, n_levels = np.flatnonzero(is_open), 0

    while len(tried) and len(node) and n_levels < max_levels:
        pairs = _pack_pairs(weight, weight * (target - means.take(slot)))
        merits = np.array(
            [one.rate(own, pairs, weights) for one, own in zip(columns, cell)]
        )
        column = merits.argmax(axis=0)
        best = merits.max(axis=0)
        splits = np.flatnonzero(best >= 0)
        if not len(splits):
            break
        cut = np.zeros(len(node), np.intp)
        threshold = np.zeros(len(node))
        for number, one in enumerate(columns):
            won = splits[column[splits] == number]
            cut[won], threshold[won] = one.cuts(won, best)

        rows = np.flatnonzero((best >= 0).take(slot))
        slot = slot.take(rows)
        weight = weight.take(rows)
        target = target.take(rows)
        goes_right = cell.take((column * cell.shape[1]).take(slot) + rows) > cut.take(
            slot
        )
        child = (np.cumsum(best >= 0) - 1).take(slot) + len(splits) * goes_right
        weights, means, is_open = summarize_nodes(child, weight, target)
        by_side = weights.reshape(2, -1), means.reshape(2, -1)
        children = part.split(
            node[splits], tried[column[splits]], threshold[splits], *by_side
        )
        n_levels += 1
        if n_levels == max_levels:
            break

        # The open left children come first and then the right ones. Rows in leaves drop out.
        next_slot = np.cumsum(is_open) - 1
        heirs = np.zeros((2, len(node)), np.intp)
        heirs[:, splits] = next_slot.reshape(2, -1)
        kept = np.flatnonzero(is_open.take(child))
        if len(kept) < cell.shape[1]:
            cell, by_row = cell.take(rows.take(kept), axis=1), (
                child,
                goes_right,
                weight,
                target,
            )
            child, goes_right, weight, target = (one.take(kept) for one in by_row)
        side = goes_right.astype(np.intp)
        for one, own in zip(columns, cell):
            one.divide(own, side, heirs)
        node = children.ravel()[is_open]
        slot = next_slot.take(child)
        weights, means = weights[is_open], means[is_open]
    return part, n_levels


class _FeatureCells:
    """One feature's distinct values in the open nodes of a level: node by node, by rising value.

    The methods renumber `cell`, the cell of each row, in place.
    """

    def __init__(self, values: np.ndarray):
        self._value = values
        self._slot = np.zeros(len(values), np.intp)

    def rate(
        self, cell: np.ndarray, pairs: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """The merit of each node's best cut, or -1, from the rows' weights and residuals."""
        used, sums = _sum_by_cell(cell, pairs, len(self._slot))
        if len(used) < len(self._slot):
            numbers = np.empty(len(self._slot), np.intp)
            numbers[used] = np.arange(len(used))
            cell[:] = numbers.take(cell)
            self._value, self._slot = self._value.take(used), self._slot.take(used)
        running = np.cumsum(sums)
        right = np.cumsum(weights).take(self._slot) - running.real
        left = weights.take(self._slot) - right
        lasts = np.flatnonzero(right == 0)
        right[lasts] = 1
        self._merit = running.imag * running.imag / (left * right)
        self._merit[lasts] = -1
        self._starts = np.append(0, lasts[:-1] + 1)
        return np.maximum.reduceat(self._merit, self._starts)

    def cuts(
        self, slots: np.ndarray, best: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For the nodes in `slots`: the last cell before their `best` cut, and its threshold."""
        winners = np.flatnonzero(self._merit == best.take(self._slot))
        last = winners[winners.searchsorted(self._starts[slots])]
        return last, midpoint_threshold(self._value[last], self._value[last + 1])

    def divide(self, cell: np.ndarray, side: np.ndarray, heirs: np.ndarray) -> None:
        """Give each node's two `heirs` a copy of its cells, and move the rows to their `side`."""
        cell += side * len(self._slot)
        self._value, self._slot = (
            np.tile(self._value, 2),
            heirs.take(self._slot, axis=1).ravel(),
        )


def _pack_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    pairs = np.empty(len(first), complex)
    pairs.real, pairs.imag = first, second
    return pairs


def _sum_by_cell(
    cell: np.ndarray, pairs: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """The cells that hold rows, and their sums of `pairs`, whose first parts are positive."""
    sums = np.zeros(n_cells, complex)
    np.add.at(sums, cell, pairs)
    used = np.flatnonzero(sums.real > 0)
    return used, sums.take(used)
