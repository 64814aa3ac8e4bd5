"""Shuffle rows to subtrees without duplicating them for every tree.

The trees of a forest partition the same rows in similar ways. Subtrees that cover mostly the same
rows are grouped into a bundle, which one task processes. A row is shuffled once to each bundle that
needs it, with a bitmask marking which of the bundle's subtrees it belongs to.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from postlens.ml.ragged import start_offsets
from postlens.ml.trees import TreeNodes, TrainingSample

CHUNK_SCHEMA = "bundle int, chunk binary"
# Target total size of a bundle's subtrees, measured in training rows or in nodes.
BUNDLE_SIZE = 5_000_000
# Each task routes about this many rows, which bounds the memory it uses for the shuffle.
BLOCK_ROWS = 125_000
# Number of rows sampled to estimate subtree overlap. Affects only task placement, never results.
N_PROBES = 2_000

_SLOTS_PER_BUNDLE = 64


class SubtreeBundles:
    """Groups the subtrees under the top-tree leaves `roots` into bundles balanced by `sizes`."""

    def __init__(
        self,
        rows: DataFrame,
        top_tree: TreeNodes,
        n_trees: int,
        roots: Sequence,
        sizes: Sequence,
    ):
        order = _order_by_overlap(rows, top_tree, n_trees, roots)
        self.roots = np.take(roots, order)
        sizes = np.take(sizes, order)
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        bucket = (
            start_offsets(sizes)
            * max(n_cores, -(-sizes.sum() // BUNDLE_SIZE))
            // sizes.sum()
        )
        slot = (
            np.arange(len(bucket)) - bucket.searchsorted(bucket)
        ) % _SLOTS_PER_BUNDLE
        self.bundle = np.cumsum(slot == 0) - 1
        self._address = np.full(len(top_tree.left), -1)
        self._address[self.roots] = (self.bundle << 32) + slot

    def __len__(self) -> int:
        return int(self.bundle[-1]) + 1

    def holds(self, node: np.ndarray) -> np.ndarray:
        """Return whether each `node` is the root of a bundled subtree."""
        return self._address.take(node) >= 0

    def deal(
        self, sample: TrainingSample, reached: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> Iterator[pa.RecordBatch]:
        """Split `sample` into `CHUNK_SCHEMA` rows by bundle, given each tree's (rows, roots)."""
        routes = [
            self._address.take(root) + rows * _SLOTS_PER_BUNDLE
            for rows, root in reached
        ]
        if not sum(map(len, routes)):
            return
        routes = np.sort(np.concatenate(routes))
        group_starts = np.flatnonzero(
            np.diff(routes // _SLOTS_PER_BUNDLE, prepend=-1) > 0
        )
        slot_masks = np.bitwise_or.reduceat(
            1 << (routes & (_SLOTS_PER_BUNDLE - 1)), group_starts
        )
        bundle, rows = np.divmod(
            routes.take(group_starts) // _SLOTS_PER_BUNDLE, 2**32 // _SLOTS_PER_BUNDLE
        )
        columns = [
            sample.keys,
            *map(_downcast_to_byte, (sample.target, *sample.features)),
        ]
        batch = pa.record_batch(columns, [str(i) for i in range(len(columns))])
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(bundle, prepend=-1)), len(bundle)]
        ):
            chunk = batch.take(rows[start:end]).append_column(
                "seats", pa.array(slot_masks[start:end])
            )
            with pa.ipc.new_stream(
                sink := pa.BufferOutputStream(), chunk.schema
            ) as writer:
                writer.write(chunk)
            bundle_id = pa.array([bundle[start]], pa.int32())
            yield pa.record_batch(
                {"bundle": bundle_id, "chunk": [sink.getvalue().to_pybytes()]}
            )

    def members(
        self, bundle: int, slot_masks: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each root in `bundle` with the indices of the rows `slot_masks` routes to it."""
        start, end = self.bundle.searchsorted([bundle, bundle + 1])
        for slot, root in enumerate(self.roots[start:end].tolist()):
            yield root, np.flatnonzero(slot_masks & (np.int64(1) << slot) != 0)


def decode_chunks(chunks: Iterable[bytes]) -> list[np.ndarray]:
    """Deserialize `chunks` into key, target, feature and slot mask arrays, sorted by key."""
    batches = [pa.ipc.open_stream(chunk).read_next_batch() for chunk in chunks]

    def concat_column(index: int) -> np.ndarray:
        return np.concatenate([batch.column(index).to_numpy() for batch in batches])

    order = np.argsort(concat_column(0))
    return [concat_column(i).take(order) for i in range(batches[0].num_columns)]


def repartition_evenly(rows: DataFrame, n_rows: int) -> DataFrame:
    """Repartition `rows` evenly across cores, with up to about `BLOCK_ROWS` rows per partition."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(n_cores * max(1, -(-n_rows // (n_cores * BLOCK_ROWS))))


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[TrainingSample]:
    """Rebatch a task's input into samples of about `BLOCK_ROWS` rows."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= BLOCK_ROWS:
            yield TrainingSample.of_batch(pa.concat_batches(buffer))
            buffer, n_rows = [], 0
    if n_rows:
        yield TrainingSample.of_batch(pa.concat_batches(buffer))


def _order_by_overlap(
    rows: DataFrame, top_tree: TreeNodes, n_trees: int, roots: Sequence
) -> list[int]:
    """Argsort `roots` by the probe rows that reach them, so overlapping subtrees are adjacent."""
    probes_by_root: dict[int, list[int]] = {root: [] for root in roots}
    if len(top_tree.left) > n_trees:
        probes = rows.orderBy(xxhash64(rows.columns[0])).limit(N_PROBES).toArrow()
        features = np.array([column.to_numpy() for column in probes.columns[2:]])
        for tree in range(n_trees):
            for probe, leaf in enumerate(top_tree.leaves(tree, features).tolist()):
                probes_by_root.get(leaf, []).append(probe)
    return sorted(range(len(roots)), key=lambda i: probes_by_root[roots[i]])


def _downcast_to_byte(column: np.ndarray) -> np.ndarray:
    """Downcast the column to uint8 if that is lossless; otherwise return it unchanged."""
    downcast = np.nan_to_num(column).clip(0, 255).astype(np.uint8)
    return downcast if np.array_equal(downcast, column) else column
