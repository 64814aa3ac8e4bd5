"""Distributed training of random regression trees, at any depth and on a table of any size.

Nodes too large for one task are split using histograms, which are built for all such nodes of all
trees in one pass over the table (Panda et al., 2009). These nodes form the top tree. The rows of
each smaller node are then shuffled to a single task, which builds its subtree with exact splits,
along with other subtrees that share its rows. Rows with identical features end up in one leaf of
the top tree, however many there are, and are never shuffled to such a task.

MLlib's forests stop at depth 30, split only between fixed bins, and must fit on one machine.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    collect_list,
    count,
    lead,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from postlens.ml import tree_tallies, trees
from postlens.ml.tree_bundles import (
    CHUNK_SCHEMA,
    SubtreeBundles,
    blocks,
    decode_chunks,
    repartition_evenly,
)
from postlens.ml.tree_tallies import Histograms, RankEncodedColumn
from postlens.ml.trees import TOP_TREE_ID, TREE_PART_SCHEMA, TreePart, TrainingSample
from postlens.session import SizeLimitError, checkpoint
from postlens.sources.storage import ship_package

# Maximum row count of a node whose subtree is built within a single task.
SUBTREE_ROWS = 500_000
# Number of equal-width histogram bins per feature for larger nodes.
N_BINS = 64
# Limits task memory: each task holds all histograms of a pass, about 28 KB per node.
NODES_PER_PASS = 5_000
# Subtrees up to this many rows use sorting. Larger ones repeat values, so they aggregate by value.
SORTED_ROWS = 32_000
# The top tree is broadcast to every task. 100 trees of depth 14 or less cannot reach this limit.
MAX_CROWN_NODES = 5_000_000

_TRUNCATED_PART_SCHEMA = f"{TREE_PART_SCHEMA}, cut int"
_HISTOGRAM_SCHEMA = (
    "node bigint, feature bigint, bin bigint, n_rows bigint, "
    "weight double, total double, least double, most double"
)


class _FrontierNode(NamedTuple):
    """A top-tree leaf that may still be split. `bounds` encloses its feature and target values."""

    node: int
    tree: int
    depth: int
    n_rows: int
    bounds: np.ndarray | None


class ForestBuilder:
    """Trains one forest on materialized `rows` with columns: sampling key, target, features."""

    def __init__(self, rows: DataFrame, n_trees: int, max_depth: int | None):
        _, target, *features = rows.columns
        bound_exprs = (
            F.array(*map(agg_fn, (*features, target))) for agg_fn in (F.min, F.max)
        )
        self.n_rows, self.mean, *bounds = rows.agg(
            count("*"), avg(target), *bound_exprs
        ).first()
        self.least, self.most = (bound[-1] for bound in bounds)
        self._rows = rows
        self._n_trees = n_trees
        self._context = rows.sparkSession.sparkContext
        self._max_depth = math.inf if max_depth is None else max_depth
        self._crown = TreePart(n_trees, self.mean or 0, MAX_CROWN_NODES, len(features))
        self._depth = 0
        self._large: list[_FrontierNode] = []
        self._small: list[_FrontierNode] = []
        for tree in range(n_trees):
            self._add(_FrontierNode(tree, tree, 0, self.n_rows, np.array(bounds)))

    def run(self) -> DataFrame:
        """Train all trees and return them as checkpointed `TREE_PART_SCHEMA` rows."""
        return self.run_with_cuts([])[0]

    def run_with_cuts(self, depths: Sequence[int]) -> list[DataFrame]:
        """Return the checkpointed parts of the full forest, then of the forest truncated at each depth.

        No split depends on its descendants, so a truncated tree equals one trained to that depth.
        """
        limits = [self._max_depth, *depths]
        spark = self._rows.sparkSession
        ship_package(spark)
        if self._large:
            self._rows = checkpoint(repartition_evenly(self._rows, self.n_rows))
        while self._large:
            self._large.sort(key=lambda leaf: leaf.tree)
            frontier, self._large = (
                self._large[:NODES_PER_PASS],
                self._large[NODES_PER_PASS:],
            )
            leaves_by_id = {leaf.node: leaf for leaf in frontier}
            for node_stats in _find_best_splits(self._histograms(frontier)).collect():
                self._divide(leaves_by_id[node_stats["node"]], node_stats)
        top_tree_df = spark.createDataFrame(
            _truncate_part(self._crown, TOP_TREE_ID, 0, self._depth, limits)
        )
        parts_df = checkpoint(
            self._subtrees(limits).union(top_tree_df) if self._small else top_tree_df
        )
        return [
            parts_df.filter(F.col("cut") == i).drop("cut") for i in range(len(limits))
        ]

    def _add(self, leaf: _FrontierNode) -> None:
        if leaf.depth >= self._max_depth:
            return
        if leaf.n_rows > SUBTREE_ROWS:
            self._large.append(leaf)
        else:
            self._small.append(leaf._replace(bounds=None))

    def _divide(self, leaf: _FrontierNode, node_stats: Row) -> None:
        bounds = np.array([node_stats["least"], node_stats["most"]])
        split = node_stats["cut"]
        *features_vary, target_varies = bounds[0] < bounds[1]
        self._crown.nodes.value[leaf.node] = node_stats["mean"]
        if not (target_varies and any(features_vary)):
            return
        if split is None:
            # All rows fell into one bin. Retry with their exact bounds, where that cannot recur.
            self._add(leaf._replace(bounds=bounds))
            return
        if self._crown.n_nodes + 2 > MAX_CROWN_NODES:
            raise SizeLimitError(
                f"A crown may have at most {MAX_CROWN_NODES:,} nodes; limit depth"
            )

        feature = split["feature"]
        sides = (split["left"], split["right"])
        threshold = trees.midpoint_threshold(split["below"], split["above"])
        child_stats = (
            np.array([[side[name]] for side in sides]) for name in ("weight", "mean")
        )
        children = self._crown.split([leaf.node], [feature], threshold, *child_stats)
        self._depth = max(self._depth, leaf.depth + 1)
        side_bounds = np.array([bounds, bounds])
        side_bounds[0, 1, feature], side_bounds[1, 0, feature] = (
            split["below"],
            split["above"],
        )
        for child, side, child_bounds in zip(
            children.ravel().tolist(), sides, side_bounds, strict=True
        ):
            self._add(
                _FrontierNode(
                    child, leaf.tree, leaf.depth + 1, side["n_rows"], child_bounds
                )
            )

    def _histograms(self, frontier: Sequence[_FrontierNode]) -> DataFrame:
        lower, upper = np.array([leaf.bounds for leaf in frontier]).transpose(1, 2, 0)
        ranges = self._context.broadcast(
            (lower, np.where(lower < upper, upper - lower, 1))
        )
        router = self._context.broadcast(_RowRouter(self._crown.nodes, frontier))

        def build_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            histograms = Histograms(*ranges.value, N_BINS)
            for sample in blocks(batches):
                columns = tree_tallies.rank_encode_jointly(sample.features)
                for rows, node, weight in router.value.route(sample):
                    position = router.value.place.take(node)
                    target = sample.target.take(rows)
                    histograms.add(
                        position, weight, target, [col.take(rows) for col in columns]
                    )
                    histograms.add_extremes(position, target)
            yield histograms.to_batch(router.value.nodes)

        # Each task emits full histograms, so the task count must not grow with the table.
        return self._rows.coalesce(self._context.defaultParallelism).mapInArrow(
            build_histograms, _HISTOGRAM_SCHEMA
        )

    def _subtrees(self, limits: Sequence[float]) -> DataFrame:
        top_tree = self._crown.nodes
        max_depth = self._max_depth
        max_sorted_rows = SORTED_ROWS
        roots, sizes = zip(*((leaf.node, leaf.n_rows) for leaf in self._small))
        router = self._context.broadcast(_RowRouter(top_tree, self._small))
        bundles = self._context.broadcast(
            SubtreeBundles(self._rows, top_tree, self._n_trees, roots, sizes)
        )

        def assign_to_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for sample in blocks(batches):
                assignments = (
                    (rows, node) for rows, node, _ in router.value.route(sample)
                )
                yield from bundles.value.deal(sample, assignments)

        def train_bundle(
            bundle: int, columns: list[np.ndarray]
        ) -> Iterator[pa.RecordBatch]:
            (keys, target, *features, membership), encoded = columns, None
            for root, rows in bundles.value.members(bundle, membership):
                if not len(rows):
                    continue
                tree, depth = router.value.origins[router.value.place[root]].tolist()
                sample = TrainingSample(
                    keys.take(rows), target.take(rows).astype(float), None
                )
                if len(rows) <= max_sorted_rows:
                    sample = sample._replace(
                        features=np.array([col[rows] for col in features], float)
                    )
                    part, n_levels = trees.grow(sample, tree, max_depth - depth)
                else:
                    encoded = encoded or [RankEncodedColumn.of(col) for col in features]
                    inputs = (
                        [col.take(rows) for col in encoded],
                        sample.target,
                        sample.draws(tree),
                    )
                    part, n_levels = tree_tallies.grow_subtree(
                        *inputs, tree, max_depth - depth
                    )
                yield from _truncate_part(
                    part, root, depth, n_levels, limits
                ).to_batches()

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = defaultdict(list)
            for batch in batches:
                for row in batch.to_pylist():
                    chunks[row["bundle"]].append(row["chunk"])
            for bundle in list(chunks):
                yield from train_bundle(bundle, decode_chunks(chunks.pop(bundle)))

        chunks_df = self._rows.mapInArrow(assign_to_bundles, CHUNK_SCHEMA)
        return chunks_df.repartitionById(len(bundles.value), "bundle").mapInArrow(
            train_partition, _TRUNCATED_PART_SCHEMA
        )


def _truncate_part(
    part: TreePart, root: int, depth: int, n_levels: int, limits: Sequence[float]
) -> pa.Table:
    """Truncate a part rooted at `depth` to each deeper limit, as `_TRUNCATED_PART_SCHEMA` rows."""
    return pa.concat_tables(
        (part.cut(limit - depth) if limit < depth + n_levels else part)
        .to_row(root, min(limit, depth + n_levels))
        .append_column("cut", pa.array([i], pa.int32()))
        for i, limit in enumerate(limits)
        if limit > depth
    )


class _RowRouter:
    """Routes rows to frontier nodes within a task. `place` maps node ID to frontier index, or -1."""

    def __init__(self, top_tree: trees.TreeNodes, frontier: Sequence[_FrontierNode]):
        self._crown = top_tree
        self._trees = sorted({leaf.tree for leaf in frontier})
        self.nodes = np.array([leaf.node for leaf in frontier])
        self.origins = np.array(
            [(leaf.tree, leaf.depth) for leaf in frontier], np.int32
        )
        self.place = np.full(len(top_tree.left), -1, np.int32)
        self.place[self.nodes] = range(len(frontier))

    def route(self, sample: TrainingSample) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield, per tree, the sampled rows that reach the frontier, with their nodes and weights."""
        traversal = trees.CachedTreeTraversal(self._crown, sample.features)
        for tree in self._trees:
            rows, weight = sample.drawn(tree)
            node = traversal.leaves(tree, rows)
            in_frontier = self.place.take(node) >= 0
            if not in_frontier.all():
                selected = np.flatnonzero(in_frontier)
                rows, node, weight = (
                    array.take(selected) for array in (rows, node, weight)
                )
            if len(rows):
                yield rows, node, weight


def _find_best_splits(histograms: DataFrame) -> DataFrame:
    """Return each node's `mean`, column bounds (`least`, `most`) and best split (`cut`), if any."""
    bin_window = Window.partitionBy("node", "feature").orderBy("bin")
    sums = [F.sum(name).alias(name) for name in ("n_rows", "weight", "total")]
    bounds = F.min("least").alias("least"), F.max("most").alias("most")

    def aggregate_side(start: int, end: int) -> Column:
        frame = bin_window.rowsBetween(start, end)
        n_rows, weight, total = (
            F.sum(name).over(frame) for name in ("n_rows", "weight", "total")
        )
        mean = try_divide(total, weight).alias("mean")
        return struct(n_rows.alias("n_rows"), weight.alias("weight"), mean)

    split_columns = {
        "left": aggregate_side(Window.unboundedPreceding, 0),
        "right": aggregate_side(1, Window.unboundedFollowing),
        "below": F.col("most"),
        "above": lead("least").over(bin_window),
    }
    left, right = F.col("left"), F.col("right")
    gain = (left["mean"] - right["mean"]) ** 2 / (
        1 / left["weight"] + 1 / right["weight"]
    )
    # Use single precision so that summation order does not break ties between equally good splits.
    split = struct(gain.cast("float"), "feature", "below", "above", "left", "right")
    best_split = F.max(when(F.col("above").isNotNull(), split)).alias("cut")
    mean = try_divide("total", "weight").alias("mean")
    column_stats = struct("feature", "least", "most", "cut", mean)
    columns = F.col("columns")
    return (
        histograms.groupBy("node", "feature", "bin")
        .agg(*sums, *bounds)
        .repartition("node")
        .withColumns(split_columns)
        .groupBy("node", "feature")
        .agg(*sums, *bounds, best_split)
        .groupBy("node")
        .agg(sort_array(collect_list(column_stats)).alias("columns"))
        .select(
            "node",
            *(columns[name].alias(name) for name in ("least", "most")),
            columns[0]["mean"].alias("mean"),
            # The last column is the target, which must not be split on.
            array_max(F.slice(columns["cut"], 1, size(columns) - 1)).alias("cut"),
        )
    )
