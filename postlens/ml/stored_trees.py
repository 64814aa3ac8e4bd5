"""Store a forest as a DataFrame of subtrees and run predictions at any model size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    xxhash64,
)

from postlens.ml.ragged import iter_single_row_batches
from postlens.ml.tree_bundles import (
    CHUNK_SCHEMA,
    SubtreeBundles,
    blocks,
    decode_chunks,
    repartition_evenly,
)
from postlens.ml.trees import TOP_TREE_ID, TreeNodes
from postlens.operators.groups import join_group_values
from postlens.session import checkpoint
from postlens.sources.storage import ship_package

# Each node takes 13 bytes.
MAX_BROADCAST_NODES = 5_000_000

_VALUES_SCHEMA = "_key bigint, value double"


class StoredTrees:
    """A forest of `n_trees` trees stored in `parts`, with `n_nodes` nodes and maximum `depth`.

    Fully grown trees have more nodes than their training table has rows. A forest with up to
    `MAX_BROADCAST_NODES` nodes is broadcast. For a larger one, rows are shuffled to their subtrees.
    """

    def __init__(self, parts: DataFrame, n_trees: int):
        ship_package(parts.sparkSession)
        self.parts = parts
        self.n_trees = n_trees
        self.n_nodes, self.depth = parts.agg(F.sum("n_nodes"), F.max("depth")).first()

    def gains(self) -> list[float]:
        """Return each feature's reduction in squared error, summed over all trees."""
        gains_df = self.parts.select(posexplode("gains").alias("feature", "gain"))
        return [
            gain
            for _, gain in sorted(gains_df.groupBy("feature").sum("gain").collect())
        ]

    def with_mean(
        self, rows: DataFrame, features: Sequence[str], name: str
    ) -> DataFrame:
        """Add the mean prediction as column `name`. Equal `features` give exactly equal results."""
        feature_vector = array(*(col(feature).cast("double") for feature in features))
        if self.n_nodes > MAX_BROADCAST_NODES:
            # Arrays are slow to sort, so put their hash first in the join key.
            join_keys = {"_hash": xxhash64(feature_vector), "_point": feature_vector}
            keyed_df = rows.withColumns(join_keys)
            points_df = keyed_df.groupBy(*join_keys).agg(count("*").alias("_n_rows"))
            means_df = self._means_by_shuffle(points_df, len(features), name)
            joined_df = join_group_values(
                keyed_df.drop(name), means_df, list(join_keys), size="_n_rows"
            )
            return joined_df.drop(*join_keys, "_n_rows")
        forest_bc, n_trees = self._whole, self.n_trees

        @arrow_udf("double")
        def predict_mean(points: pa.Array) -> pa.Array:
            columns = points.flatten().to_numpy().reshape(len(points), -1).T.copy()
            total = sum(
                forest_bc.value.predict(tree, columns) for tree in range(n_trees)
            )
            return pa.array(total / n_trees)

        return rows.withColumn(name, predict_mean(feature_vector))

    @cached_property
    def _whole(self) -> Broadcast:
        subtrees = _collect_parts(self.parts)
        top_tree = subtrees.pop(TOP_TREE_ID)
        return self.parts.sparkSession.sparkContext.broadcast(
            top_tree.grafted(subtrees)
        )

    def _means_by_shuffle(
        self, points_df: DataFrame, n_features: int, name: str
    ) -> DataFrame:
        """Score distinct points by routing them through the top tree and shuffling to subtrees."""
        is_top_tree = col("root") == TOP_TREE_ID
        n_trees = self.n_trees
        sc = points_df.sparkSession.sparkContext
        top_tree_bc = sc.broadcast(
            _collect_parts(self.parts.filter(is_top_tree))[TOP_TREE_ID]
        )
        subtrees_df = self.parts.filter(~is_top_tree)
        subtree_sizes = subtrees_df.select("root", "n_nodes").toArrow().sort_by("root")
        roots, sizes = subtree_sizes.to_pydict().values()
        leaf_values = top_tree_bc.value.value.copy()
        leaf_values[roots] = 0
        leaf_values_bc = sc.broadcast(leaf_values)

        def predict_top_tree(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for keys, _, features in blocks(batches):
                leaves = (
                    top_tree_bc.value.leaves(tree, features) for tree in range(n_trees)
                )
                total = sum(map(leaf_values_bc.value.take, leaves))
                yield pa.record_batch({"_key": keys, "value": total})

        points_df = checkpoint(points_df)
        balanced_df = repartition_evenly(points_df, points_df.count())
        keyed_df = checkpoint(
            balanced_df.withColumn("_key", monotonically_increasing_id())
        )
        feature_columns = (
            col("_point")[i].alias(f"feature_{i}") for i in range(n_features)
        )
        samples_df = keyed_df.select("_key", lit(0.0).alias("target"), *feature_columns)
        values_df = samples_df.mapInArrow(predict_top_tree, _VALUES_SCHEMA)
        if roots:
            bundles_bc = sc.broadcast(
                SubtreeBundles(samples_df, top_tree_bc.value, n_trees, roots, sizes)
            )
            values_df = values_df.union(
                self._sums_by_bundle(samples_df, subtrees_df, top_tree_bc, bundles_bc)
            )
        means_df = values_df.groupBy("_key").agg((F.sum("value") / n_trees).alias(name))
        return keyed_df.join(means_df, "_key").drop("_key")

    def _sums_by_bundle(
        self,
        samples_df: DataFrame,
        subtrees_df: DataFrame,
        top_tree_bc: Broadcast,
        bundles_bc: Broadcast,
    ) -> DataFrame:
        """Sum the subtree predictions for each point within each bundle it is routed to."""
        n_trees = self.n_trees

        def route_to_subtrees(
            features: np.ndarray,
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for tree in range(n_trees):
                leaves = top_tree_bc.value.leaves(tree, features)
                row_indices = np.flatnonzero(bundles_bc.value.holds(leaves))
                yield row_indices, leaves.take(row_indices)

        def encode_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for sample in blocks(batches):
                yield from bundles_bc.value.deal(
                    sample, route_to_subtrees(sample.features)
                )

        def predict_subtrees(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for bundle, rows in groupby(
                iter_single_row_batches(batches), lambda row: row["bundle"][0].as_py()
            ):
                subtrees = {}
                for row in rows:
                    if row["root"][0].is_valid:
                        subtrees[row["root"][0].as_py()] = TreeNodes.of_row(row)
                        continue
                    keys, _, *features, slot_masks = decode_chunks(
                        row["chunk"].to_pylist()
                    )
                    features = np.array(features, float)
                    total = np.zeros(len(keys))
                    for root, row_indices in bundles_bc.value.members(
                        bundle, slot_masks
                    ):
                        total[row_indices] += subtrees[root].predict(
                            0, features, row_indices
                        )
                    yield pa.record_batch({"_key": keys, "value": total})

        assignments = {
            "root": bundles_bc.value.roots,
            "bundle": bundles_bc.value.bundle,
        }
        assignments_df = samples_df.sparkSession.createDataFrame(
            pa.table(assignments), "root int, bundle int"
        )
        nodes_df = subtrees_df.select("root", "feature", "value", "left")
        return (
            samples_df.mapInArrow(encode_chunks, CHUNK_SCHEMA)
            .unionByName(
                nodes_df.join(broadcast(assignments_df), "root"),
                allowMissingColumns=True,
            )
            .repartitionById(len(bundles_bc.value), "bundle")
            .sortWithinPartitions("bundle", col("chunk").isNotNull())
            .mapInArrow(predict_subtrees, _VALUES_SCHEMA)
        )


def _collect_parts(parts: DataFrame) -> dict[int, TreeNodes]:
    rows = iter_single_row_batches(parts.toArrow().to_batches())
    return {row["root"][0].as_py(): TreeNodes.of_row(row) for row in rows}
