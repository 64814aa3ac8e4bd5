"""Rows are shuffled to subtrees once per bundle rather than per tree, in tasks of bounded size."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from postlens.ml import stored_trees, tree_bundles, tree_growth
from postlens.ml.stored_trees import StoredTrees
from postlens.ml.tree_bundles import SubtreeBundles, decode_chunks
from postlens.ml.tree_growth import ForestBuilder
from postlens.ml.trees import TreeNodes
from tests.test_large_forests import random_sample, checkpoint_sample
from tests.test_trees import collect_predictions


def test_predictions_are_preaggregated_per_bundle(spark, monkeypatch):
    def sums_by_bundle_spy(*args):
        row_counts.append((sums_df := sums_by_bundle(*args)).count())
        return sums_df

    row_counts = []
    sums_by_bundle = StoredTrees._sums_by_bundle
    n_cores = spark.sparkContext.defaultParallelism
    sample_df = checkpoint_sample(spark, random_sample(200), 2)
    forest = StoredTrees(ForestBuilder(sample_df, 5 * n_cores, None).run(), 5 * n_cores)
    broadcast_predictions = collect_predictions(forest, sample_df)
    monkeypatch.setattr(stored_trees, "MAX_BROADCAST_NODES", 10)
    monkeypatch.setattr(StoredTrees, "_sums_by_bundle", sums_by_bundle_spy)
    assert collect_predictions(forest, sample_df) == pytest.approx(
        broadcast_predictions, abs=1e-12
    )
    assert row_counts[0] <= 200 * n_cores


def test_large_partition_is_split_into_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(tree_growth, "SUBTREE_ROWS", 900)
    monkeypatch.setattr(tree_bundles, "BLOCK_ROWS", 70)
    builder = ForestBuilder(checkpoint_sample(spark, random_sample(1_000), 1), 2, 3)
    builder.run()
    partition_sizes = [
        size
        for _, size in builder._rows.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1_000
    assert max(partition_sizes) <= 70


def test_row_is_sent_once_per_bundle_and_reaches_every_tree_that_samples_it(spark):
    sample = random_sample(1_000)
    n_trees = 70 * spark.sparkContext.defaultParallelism
    top_tree = TreeNodes.of_leaves(n_trees)
    sizes = [1_000] * n_trees
    bundles = SubtreeBundles(
        checkpoint_sample(spark, sample, 1), top_tree, n_trees, range(n_trees), sizes
    )
    expected_rows = {
        tree: np.flatnonzero(sample.draws(tree)) for tree in range(n_trees)
    }
    assignments = (
        (rows, np.full(len(rows), tree)) for tree, rows in expected_rows.items()
    )
    n_sampled = sum(map(len, expected_rows.values()))
    n_sent = 0
    for chunk in bundles.deal(sample, assignments):
        *columns, memberships = decode_chunks(chunk["chunk"].to_pylist())
        n_sent += len(memberships)
        for root, rows in bundles.members(chunk["bundle"][0].as_py(), memberships):
            expected = np.vstack(sample.take(expected_rows.pop(root)))
            assert np.array_equal(np.array(columns)[:, rows], expected)
    assert not expected_rows
    assert n_sent < n_sampled / 15
