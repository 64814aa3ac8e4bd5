"""Regression trees against a recursive reference, on the small- and large-table code paths."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from postlens.ml import stored_trees, tree_growth, trees
from postlens.ml.stored_trees import StoredTrees
from postlens.ml.tree_growth import ForestBuilder
from postlens.ml.trees import TOP_TREE_ID, TrainingSample
from postlens.session import SizeLimitError, checkpoint

FEATURES = ["smooth", "hour", "rare", "constant"]
N_TREES = 3


def drawn(sample: TrainingSample, tree: int) -> TrainingSample:
    return sample.take(np.flatnonzero(sample.draws(tree)))


def reference_tree_predictions(features, target, weight, levels: float) -> np.ndarray:
    """Return a tree's predictions on its training rows, using exhaustive split search."""

    def squared_error(rows: np.ndarray) -> float:
        return (
            weight[rows]
            @ (target[rows] - np.average(target[rows], weights=weight[rows])) ** 2
        )

    predictions = np.full(len(target), np.average(target, weights=weight))
    splits = [
        values <= threshold
        for values in features
        for threshold in np.unique(values)[:-1]
    ]
    if levels and splits:
        left = min(splits, key=lambda rows: squared_error(rows) + squared_error(~rows))
        for rows in (left, ~left):
            predictions[rows] = reference_tree_predictions(
                features[:, rows], target[rows], weight[rows], levels - 1
            )
    return predictions


def weighted_mean_by_features(sample: TrainingSample, weight: np.ndarray) -> np.ndarray:
    _, group_ids = np.unique(sample.features, axis=1, return_inverse=True)
    return (
        np.bincount(group_ids, weight * sample.target) / np.bincount(group_ids, weight)
    )[group_ids]


@pytest.fixture(scope="module")
def sample() -> TrainingSample:
    """A sample with one extreme outlier, in which a third of the rows have identical features."""
    rng, n_rows = np.random.default_rng(0), 600
    columns = [
        rng.normal(size=n_rows),
        rng.integers(24, size=n_rows),
        rng.poisson(0.2, n_rows),
    ]
    features = np.array([*columns, np.ones(n_rows)])
    features[:, :200] = features[:, :1]
    features[0, -1] = 1e12
    target = (
        np.tanh(features[0])
        + 2 * (features[1] > 9)
        + rng.normal(scale=0.3, size=n_rows)
    )
    return TrainingSample(np.arange(n_rows), target, features)


@pytest.fixture(scope="module")
def rows(spark, sample):
    table = pa.table(
        [sample.keys, sample.target, *sample.features], ["key", "target", *FEATURES]
    )
    return checkpoint(spark.createDataFrame(table).repartition(3))


@pytest.fixture(scope="module")
def large_forest(rows) -> StoredTrees:
    """A fully grown forest, with a per-task row limit low enough to force a multi-level top tree."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tree_growth, "SUBTREE_ROWS", 90)
        return StoredTrees(ForestBuilder(rows, N_TREES, None).run(), N_TREES)


def collect_predictions(forest: StoredTrees, rows) -> list[float]:
    return [
        row.mean
        for row in forest.with_mean(rows, FEATURES, "mean").orderBy("key").collect()
    ]


def test_each_tree_gets_independent_poisson_bootstrap_weights():
    keys_only = TrainingSample(np.arange(100_000), None, None)
    first = keys_only.draws(0)
    second = keys_only.draws(1)
    assert (first.mean(), first.var()) == pytest.approx((1, 1), abs=0.02)
    assert np.mean(first == 0) == pytest.approx(1 / math.e, abs=0.01)
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.02


@pytest.mark.parametrize("levels", [1, 4, math.inf])
def test_subtree_matches_exhaustive_split_search(sample, levels):
    in_bag = drawn(sample, tree=1)
    subtree, n_levels = trees.grow(in_bag, 1, levels)
    predictions = subtree.nodes.predict(0, in_bag.features)
    weight = in_bag.draws(1)
    assert predictions == pytest.approx(
        reference_tree_predictions(in_bag.features, in_bag.target, weight, levels)
    )
    assert n_levels == levels or 10 < n_levels < levels
    error_reduction = (
        weight @ (predictions - np.average(in_bag.target, weights=weight)) ** 2
    )
    assert sum(subtree.to_row(0, n_levels)["gains"][0].as_py()) == pytest.approx(
        error_reduction
    )


def test_tree_supports_unlimited_depth_and_splits_adjacent_floats():
    indices = np.arange(120)
    in_bag = drawn(
        TrainingSample(indices, 8.0**indices, np.array([1 + indices * 2.0**-52])),
        tree=0,
    )
    subtree, n_levels = trees.grow(in_bag, 0, math.inf)
    assert n_levels > 60
    assert list(subtree.nodes.predict(0, in_bag.features)) == list(in_bag.target)


def test_fully_grown_leaves_contain_only_rows_with_identical_features(
    large_forest, sample
):
    parts = stored_trees._collect_parts(large_forest.parts)
    top_tree = parts.pop(TOP_TREE_ID)
    assert len(parts) > 3 * N_TREES
    for tree in range(N_TREES):
        in_bag = drawn(sample, tree)
        predictions = top_tree.grafted(parts).predict(tree, in_bag.features)
        assert predictions == pytest.approx(
            weighted_mean_by_features(in_bag, in_bag.draws(tree))
        )
        leaf_ids, sizes = np.unique(
            top_tree.leaves(tree, in_bag.features), return_counts=True
        )
        assert sizes.max() > 90
        assert all(
            size <= 90 for leaf_id, size in zip(leaf_ids, sizes) if leaf_id in parts
        )


def test_shuffle_predictions_match_broadcast_predictions(
    large_forest, rows, monkeypatch
):
    broadcast = collect_predictions(large_forest, rows)
    monkeypatch.setattr(stored_trees, "MAX_BROADCAST_NODES", 10)
    shuffled = collect_predictions(large_forest, rows)
    assert shuffled == pytest.approx(broadcast, abs=1e-12)
    assert len(set(shuffled[:200])) == len(set(broadcast[:200])) == 1


def test_top_tree_selects_best_split_and_respects_max_depth(rows, sample, monkeypatch):
    monkeypatch.setattr(tree_growth, "SUBTREE_ROWS", 1)
    monkeypatch.setattr(tree_growth, "NODES_PER_PASS", 1)
    forest = StoredTrees(ForestBuilder(rows.drop("smooth"), 2, max_depth=2).run(), 2)
    (top_tree,) = stored_trees._collect_parts(forest.parts).values()
    assert forest.depth == 2
    for tree in range(2):
        _, target, features = in_bag = drawn(sample, tree)
        expected = reference_tree_predictions(
            features[1:], target, in_bag.draws(tree), levels=2
        )
        assert top_tree.predict(tree, features[1:]) == pytest.approx(expected)


def test_top_tree_exceeding_node_limit_raises(rows, monkeypatch):
    monkeypatch.setattr(tree_growth, "SUBTREE_ROWS", 1)
    monkeypatch.setattr(tree_growth, "MAX_CROWN_NODES", 4)
    with pytest.raises(SizeLimitError):
        ForestBuilder(rows, N_TREES, None).run()
