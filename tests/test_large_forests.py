"""Forest training optimizations for large tables, which must not change any split."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from postlens.ml import stored_trees, tree_growth, tree_tallies, trees
from postlens.ml.tree_growth import ForestBuilder
from postlens.ml.tree_tallies import Histograms, RankEncodedColumn
from postlens.ml.trees import TOP_TREE_ID, TrainingSample
from postlens.session import checkpoint
from tests.test_trees import FEATURES, drawn, reference_tree_predictions


def random_sample(n_rows: int) -> TrainingSample:
    rng = np.random.default_rng(3)
    columns = [
        rng.normal(size=n_rows),
        rng.integers(24, size=n_rows),
        rng.poisson(0.2, n_rows),
    ]
    features = np.array([*columns, np.ones(n_rows)])
    features[:, : n_rows // 4] = features[:, :1]
    target = (
        np.tanh(features[0])
        + 2 * (features[1] > 9)
        + rng.normal(scale=0.3, size=n_rows)
    )
    return TrainingSample(np.arange(n_rows), target, features)


def checkpoint_sample(spark, sample: TrainingSample, n_partitions: int):
    table = pa.table(
        [sample.keys, sample.target, *sample.features], ["key", "target", *FEATURES]
    )
    return checkpoint(spark.createDataFrame(table).repartition(n_partitions))


@pytest.mark.parametrize("levels", [1, 4, math.inf])
def test_histogram_subtree_matches_exhaustive_split_search(levels):
    bootstrap = drawn(random_sample(500), tree=2)
    columns = list(map(RankEncodedColumn.of, bootstrap.features))
    weights = bootstrap.draws(2)
    subtree, n_levels = tree_tallies.grow_subtree(
        columns, bootstrap.target, weights, 2, levels
    )
    expected = reference_tree_predictions(
        bootstrap.features, bootstrap.target, weights, levels
    )
    assert subtree.nodes.predict(0, bootstrap.features) == pytest.approx(expected)
    sort_based, n_sort_based_levels = trees.grow(bootstrap, 2, levels)
    assert (subtree.n_nodes, n_levels) == (sort_based.n_nodes, n_sort_based_levels)


def test_batched_traversal_matches_row_by_row_traversal(monkeypatch):
    sample = random_sample(3_000)
    nodes = trees.grow(drawn(sample, 0), 0, math.inf)[0].nodes
    row_indices = np.arange(0, 3_000, 7)
    expected = [nodes.leaves(0, sample.features[:, [row]])[0] for row in row_indices]
    monkeypatch.setattr(trees, "CROWD", 20)
    assert list(nodes.leaves(0, sample.features, row_indices)) == expected


def test_histograms_hold_exact_sums_and_min_max():
    _, target, features = bootstrap = drawn(random_sample(2_000), 0)
    weights = bootstrap.draws(0)
    node_ids = bootstrap.keys % 2 + 1
    histograms = Histograms(np.full((4, 3), -8.0), np.full((4, 3), 32.0), n_bins=8)
    for rows in np.array_split(np.arange(len(target)), 3):
        columns = [RankEncodedColumn.of(values[rows]) for values in features]
        histograms.add(node_ids[rows], weights[rows], target[rows], columns)
    bins = histograms.to_batch(np.arange(3)).to_pylist()
    assert sum(row["n_rows"] for row in bins) == features.size
    for node, feature, bin_index, *stats in map(dict.values, bins):
        mask = (node_ids == node) & ((features[feature] + 8) // 4 == bin_index)
        values, total = features[feature, mask], weights[mask] @ target[mask]
        expected = [mask.sum(), weights[mask].sum(), total, values.min(), values.max()]
        assert stats == pytest.approx(expected)


def test_pass_returns_at_most_one_histogram_per_core(spark, monkeypatch):
    monkeypatch.setattr(tree_growth, "SUBTREE_ROWS", 100)
    cores = spark.sparkContext.defaultParallelism
    builder = ForestBuilder(
        checkpoint_sample(spark, random_sample(100 * cores), 3 * cores), 1, None
    )
    assert builder._histograms(builder._large).filter("feature = 3").count() <= cores


def test_histogram_and_sort_based_forests_agree_on_training_rows(spark, monkeypatch):
    def fit_predict() -> np.ndarray:
        parts = stored_trees._collect_parts(ForestBuilder(train_df, 3, 5).run())
        forest = parts.pop(TOP_TREE_ID).grafted(parts)
        return np.hstack(
            [forest.predict(tree, drawn(sample, tree).features) for tree in range(3)]
        )

    sample = random_sample(1_000)
    train_df = checkpoint_sample(spark, sample, 2)
    sort_based = fit_predict()
    monkeypatch.setattr(tree_growth, "SORTED_ROWS", 0)
    assert fit_predict() == pytest.approx(sort_based, abs=1e-12)


def test_joint_encoding_of_low_cardinality_columns_preserves_histograms(monkeypatch):
    def build_histograms(columns: list[RankEncodedColumn]) -> np.ndarray:
        histograms = Histograms(np.full((4, 2), -8.0), np.full((4, 2), 32.0), n_bins=8)
        histograms.add(
            bootstrap.keys % 2, bootstrap.draws(0), bootstrap.target, columns
        )
        return np.array(list(histograms.to_batch(np.arange(2)).to_pydict().values()))

    monkeypatch.setattr(tree_tallies, "FEW_VALUES", 200)
    bootstrap = drawn(random_sample(2_000), 0)
    joint_columns = tree_tallies.rank_encode_jointly(bootstrap.features)
    assert len(joint_columns) == 2
    assert build_histograms(joint_columns) == pytest.approx(
        build_histograms(list(map(RankEncodedColumn.of, bootstrap.features)))
    )


def test_pass_records_target_range_without_binning(spark, monkeypatch):
    monkeypatch.setattr(tree_growth, "SUBTREE_ROWS", 100)
    sample = random_sample(500)
    builder = ForestBuilder(checkpoint_sample(spark, sample, 1), 1, None)
    target = drawn(sample, 0).target
    bins_df = builder._histograms(builder._large).filter(f"feature = {len(FEATURES)}")
    assert bins_df.select("least", "most").collect() == [(target.min(), target.max())]


def test_poisson_bootstrap_matches_scalar_reference():
    def reference_draw_count(key: int) -> int:
        hashed = (key + 0x9E3779B97F4A7C15) % 2**64
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            hashed = (hashed ^ hashed >> shift) * multiplier % 2**64
        return sum((hashed >> 11) / 2**53 > poisson_cdf)

    poisson_cdf = np.cumsum([1 / (math.e * math.factorial(n)) for n in range(16)])
    keys = np.arange(-2_000, 2_000)
    expected = {
        row: n
        for row, key in enumerate(keys.tolist())
        if (n := reference_draw_count(key))
    }
    assert dict(zip(*TrainingSample(keys, None, None).drawn(0))) == expected
    assert max(expected.values()) > 4


def test_rank_encoding_sorts_only_distinct_values(monkeypatch):
    def spy_unique(values, **kwargs):
        input_sizes.append(len(values))
        return original_unique(values, **kwargs)

    input_sizes = []
    original_unique = np.unique
    column = np.tile([2.5, -0.0, -1, 0.0], 100)
    monkeypatch.setattr(np, "unique", spy_unique)
    values, ranks = RankEncodedColumn.of(column)
    assert (list(values), list(ranks)) == ([-1, 0, 2.5], [2, 1, 0, 1] * 100)
    assert input_sizes == [4]


@pytest.mark.parametrize("levels", [0, 1, 8, math.inf])
def test_cached_traversal_reuses_comparisons_and_reaches_same_leaves(levels):
    sample = random_sample(2_003)
    rows = np.arange(2_002, 0, -3)
    tree = trees.grow(drawn(sample, 0), 0, levels)[0].nodes
    identical_trees = trees.TreeNodes.of_leaves(2).grafted({0: tree, 1: tree})
    traversal = trees.CachedTreeTraversal(identical_trees, sample.features)
    cache_misses = []
    for root in range(2):
        assert list(traversal.leaves(root, rows)) == list(
            identical_trees.leaves(root, sample.features, rows)
        )
        cache_misses.append(traversal._above.cache_info().misses)
    assert cache_misses[0] == cache_misses[1]
