from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from postlens.llm import neighbours
from postlens.llm.hnsw import NO_NODE, HnswGraph
from postlens.llm.neighbours import build_index, search
from tests.llm.corpus import table


@pytest.mark.parametrize("spread_of_norms", [0, 0.5])
def test_hnsw_has_high_recall_with_narrow_beam(spread_of_norms):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2000, 32))
    vectors *= (
        rng.lognormal(0, spread_of_norms, 2000) / np.linalg.norm(vectors, axis=1)
    )[:, None]
    queries = rng.normal(size=(100, 32))
    adjacency = HnswGraph.build(vectors, degree=12, beam_width=60).neighbours
    assert adjacency.shape == (2000 * 24 + 166 * 12 + 13 * 12,)
    approx_ids = HnswGraph(vectors, 12, adjacency).search(queries, beam_width=60)[
        :, :10
    ]
    exact_ids = np.argsort(-queries @ vectors.T)[:, :10]
    assert NO_NODE not in approx_ids
    assert (
        np.mean(
            [
                len(set(actual) & set(expected))
                for actual, expected in zip(approx_ids, exact_ids)
            ]
        )
        > 9
    )


def test_sharded_search_has_high_recall_with_many_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 100)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4500, 24)).astype(np.float32).astype(float)
    vectors[::3] = vectors[0]
    embeddings_df = table(spark, list(enumerate(vectors.tolist())), "embeddings")
    index_df = build_index(embeddings_df, shard_rows=1500)
    assert index_df.count() == 3
    hits_by_query = defaultdict(list)
    for row in sorted(
        search(index_df, embeddings_df.filter("vec_id % 20 = 0")).collect()
    ):
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], rel=1e-12
        )
        hits_by_query[row.query_id].append(row.vec_id)
        assert row.rank == len(hits_by_query[row.query_id])

    def exact_top_k(query_id: int) -> list[int]:
        ranked_ids = np.argsort(
            -(vectors * vectors[query_id]).sum(axis=1), kind="stable"
        )
        return ranked_ids[ranked_ids != query_id][:20].tolist()

    assert hits_by_query[60] == exact_top_k(60)
    assert (
        np.mean(
            [
                len({*hits_by_query[query_id]} & {*exact_top_k(query_id)})
                for query_id in range(0, 4500, 20)
            ]
        )
        > 19
    )


def test_streams_many_query_blocks_without_replicating_shards(spark, monkeypatch):
    def each_of_spy(count: int):
        replication_factors.append(count)
        return original_each_of(count)

    replication_factors = []
    original_each_of = neighbours._each_of
    monkeypatch.setattr(neighbours, "_each_of", each_of_spy)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 3)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "2000")
    vectors = np.random.default_rng(3).normal(size=(120, 8))
    embeddings_df = session.createDataFrame(
        pa.table({"vec_id": np.arange(120), "embedding": list(vectors)})
    )
    hits = sorted(
        search(build_index(embeddings_df, shard_rows=30), embeddings_df, k=5).collect()
    )
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert [row.vec_id for row in hits] == np.argsort(-scores)[:, :5].ravel().tolist()
    assert replication_factors == [
        4,
        1,
    ], "each block visits the four shards, and no shard is copied"


def test_overfull_node_keeps_best_backlinks_even_when_added_last():
    angles = np.linspace(0, 1.5, 60)
    graph = HnswGraph(np.column_stack((np.cos(angles), np.sin(angles))), degree=2)
    base_layer = graph.neighbours[: 60 * 4].reshape(60, 4)
    graph._link_back(base_layer, np.zeros(59, int), np.arange(59, 0, -1))
    assert sorted(base_layer[0]) == [1, 2, 3, 4]


def test_widens_narrow_beam_for_high_dimensional_vectors(spark):
    vectors = np.random.default_rng(2).normal(size=(3000, 256))
    arrow_table = pa.table({"vec_id": np.arange(3000), "embedding": list(vectors)})
    embeddings_df = spark.createDataFrame(arrow_table)
    index_df = build_index(embeddings_df, degree=8, beam_width=30)
    hits = search(
        index_df, embeddings_df.filter("vec_id % 20 = 0"), beam_width=30
    ).collect()
    exact_ids = np.argsort(-vectors[::20] @ vectors.T)[:, 1:21]
    assert np.mean([row.vec_id in exact_ids[row.query_id // 20] for row in hits]) > 0.9


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0]),
        (2, [-3.0]),
        (3, [0.0, 0.0, 4.0]),
    ]
    rows += [(4, [2.0**100, 1.0]), (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    embeddings_df = table(spark, rows, "embeddings")
    hits = sorted(
        map(
            tuple,
            search(build_index(embeddings_df, shard_rows=5), embeddings_df).collect(),
        )
    )
    assert len(hits) == 4 * 3
    assert hits[:3] == [(1, 1, 4, 2.0**100), (1, 2, 3, 0.0), (1, 3, 2, -2.0)]
    assert hits[6:9] == [(3, 1, 1, 0.0), (3, 2, 2, 0.0), (3, 3, 4, 0.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows):
    embeddings_df = table(spark, rows, "embeddings")
    assert search(build_index(embeddings_df), embeddings_df).collect() == []
