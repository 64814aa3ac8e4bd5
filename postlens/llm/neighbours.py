"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard.

Rows are hash-partitioned by id into shards of bounded size, and every row is indexed. Each task
loads one shard once and streams query blocks through it. The per-shard results are then merged.

Rows are dropped if their id is null, or their vector is null, empty, all zeros, or has a null or
non-finite component. Duplicate ids are resolved by keeping the greatest vector. Shorter vectors are
right-padded with zeros. Other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from postlens.llm.arrays import mix64, lengths_to_offsets, parent_indices, concat_ranges
from postlens.llm.hnsw import NO_NODE, SEARCH_BATCH_SIZE, HnswGraph
from postlens.llm.staging import get_shuffle_partitions, store
from postlens.operators.groups import top_n_per_group

SHARD_ROWS = 10_000
BLOCK_QUERIES = 4096
# Queries per block checked against brute-force search to calibrate the beam width in each shard.
N_CALIBRATION_QUERIES = 32
MIN_RECALL = 0.95
INDEX_SCHEMA = (
    "shard int, degree int, vectors array<array<double>>, ids array<array<long>>, "
    "neighbours array<int>"
)
RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    embeddings: DataFrame,
    degree: int = 16,
    beam_width: int = 100,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Build and materialize an index of `vec_id` and `embedding`, one `INDEX_SCHEMA` row per shard.

    Identical vectors in a shard share one node holding all their ids, so that duplicates cannot
    degrade the graph.
    """
    if degree < 2:
        raise ValueError("A node needs at least two links")
    n_shards = max(1, math.ceil(embeddings.count() / shard_rows))

    def build_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        matrix = _to_matrix(shard["vector"].combine_chunks())
        _, first_idx, inverse = np.unique(
            matrix, axis=0, return_index=True, return_inverse=True
        )
        order = np.argsort(mix64(ids[first_idx].view(np.uint64)))
        vectors = matrix[first_idx[order]]
        node_idx = np.argsort(order)[inverse]
        columns = {
            "vectors": _to_list_array(
                vectors.ravel(), np.full(len(vectors), vectors.shape[1])
            ),
            "ids": _to_list_array(
                ids[np.argsort(node_idx, kind="stable")], np.bincount(node_idx)
            ),
            "neighbours": HnswGraph.build(vectors, degree, beam_width).neighbours,
        }
        metadata = {
            "shard": shard["shard"][:1],
            "degree": pa.array([degree], pa.int32()),
        }
        return pa.table(
            metadata
            | {
                name: _to_list_array(values, [len(values)])
                for name, values in columns.items()
            }
        )

    sharded_df = _clean_embeddings(embeddings).withColumn(
        "shard", _hash_bucket(n_shards)
    )
    shards = sharded_df.repartitionById(n_shards, "shard").groupBy("shard")
    return store(shards.applyInArrow(build_shard, INDEX_SCHEMA))


def search(
    index: DataFrame, queries: DataFrame, k: int = 20, beam_width: int = 200
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as `query_id, rank, vec_id, score`.

    The query's own id is excluded. `score` is the exact inner product in double precision, and ties
    go to the smaller id. `beam_width` is increased when recall is too low, as happens with very
    high-dimensional vectors.
    """
    n_shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    n_blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    # Replicate shards only when there are too few to keep the cluster busy.
    n_replicas = min(
        n_blocks, math.ceil(get_shuffle_partitions(index.sparkSession) / n_shards)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            if batch["degree"][0].is_valid:
                shard = _IndexShard.of(batch)
            if shard is not None:
                for block in batch["queries"].drop_null():
                    query_table = pa.Table.from_struct_array(block.values)
                    yield from _search_shard(
                        query_table, shard, k, max(beam_width, k + 1)
                    )

    blocks = _clean_embeddings(queries).groupBy(_hash_bucket(n_blocks).alias("block"))
    shard_queries_df = blocks.agg(
        collect_list(struct("vec_id", "vector")).alias("queries")
    ).select(
        "queries",
        (col("block") % n_replicas).alias("lane"),
        _each_of(n_shards).alias("shard"),
    )
    candidates_df = (
        index.withColumn("lane", _each_of(n_replicas))
        .unionByName(shard_queries_df, allowMissingColumns=True)
        .repartitionById(n_shards * n_replicas, col("shard") * n_replicas + col("lane"))
        .sortWithinPartitions(col("degree").isNull())
        .mapInArrow(search_partition, "query_id long, vec_id long, score double")
    )
    top_k_df = top_n_per_group(
        candidates_df, ["query_id"], [desc("score"), col("vec_id")], k, "rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda component: F.abs(component) < math.inf)
    is_nonzero = exists(vector, lambda component: component != 0)
    return (
        embeddings.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(vector).alias("vector"))
    )


def _hash_bucket(count: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(count)).cast("int")


def _each_of(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


class _IndexShard(NamedTuple):
    """A searchable shard, deserialized from the first row of an `INDEX_SCHEMA` batch."""

    graph: HnswGraph
    vectors: np.ndarray
    ids: pa.ListArray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> _IndexShard:
        vectors = _to_matrix(rows["vectors"][0].values)
        graph = HnswGraph(
            vectors, rows["degree"][0].as_py(), rows["neighbours"][0].values.to_numpy()
        )
        return cls(graph, vectors, rows["ids"][0].values)


def _search_shard(
    queries: pa.Table, shard: _IndexShard, k: int, beam_width: int
) -> Iterator[pa.RecordBatch]:
    graph, vectors, ids = shard
    components = np.ascontiguousarray(vectors.T)
    dim = vectors.shape[1]
    id_starts = ids.offsets.to_numpy()
    n_ids = np.minimum(ids.value_lengths().to_numpy(), k + 1)
    sample_queries = _to_matrix(
        queries.sort_by("vec_id")["vector"][:N_CALIBRATION_QUERIES].combine_chunks(),
        dim,
    )
    beam_width = _calibrate_beam_width(
        graph, _to_query_directions(sample_queries), vectors, k, beam_width
    )
    for batch in queries.combine_chunks().to_batches(SEARCH_BATCH_SIZE):
        matrix, query_ids = _to_matrix(batch["vector"], dim), batch["vec_id"].to_numpy()
        beams = graph.search(_to_query_directions(matrix), beam_width)
        query_idx, beam_idx = np.nonzero(beams != NO_NODE)
        node_idx = beams[query_idx, beam_idx]
        # Sum in a fixed order so that duplicate vectors in different shards get identical scores.
        scores = sum(
            query_col[query_idx] * node_col[node_idx]
            for query_col, node_col in zip(matrix.T, components)
        )

        candidate_ids = ids.values.to_numpy()[
            concat_ranges(id_starts[node_idx], n_ids[node_idx])
        ]
        query_idx, scores = np.repeat(query_idx, n_ids[node_idx]), np.repeat(
            scores, n_ids[node_idx]
        )
        order = np.lexsort((candidate_ids, -scores, query_idx))
        order = order[candidate_ids[order] != query_ids[query_idx[order]]]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < k
        ]
        yield pa.record_batch(
            [query_ids[query_idx[top_k]], candidate_ids[top_k], scores[top_k]],
            RESULT_SCHEMA,
        )


def _calibrate_beam_width(
    graph: HnswGraph,
    sample_queries: np.ndarray,
    vectors: np.ndarray,
    k: int,
    beam_width: int,
) -> int:
    """Double `beam_width` until recall@k on `sample_queries` reaches `MIN_RECALL`."""
    scores = sample_queries @ vectors.T
    while beam_width < len(vectors):
        beams = graph.search(sample_queries, beam_width)
        kth_scores = np.sort(scores, axis=1)[:, [-k]]
        is_hit = (np.take_along_axis(scores, beams, axis=1) >= kth_scores) & (
            beams != NO_NODE
        )
        if np.minimum(is_hit.sum(axis=1), k).mean() >= MIN_RECALL * k:
            break
        beam_width *= 2
    return beam_width


def _to_query_directions(queries: np.ndarray) -> np.ndarray:
    """Replace queries that are zero in all of the shard's dimensions with all-ones vectors.

    Such a query scores the same against every node, so any direction works.
    """
    return np.where(queries.any(axis=1, keepdims=True), queries, 1)


def _to_matrix(vectors: pa.ListArray, dim: int | None = None) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), dim or 0)))
    matrix[parent_indices(lengths), concat_ranges(np.zeros_like(lengths), lengths)] = (
        vectors.flatten()
    )
    return matrix[:, :dim]


def _to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )
