"""Near-duplicate detection using BagMinHash LSH banding and exact multiset similarity.

Two texts are linked if the weighted Jaccard similarity of their word shingles meets the threshold,
and a cluster is a connected component of these links. Candidate pairs share a signature band.
Buckets are never capped or expanded into all their pairs:

1. Texts with identical multisets are collapsed into one node.
2. Each node is verified against the first node of each of its buckets, which resolves groups of
   duplicates.
3. In buckets that still span several clusters, nodes outside the largest cluster are compared with
   all other nodes, in bounded-size tiles that emit only links between different clusters. Each tile
   first filters on signatures, so only the texts of the remaining candidates are sent to it.

A text shorter than the shingle size forms a single shingle, so all texts without words, including
nulls, are duplicates of each other. Repeated rows are also duplicates. Texts are never truncated,
and the threshold is inclusive. Ties on id are broken by a hash of the text. Other columns do not
affect the result, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from postlens.llm.arrays import iter_text_blocks, to_utf8_buffer
from postlens.llm.bag_minhash import Multisets, lsh_band_buckets, signature_array
from postlens.llm.components import connected_components
from postlens.llm.documents import DOC_KEY, join_results, with_doc_key, unwrap_rows
from postlens.llm.hot_keys import salted_join
from postlens.llm.staging import Store, scratch_tables, store
from postlens.operators.groups import join_group_values

LINKS_SCHEMA = "node long, other long"
TILE_KEYS = ["anchor", "tile_row", "tile_column"]
TILE_NODES = 512
SHINGLES_PER_TILE = 250_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings.

    The default banding has a false negative rate of 1 in 17,000 for pairs with similarity 0.8.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 6

    @property
    def n_components(self) -> int:
        return self.n_bands * self.band_size

    @property
    def least_agreement(self) -> float:
        """The minimum number of matching signature components for a candidate pair.

        This is five standard deviations below the expected count for a pair at the threshold.
        """
        expected = self.n_components * self.threshold
        return expected - 5 * math.sqrt(expected * (1 - self.threshold))


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` and `kept` for each input row.

    `kept` marks the cluster's representative: the row with the smallest id (nulls last). That id is
    also used as `class_id`.
    """
    return _assign_clusters(docs, config).drop(*DOC_KEY)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest id, preserving all columns."""
    representatives = _assign_clusters(docs, config).filter("kept").select(DOC_KEY)
    return unwrap_rows(
        join_results(with_doc_key(docs), representatives, "semi").dropDuplicates(
            DOC_KEY
        )
    )


def _assign_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = with_doc_key(docs).select(
        *DOC_KEY, col("row.doc_id").cast("long").alias("doc_id"), "row.text"
    )
    with scratch_tables(docs.sparkSession) as scratch:
        signatures = scratch(_compute_signatures(texts, config))
        entries = scratch(
            _with_group_stats(signatures, ["bag_high", "bag_low"], node=F.min("entry"))
        )
        nodes = entries.filter(col("entry") == col("node"))
        components = _find_components(nodes, texts.drop("doc_id"), config, scratch)

        doc_nodes = entries.select(*DOC_KEY, "doc_id", "entry", "node")
        members = _fill_singleton_components(
            salted_join(doc_nodes, components, "node", "entry", "left")
        )
        representative = F.min(struct(*DOC_KEY, "entry", "doc_id"))
        clusters = _with_group_stats(
            members, ["component"], first=representative
        ).select(
            *DOC_KEY,
            "doc_id",
            col("first.doc_id").alias("class_id"),
            col("group_size").alias("class_size"),
            (col("entry") == col("first.entry")).alias("kept"),
        )
        return store(clusters)


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's unique `entry` id and its multiset's size, 128-bit hash and signature."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            multisets = Multisets.of_shingles(block["text"], config.shingle_words)
            features = {
                "size": multisets.sizes,
                "bag_high": multisets.fingerprints(1),
                "bag_low": multisets.fingerprints(2),
                "signature": signature_array(multisets.signatures(config.n_components)),
            }
            yield pa.record_batch(
                {name: block[name] for name in (*DOC_KEY, "doc_id")} | features
            )

    schema = (
        "ordinal long, digest long, doc_id long, size long, bag_high long, bag_low long, "
        "signature binary"
    )
    return texts.mapInArrow(hash_batches, schema).withColumn(
        "entry", monotonically_increasing_id()
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig, scratch: Store
) -> DataFrame:
    buckets = lsh_band_buckets(col("signature"), config.n_bands, config.band_size)
    banded = nodes.select("node", explode(buckets).alias("bucket"))
    members = scratch(
        _with_group_stats(banded, ["bucket"], min_size=2, other=F.min("node"))
    )
    candidate_nodes = nodes.select(*DOC_KEY, "node", "size", "signature").join(
        members, "node", "semi"
    )
    candidates = scratch(
        join_results(texts, candidate_nodes).dropDuplicates(DOC_KEY).drop(*DOC_KEY)
    )

    pairs = (
        members.select("node", "other").filter(col("node") != col("other")).distinct()
    )
    initial_components = connected_components(
        _verify_pairs(scratch(pairs), candidates, config), scratch
    )
    labeled = _fill_singleton_components(
        members.select("bucket", "node").join(initial_components, "node", "left")
    )
    unresolved = _unresolved_nodes(scratch(labeled))
    tiles = _assign_tiles(scratch(unresolved.join(candidates.drop("text"), "node")))
    filtered_tiles = tiles.groupBy(TILE_KEYS).applyInArrow(
        lambda tile: _filter_candidate_rows(tile, config), tiles.schema.toNullable()
    )
    tiles_with_text = scratch(filtered_tiles).join(
        candidates.select("node", "text"), "node"
    )
    tile_links = tiles_with_text.groupBy(TILE_KEYS).applyInArrow(
        lambda tile: _find_links_in_tile(tile, config), LINKS_SCHEMA
    )
    return connected_components(initial_components.union(tile_links), scratch)


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, ["text", "other_text"]):
            pair_texts = pa.chunked_array([block["text"], block["other_text"]])
            multisets = Multisets.of_shingles(pair_texts, config.shingle_words)
            pair_idx = np.arange(len(block))
            is_link = (
                multisets.similarity(pair_idx, pair_idx + len(block))
                >= config.threshold
            )
            yield block.select(["node", "other"]).filter(is_link)

    texts = candidates.select("node", "size", "text")
    size_cols = ("size", "other_size")
    return (
        # Salt the join: every node in a near-duplicate group joins to its first node, a hot key.
        salted_join(
            pairs, texts.toDF("other", "other_size", "other_text"), "other", "node"
        )
        .join(texts, "node")
        .filter(least(*size_cols) / greatest(*size_cols) >= config.threshold)
        .mapInArrow(verify_batches, LINKS_SCHEMA)
    )


def _unresolved_nodes(members: DataFrame) -> DataFrame:
    """Return the nodes in multi-cluster buckets, with each bucket's largest cluster as `anchor`.

    The many buckets of a large duplicate group share one anchor, so the group is compared only once.
    """
    component_counts = members.groupBy("bucket", "component").agg(
        count("*").alias("n_nodes")
    )
    largest_component = max_by("component", struct("n_nodes", -col("component")))
    mixed_buckets = (
        component_counts.groupBy("bucket")
        .agg(
            largest_component.alias("anchor"),
            F.sum("n_nodes").alias("n_nodes"),
            count("*").alias("n"),
        )
        .filter(col("n") > 1)
    )
    anchored = join_group_values(members, mixed_buckets, ["bucket"], "n_nodes")
    return anchored.select("anchor", "node", "component").distinct()


def _assign_tiles(nodes: DataFrame) -> DataFrame:
    """Partition each anchor's comparisons into a grid of tiles.

    Nodes outside the anchor cluster are hashed to grid rows as probes, and all nodes are hashed to
    grid columns as comparison targets.
    """
    is_outside_anchor = col("component") != col("anchor")
    load = greatest(lit(1 / TILE_NODES), col("size") / SHINGLES_PER_TILE)
    nodes_with_grid = _with_group_stats(
        nodes,
        ["anchor"],
        n_rows=ceil(F.sum(when(is_outside_anchor, load))),
        n_columns=ceil(F.sum(load)),
    )

    def hash_to_index(count_col: str) -> Column:
        return pmod(xxhash64("node"), count_col)

    def explode_indices(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    probes = nodes_with_grid.filter(is_outside_anchor).withColumns(
        {
            "is_probe": lit(True),
            "tile_row": hash_to_index("n_rows"),
            "tile_column": explode_indices("n_columns"),
        }
    )
    targets = nodes_with_grid.withColumns(
        {
            "is_probe": lit(False),
            "tile_row": explode_indices("n_rows"),
            "tile_column": hash_to_index("n_columns"),
        }
    )
    return probes.unionByName(targets)


def _iter_candidate_pairs(
    tile: pa.Table, cluster_ids: np.ndarray, config: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe with the targets in other clusters that pass the size and signature filters.

    The caller may merge clusters in `cluster_ids` between probes to skip redundant comparisons.
    """
    signatures = to_utf8_buffer(tile["signature"])[0].reshape(len(tile), -1)
    sizes = tile["size"].to_numpy()
    is_probe = tile["is_probe"].to_numpy()
    for probe in np.flatnonzero(is_probe):
        size_ratios = np.minimum(sizes, sizes[probe]) / np.maximum(sizes, sizes[probe])
        is_candidate = (
            ~is_probe
            & (cluster_ids != cluster_ids[probe])
            & (size_ratios >= config.threshold)
        )
        targets = np.flatnonzero(is_candidate)
        n_matches = np.count_nonzero(signatures[targets] == signatures[probe], axis=1)
        targets = targets[n_matches >= config.least_agreement]
        if len(targets):
            yield probe, targets


def _filter_candidate_rows(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Keep the rows that belong to at least one candidate pair."""
    is_candidate = np.zeros(len(tile), bool)
    for probe, targets in _iter_candidate_pairs(
        tile, tile["component"].to_numpy(), config
    ):
        is_candidate[probe] = is_candidate[targets] = True
    return tile.filter(is_candidate)


def _find_links_in_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return links from each probe's cluster to the clusters of its near-duplicate targets."""
    cluster_ids = tile["component"].to_numpy().copy()
    get_multisets = cache(
        lambda: Multisets.of_shingles(tile["text"], config.shingle_words)
    )
    src_ids, dst_ids = [], []
    for probe, targets in _iter_candidate_pairs(tile, cluster_ids, config):
        similarities = get_multisets().similarity(np.full(len(targets), probe), targets)
        matched_clusters = np.unique(
            cluster_ids[targets[similarities >= config.threshold]]
        )
        src_ids += [cluster_ids[probe]] * len(matched_clusters)
        dst_ids += list(matched_clusters)
        cluster_ids[np.isin(cluster_ids, matched_clusters)] = cluster_ids[probe]
    return pa.table(
        {"node": pa.array(src_ids, pa.int64()), "other": pa.array(dst_ids, pa.int64())}
    )


def _with_group_stats(
    rows: DataFrame, keys: list[str], min_size: int = 1, **aggs: Column
) -> DataFrame:
    """Add `group_size` and `aggs` to each row, dropping groups with fewer than `min_size` rows."""
    agg_exprs = [expr.alias(name) for name, expr in aggs.items()]
    group_stats = rows.groupBy(keys).agg(count("*").alias("group_size"), *agg_exprs)
    filtered_stats = group_stats.filter(col("group_size") >= min_size)
    return join_group_values(rows, filtered_stats, keys, "group_size")


def _fill_singleton_components(nodes: DataFrame) -> DataFrame:
    """Fill a null `component` with the node's own id, making it a singleton component."""
    return nodes.withColumn("component", coalesce("component", "node"))
