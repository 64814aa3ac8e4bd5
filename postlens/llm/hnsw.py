"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Node ids are assigned in random order and each layer holds the first 1/`degree` of the layer below,
so node 0 is the entry point and the whole graph is one flat array of neighbour ids. Inserts and
queries are processed in batches so that the inner loops are vectorized in NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from postlens.llm.arrays import concat_ranges, run_starts

NO_NODE = -1
SEARCH_BATCH_SIZE = 512
# A beam entry packs the score, node id and expanded flag into one int64 that sorts best first.
_EMPTY_ENTRY = np.iinfo(np.int64).max


class HnswGraph:
    """Inner-product HNSW graph. Each node has up to `degree` edges, doubled in the base layer."""

    def __init__(
        self, vectors: np.ndarray, degree: int, neighbours: np.ndarray | None = None
    ):
        self._vectors = (vectors / np.abs(vectors).max()).astype(np.float32)
        self._degree = degree
        shapes = list(_layer_shapes(len(vectors), degree))
        layer_ends = np.cumsum([size * width for size, width in shapes])
        self.neighbours = (
            np.full(layer_ends[-1], NO_NODE, np.int32)
            if neighbours is None
            else neighbours
        )
        flat_layers = np.split(self.neighbours, layer_ends[:-1])
        self._layers = [
            layer.reshape(shape)
            for layer, shape in zip(flat_layers, shapes, strict=True)
        ]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> HnswGraph:
        graph = cls(vectors, degree)
        for level in reversed(range(len(graph._layers))):
            size, n_inserted = len(graph._layers[level]), 1
            while n_inserted < size:
                # Nodes in a batch cannot link to each other, so keep it small relative to the graph.
                end = min(
                    size, n_inserted + min(SEARCH_BATCH_SIZE, 1 + n_inserted // 8)
                )
                graph._insert(np.arange(n_inserted, end), level, beam_width)
                n_inserted = end
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return each query's approximate nearest neighbours, best first, padded with `NO_NODE`."""
        scaled = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        return self._walk(scaled, self._entries(scaled, 0), 0, beam_width)

    def _entries(self, queries: np.ndarray, level: int) -> np.ndarray:
        """Find each query's entry point into `level` by greedy descent through the upper layers."""
        entry_points = np.zeros(len(queries), int)
        for upper_level in range(len(self._layers) - 1, level, -1):
            entry_points = self._walk(queries, entry_points, upper_level, 1)[:, 0]
        return entry_points

    def _walk(
        self, queries: np.ndarray, entry_points: np.ndarray, level: int, beam_width: int
    ) -> np.ndarray:
        """Run a beam search, expanding each query's best unexpanded node until none remain."""
        layer = self._layers[level]
        active = np.arange(len(queries))
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = visited[active, entry_points] = True
        beams = np.full((len(queries), min(beam_width, len(layer))), _EMPTY_ENTRY)
        beams[:, 0] = self._beam_entries(queries, entry_points)
        while len(active):
            beam, rows = beams[active], np.arange(len(active))
            best = np.argmin(beam & 1, axis=1)
            neighbours = layer[_decode_node_ids(beam[rows, best])]
            beam[rows, best] |= 1
            row, column = np.nonzero(~visited[active[:, None], neighbours])
            query_idx = active[row]
            nodes = neighbours[row, column]
            visited[query_idx, nodes] = True
            new_entries = np.full(neighbours.shape, _EMPTY_ENTRY)
            new_entries[row, column] = self._beam_entries(queries[query_idx], nodes)
            beams[active] = beam = np.sort(np.hstack((beam, new_entries)), axis=1)[
                :, : beams.shape[1]
            ]
            active = active[~(beam & 1).all(axis=1)]
        return np.where(beams == _EMPTY_ENTRY, NO_NODE, _decode_node_ids(beams))

    def _beam_entries(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        bits = (-np.einsum("ij,ij->i", queries, self._vectors[nodes])).view(np.int32)
        sortable_bits = bits ^ (bits >> 31 & 0x7FFFFFFF)
        return sortable_bits.astype(np.int64) << 32 | nodes << 1

    def _insert(self, nodes: np.ndarray, level: int, beam_width: int) -> None:
        layer = self._layers[level]
        vectors = self._vectors[nodes]
        # A descent can end at any upper-layer node, so all of them must already be in this layer.
        can_descend = all(
            len(upper_layer) <= nodes[0] for upper_layer in self._layers[level + 1 :]
        )
        entry_points = (
            self._entries(vectors, level) if can_descend else np.zeros(len(nodes), int)
        )
        candidates = self._walk(vectors, entry_points, level, beam_width)
        selected = self._diverse_first(nodes, candidates, self._degree)
        layer[nodes, : selected.shape[1]] = selected
        row, column = np.nonzero(selected != NO_NODE)
        self._link_back(layer, selected[row, column], nodes[row])

    def _link_back(
        self, layer: np.ndarray, nodes: np.ndarray, new_neighbours: np.ndarray
    ) -> None:
        """Add reverse edges from `nodes` to `new_neighbours`, pruning overfull adjacency lists."""
        max_degree = layer.shape[1]
        order = np.argsort(nodes, kind="stable")
        starts = run_starts(nodes[order])
        nodes = nodes[order[starts]]
        n_new = np.diff(starts, append=len(order))
        n_old = np.count_nonzero(layer[nodes] != NO_NODE, axis=1)
        adjacency = np.pad(
            layer[nodes], ((0, 0), (0, n_new.max())), constant_values=NO_NODE
        )
        adjacency[
            np.repeat(np.arange(len(nodes)), n_new), concat_ranges(n_old, n_new)
        ] = new_neighbours[order]
        layer[nodes] = adjacency[:, :max_degree]
        overfull = np.flatnonzero(n_old + n_new > max_degree)
        overfull = overfull[np.argsort((n_old + n_new)[overfull], kind="stable")]
        for start in range(0, len(overfull), SEARCH_BATCH_SIZE):
            batch = overfull[start : start + SEARCH_BATCH_SIZE]
            neighbours = adjacency[batch, : (n_old + n_new)[batch].max()]
            candidates = self._nearest(nodes[batch], neighbours, 2 * max_degree)
            layer[nodes[batch]] = self._diverse_first(
                nodes[batch], candidates, max_degree
            )

    def _nearest(self, nodes: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
        """Return the `k` highest-scoring candidates for each node."""
        row, column = np.nonzero(candidates != NO_NODE)
        sort_keys = np.full(candidates.shape, _EMPTY_ENTRY)
        sort_keys[row, column] = self._beam_entries(
            self._vectors[nodes[row]], candidates[row, column]
        )
        return np.take_along_axis(
            candidates, np.argsort(sort_keys, axis=1)[:, :k], axis=1
        )

    def _diverse_first(
        self, nodes: np.ndarray, candidates: np.ndarray, k: int
    ) -> np.ndarray:
        """Select `k` neighbours per node using the HNSW diversity heuristic.

        Candidates closer to the node than to any already selected candidate come first, and pruned
        candidates fill the remaining slots.
        """
        rows = np.arange(len(nodes))
        vectors = self._vectors[candidates]
        scores = np.einsum("ijk,ik->ij", vectors, self._vectors[nodes])
        scores[candidates == NO_NODE] = -np.inf
        occludes = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        is_pruned = candidates == NO_NODE
        is_diverse = np.zeros(candidates.shape, bool)
        for column in np.argsort(-scores, axis=1, kind="stable").T:
            is_diverse[rows, column] = is_selected = ~is_pruned[rows, column]
            is_pruned |= occludes[rows, column] & is_selected[:, None]
        return np.take_along_axis(
            candidates, np.lexsort((-scores, ~is_diverse))[:, :k], axis=1
        )


def _layer_shapes(n_nodes: int, degree: int) -> Iterator[tuple[int, int]]:
    yield n_nodes, 2 * degree
    while (n_nodes := n_nodes // degree) > 1:
        yield n_nodes, degree


def _decode_node_ids(beam_entries: np.ndarray) -> np.ndarray:
    return (beam_entries & 0xFFFFFFFF) >> 1
