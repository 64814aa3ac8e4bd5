"""Task-local lexical index shard: term counts, max-sketches and top-k search.

A document's sketch is a small array of cells. Each term is hashed to two cells, and each cell
stores the maximum impact hashed to it. The minimum of a term's two cells is therefore at least the
term's impact, so the query-weighted sum of these minima is an upper bound on the document's score
(Bruch et al., 2023).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postlens.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_utf8_buffer,
)

# A term is a run of ASCII letters, ASCII digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Impacts are integer millionths. Sketch cells quantize them to one byte, rounding up to this step.
MAX_IMPACT = 10**6
QUANTIZATION_STEP = -(-MAX_IMPACT // 255)
# Queries are processed in batches of about this many cell lookups to bound task memory.
LOOKUPS_PER_BATCH = 2_000_000

HITS_SCHEMA = pa.schema(
    [("query", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())]
)

# Maps term bytes to lowercase and delimiter bytes to 0.
_CASE_FOLD_TABLE = np.array(
    [bytes([n]).lower()[0] if n > 0x7F or chr(n).isalnum() else 0 for n in range(256)],
    np.uint8,
)
_PACKED_COLUMNS = ("sizes", "term", "count")
_STORAGE_DTYPE = "<i4"


@dataclass(frozen=True)
class Bm25Scorer:
    """BM25 in integer arithmetic, so that equal scores tie exactly on every machine."""

    k1_tenths: int = 8
    b_hundredths: int = 90

    def impacts(self, shard: Shard, n_documents: int, n_terms: int) -> np.ndarray:
        """Return the saturated term frequency of each shard entry, given the corpus totals."""
        b = self.b_hundredths
        lengths, inverse = np.unique(shard.lengths, return_inverse=True)
        # Use Python integers: this product overflows 64 bits on a very large corpus.
        relative_lengths = b * n_documents * lengths.astype(object) // n_terms
        length_norm = (
            self.k1_tenths * (100 - b + relative_lengths.astype(np.int64))[inverse]
        )
        scaled_tf = 1000 * shard.count.astype(np.int64)
        return (
            MAX_IMPACT * scaled_tf // (scaled_tf + np.repeat(length_norm, shard.sizes))
        )


@dataclass(frozen=True)
class Shard:
    """Sparse term counts over the shard-local vocabulary `terms`, excluding empty documents.

    Document d spans the next `sizes[d]` entries of `term` (sorted ascending) and `count`.
    """

    doc_ids: pa.Array
    terms: pa.Array
    sizes: np.ndarray
    term: np.ndarray
    count: np.ndarray

    @classmethod
    def of_texts(cls, doc_ids: pa.Array, texts: pa.Array) -> Shard:
        data, text_offsets = to_utf8_buffer(texts, b" ")
        folded = _CASE_FOLD_TABLE.take(data)
        is_term_byte = folded != 0
        starts, ends = (
            np.flatnonzero(np.diff(is_term_byte, prepend=False)).reshape(-1, 2).T
        )
        tokens = pa.LargeStringArray.from_buffers(
            len(starts),
            pa.py_buffer(lengths_to_offsets(ends - starts)),
            pa.py_buffer(folded[is_term_byte]),
        ).dictionary_encode()
        doc_idx = parent_indices(np.diff(np.searchsorted(starts, text_offsets)))
        keys, counts = np.unique(
            _key(doc_idx, tokens.indices.to_numpy()), return_counts=True
        )
        sizes = np.bincount(keys >> 32, minlength=len(texts))
        terms = tokens.dictionary.cast(pa.string())
        term_ids = keys.astype(np.int32)
        return cls(doc_ids.filter(sizes > 0), terms, sizes[sizes > 0], term_ids, counts)

    @classmethod
    def of_row(cls, row: pa.RecordBatch) -> Shard:
        """Deserialize a shard written by `to_row`."""
        arrays = (
            np.frombuffer(row[name][0].as_buffer(), _STORAGE_DTYPE)
            for name in _PACKED_COLUMNS
        )
        return cls(row["doc_ids"].flatten(), row["terms"].flatten(), *arrays)

    def to_row(self) -> pa.RecordBatch:
        """Serialize the shard to one row, with its partial corpus statistics in separate columns."""
        doc_freqs = pa.array(np.bincount(self.term), pa.int32())
        list_columns = {
            "doc_ids": self.doc_ids,
            "terms": self.terms,
            "holders": doc_freqs,
        }
        return pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(arr)], arr)
                for name, arr in list_columns.items()
            }
            | {"n_terms": [int(self.lengths.sum())]}
            | {
                name: [getattr(self, name).astype(_STORAGE_DTYPE).tobytes()]
                for name in _PACKED_COLUMNS
            }
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each document in terms, counting repeats."""
        return np.add.reduceat(
            self.count, lengths_to_offsets(self.sizes)[:-1], dtype=np.int64
        )

    @cached_property
    def keys(self) -> np.ndarray:
        """The packed (document, term) key of each entry, in ascending order."""
        return _key(parent_indices(self.sizes), self.term)

    def sketches(self, impacts: np.ndarray, cells_per_term: float) -> np.ndarray:
        """Build the sketch matrix, with one column per document.

        The sketch width is `cells_per_term` times the mean number of distinct terms per document.
        """
        n_documents = len(self.sizes)
        width = max(1, round(cells_per_term * self.sizes.mean()))
        cells = np.zeros(width * n_documents, np.uint8)
        doc_idx = parent_indices(self.sizes)
        quantized = (-(-impacts // QUANTIZATION_STEP)).astype(np.uint8)
        for cell_idx in _sketch_cells(np.arange(len(self.terms)), width):
            np.maximum.at(
                cells, cell_idx.take(self.term) * n_documents + doc_idx, quantized
            )
        return cells.reshape(width, n_documents)


@dataclass(frozen=True)
class QueryBlock:
    """A batch of sparse queries.

    Query q spans the next `sizes[q]` entries of `term`, which indexes into `terms` and `weights`.
    """

    terms: pa.Array
    weights: np.ndarray
    sizes: np.ndarray
    term: np.ndarray


class TopKRanker:
    """Track the top `limit` documents per query across all shards added so far.

    Score thresholds carry over between shards, so later shards need progressively less rescoring.
    """

    def __init__(self, queries: QueryBlock, limit: int):
        self.hits = HITS_SCHEMA.empty_table()
        self.n_rescored = 0
        self._queries = queries
        self._limit = limit
        self._threshold = np.ones(len(queries.sizes), np.int64)

    def add(self, shard: Shard, impacts: np.ndarray, sketches: np.ndarray) -> None:
        """Search one shard, ignoring query terms that are not in its vocabulary."""
        queries = self._queries
        term_ids = (
            pc.index_in(queries.terms, shard.terms)
            .fill_null(-1)
            .to_numpy()[queries.term]
        )
        weights = queries.weights[queries.term]
        in_shard = term_ids >= 0
        query_ids, sizes = np.unique(
            parent_indices(queries.sizes)[in_shard], return_counts=True
        )
        shard_queries = _ShardQueries(
            query_ids,
            lengths_to_offsets(sizes)[:-1],
            sizes,
            term_ids[in_shard],
            weights[in_shard],
        )
        batch_size = max(1, LOOKUPS_PER_BATCH // len(shard.sizes))
        for start in range(0, len(query_ids), batch_size):
            batch = shard_queries.part(slice(start, start + batch_size))
            self._rescore(batch, batch.bounds(sketches), shard, impacts)

    def _rescore(
        self,
        batch: _ShardQueries,
        bounds: np.ndarray,
        shard: Shard,
        impacts: np.ndarray,
    ) -> None:
        """Compute exact scores in descending order of upper bound.

        Each round doubles the search depth, until no remaining document can enter the top k.
        """
        order = np.argsort(-bounds, axis=1)
        start, stop = 0, self._limit
        while start < order.shape[1]:
            candidates = order[:, start:stop]
            threshold = self._threshold[batch.query]
            # Keep bounds equal to the threshold: the document may still win the tie-break on id.
            rows, cols = np.nonzero(
                np.take_along_axis(bounds, candidates, 1) >= threshold[:, None]
            )
            if not len(rows):
                return
            doc_idx = candidates[rows, cols]
            scores = batch.scores(rows, doc_idx, shard, impacts)
            is_hit = scores >= threshold[rows]
            doc_ids = shard.doc_ids.take(doc_idx[is_hit])
            self._admit(
                pa.table(
                    [batch.query[rows[is_hit]], doc_ids, scores[is_hit]],
                    schema=HITS_SCHEMA,
                )
            )
            self.n_rescored += len(rows)
            start, stop = stop, 2 * stop

    def _admit(self, new_hits: pa.Table) -> None:
        sort_keys = [
            ("query", "ascending"),
            ("score", "descending"),
            ("doc_id", "ascending"),
        ]
        hits = pa.concat_tables([self.hits, new_hits]).sort_by(sort_keys)
        query_ids = hits["query"].to_numpy()
        rank = np.arange(1, len(query_ids) + 1) - np.searchsorted(query_ids, query_ids)
        is_kth = rank == self._limit
        self._threshold[query_ids[is_kth]] = hits["score"].to_numpy()[is_kth]
        self.hits = hits.filter(rank <= self._limit)


@dataclass(frozen=True)
class _ShardQueries:
    """Queries mapped to shard-local term ids. Query q spans `sizes[q]` entries from `starts[q]`."""

    query: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    term: np.ndarray
    weight: np.ndarray

    def part(self, rows: slice) -> _ShardQueries:
        return _ShardQueries(
            self.query[rows],
            self.starts[rows],
            self.sizes[rows],
            self.term,
            self.weight,
        )

    def bounds(self, sketches: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score of every (query, document) pair."""
        first_cell, second_cell = _sketch_cells(self.term, len(sketches))
        quantized_bounds = np.zeros((len(self.query), sketches.shape[1]), np.int64)
        for term_pos in range(self.sizes.max()):
            rows = np.flatnonzero(self.sizes > term_pos)
            entries = self.starts[rows] + term_pos
            cells = np.minimum(
                sketches[first_cell[entries]], sketches[second_cell[entries]]
            )
            quantized_bounds[rows] += self.weight[entries, None] * cells
        return quantized_bounds * QUANTIZATION_STEP

    def scores(
        self,
        query_idx: np.ndarray,
        doc_idx: np.ndarray,
        shard: Shard,
        impacts: np.ndarray,
    ) -> np.ndarray:
        """Return the exact score of each (`query_idx`, `doc_idx`) pair."""
        batch_scores = []
        batch_size = max(1, LOOKUPS_PER_BATCH // self.sizes.max())
        for start in range(0, len(query_idx), batch_size):
            pairs = slice(start, start + batch_size)
            sizes = self.sizes[query_idx[pairs]]
            entries = concat_ranges(self.starts[query_idx[pairs]], sizes)
            lookup_keys = _key(np.repeat(doc_idx[pairs], sizes), self.term[entries])
            idx = np.minimum(
                np.searchsorted(shard.keys, lookup_keys), len(shard.keys) - 1
            )
            term_scores = np.where(
                shard.keys[idx] == lookup_keys, self.weight[entries] * impacts[idx], 0
            )
            batch_scores.append(
                np.add.reduceat(term_scores, lengths_to_offsets(sizes)[:-1])
            )
        return np.concatenate(batch_scores)


def _key(doc_idx: np.ndarray, term_ids: np.ndarray) -> np.ndarray:
    return doc_idx << 32 | term_ids


def _sketch_cells(term_ids: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each term to two sketch cell indices."""
    hashes = mix64(term_ids.astype(np.uint64))
    return (hashes % width).astype(np.intp), ((hashes >> 32) % width).astype(np.intp)
