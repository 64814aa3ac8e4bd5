"""Interpolated modified Kneser-Ney models of word n-grams, one per language (Chen and Goodman).

Spark aggregates the n-gram counts of all documents into shards, each a sorted array of 64-bit
hashes with their counts. The model grows with the corpus and stays distributed: scoring a block of
texts looks up only the entries it needs, routed through `relays` when there are many shards.

Each document is treated as one sentence, with hash 0 as the boundary token. Highest-order n-grams
that occur in only one document are pruned, as are lower-order n-grams with only one distinct
preceding word, and their counts go to the backoff weight. A training document therefore gains
nothing from its own counts.

Counting and scoring run in waves (sequential passes), each over a subset of the n-grams or
documents. Only one wave's shuffle data is on disk at a time. The number of waves does not affect
the results.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from types import EllipsisType
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod

from postlens.llm import relays
from postlens.llm.arrays import (
    WordSpans,
    lengths_to_offsets,
    parent_indices,
    run_starts,
    iter_text_blocks,
)
from postlens.llm.documents import DOC_KEY, with_doc_key
from postlens.llm.relays import (
    SHARD_KEYS,
    PASSTHROUGH_TABLE,
    PARTS_SCHEMA,
    cut,
    parts_to_table,
)
from postlens.llm.staging import Store, scratch_tables, store
from postlens.llm.tallies import (
    CountTable,
    hash_keys,
    compress_columns,
    decompress_columns,
)
from postlens.session import union_all
from postlens.sources.storage import Storage

# With these defaults, each job's shuffle disk usage is about the size of the uncompressed text.
COUNTING_WAVES, SCORING_WAVES = 3, 7
MAX_LANGUAGES = 10_000
BLOCK_BYTES = 4 * 2**20
# Words are hashed in chunks small enough to fit in the CPU cache.
CHUNK_BYTES = 2**18
# Target bytes of input text per shard per wave.
SHARD_TEXT_BYTES = 8 * 2**20
WORD_HASH_BITS = 48
# Discounts for counts of 1, 2 and 3+, used when a language has too few n-grams to estimate them.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]

# The model has two tables per order. `GRAMS` holds n-gram counts. `CONTEXTS` holds each context's
# total count, its pruned count, and the number of retained n-grams with a count of 1, 2 and 3+.
GRAMS, CONTEXTS = "grams", "contexts"
_SUFFIXES = "suffixes"
_FREQUENCIES = "frequencies"


@dataclass(frozen=True)
class KneserNeyModel:
    """A sharded n-gram model with one `shards` row per sorted array and per-language parameters."""

    shards: DataFrame
    n_shards: int
    languages: list[str | None]
    vocabulary_sizes: list[int]
    discounts_by_order: list[list[list[float]]]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 2,
        prune: bool = True,
        n_waves: int = COUNTING_WAVES,
    ) -> KneserNeyModel:
        """Fit one model per `lang` on the `text` column. Null is treated as its own language."""
        spark = docs.sparkSession
        texts = docs.select("lang", "text")
        bytes_by_lang = texts.groupBy("lang").agg(F.sum(octet_length("text")))
        bytes_by_lang = dict(bytes_by_lang.orderBy("lang").take(MAX_LANGUAGES + 1))
        if len(bytes_by_lang) > MAX_LANGUAGES:
            raise ValueError(
                f"`lang` has over {MAX_LANGUAGES} values, so it names no languages"
            )
        languages = list(bytes_by_lang)
        n_bytes = sum(size or 0 for size in bytes_by_lang.values())
        n_shards = max(1, math.ceil(n_bytes / n_waves / SHARD_TEXT_BYTES))

        with scratch_tables(spark) as scratch:
            wave_summaries = []
            for wave in range(n_waves):
                ngram_counts = _count_ngrams(
                    texts, languages, order, n_shards, wave, n_waves
                )
                wave_summaries.append(
                    scratch(_summarize_counts(ngram_counts, prune, n_shards))
                )
            order_summaries = [union_all(wave_summaries)]
            while len(order_summaries) < order:
                suffixes = order_summaries[-1].filter(F.col("table") == _SUFFIXES)
                order_summaries.append(
                    scratch(_summarize_counts(suffixes, prune, n_shards))
                )
            parts = union_all(order_summaries)
            shards = store(
                _sum_partial_counts(parts.filter(F.col("table").isin(GRAMS, CONTEXTS)))
            )
            frequency_rows = _sum_partial_counts(
                parts.filter(F.col("table") == _FREQUENCIES)
            ).collect()

        frequencies = np.zeros((order, len(languages), 6), int)
        for row in frequency_rows:
            count_table = CountTable.gathered([pa.scalar(bytes(row.data))])
            frequencies[row.order - 1][tuple(count_table.keys)] = count_table.amounts[0]
        discounts = [
            [_estimate_discounts(freqs) for freqs in by_lang]
            for by_lang in frequencies.tolist()
        ]
        return cls(
            shards, n_shards, languages, frequencies[0].sum(axis=1).tolist(), discounts
        )

    def perplexities(self, docs: DataFrame, n_waves: int = SCORING_WAVES) -> DataFrame:
        """Compute each document's `perplexity` over its words and the end-of-document token.

        Results are keyed by the document key, computed with `lang` included. Documents in a
        language the model was not fitted on are omitted.
        """
        texts = with_doc_key(docs, "lang").select(*DOC_KEY, "row.lang", "row.text")
        spark = docs.sparkSession
        doc_wave = pmod("digest", lit(n_waves))
        scores = []
        with scratch_tables(spark) as scratch:
            for wave in range(n_waves):
                with scratch_tables(spark) as wave_scratch:
                    scores.append(
                        scratch(
                            self._scored(texts.filter(doc_wave == wave), wave_scratch)
                        )
                    )
            return store(union_all(scores).dropDuplicates(DOC_KEY))

    def save(self, folder: str) -> None:
        self.shards.write.parquet(f"{folder}/shards")
        settings = {
            name: value for name, value in vars(self).items() if name != "shards"
        }
        Storage(self.shards.sparkSession).create(
            f"{folder}/model.json", json.dumps(settings)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KneserNeyModel:
        settings = json.loads(Storage(spark).read_text(f"{folder}/model.json"))
        return cls(
            spark.read.schema(PARTS_SCHEMA).parquet(f"{folder}/shards"), **settings
        )

    def _scored(self, texts: DataFrame, scratch: Store) -> DataFrame:
        languages = self.languages
        order = len(self.discounts_by_order)
        n_ranges = relays.range_counts_per_hop(self.n_shards)[0]
        vocabulary_sizes = np.array(self.vocabulary_sizes)
        discounts = np.array(self.discounts_by_order)

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_index, block in enumerate(_blocks(batches, languages)):
                block_id = TaskContext.get().partitionId() << 32 | block_index
                requests = _build_lookup_requests(
                    _EncodedBlock.of(block, order), order, block_id, n_ranges
                )
                yield from parts_to_table(requests, block_id).to_batches()

        # Sort so that a retried task assigns rows to the same blocks.
        requests = texts.sortWithinPartitions(*DOC_KEY).mapInArrow(
            build_requests, PARTS_SCHEMA
        )
        responses = relays.lookup_in_shards(
            requests, self.shards, self.n_shards, scratch
        )
        return responses.groupBy("block").applyInArrow(
            lambda parts: _compute_perplexities(parts, vocabulary_sizes, discounts),
            "ordinal long, digest long, perplexity double",
        )


@dataclass(frozen=True)
class _DocumentChunk:
    """A chunk of documents with their language indices and hashed words."""

    keys: list[np.ndarray]
    languages: np.ndarray
    n_words: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> _DocumentChunk:
        words = WordSpans.of(rows["text"])
        keys = [rows[name].to_numpy() for name in DOC_KEY if name in rows.column_names]
        hashes = words.hashes() >> 64 - WORD_HASH_BITS
        return cls(keys, rows["language"].to_numpy(), words.counts, hashes)

    def padded(self, order: int) -> np.ndarray:
        """Pad each document's words with `order - 1` leading boundary tokens and one trailing."""
        offsets = lengths_to_offsets(self.n_words)
        return np.insert(
            self.words,
            np.repeat(offsets, order)[1 : len(offsets) * order - order + 1],
            0,
        )


@dataclass(frozen=True)
class _EncodedBlock:
    """A padded, dictionary-encoded block. Each `vocabulary` entry packs a language and word hash."""

    keys: Sequence[np.ndarray]
    n_words: np.ndarray
    vocabulary: np.ndarray
    indices: np.ndarray

    @classmethod
    def of(cls, runs: list[_DocumentChunk], order: int) -> _EncodedBlock:
        *keys, languages, n_words = (
            np.concatenate(column)
            for column in zip(
                *((*chunk.keys, chunk.languages, chunk.n_words) for chunk in runs)
            )
        )
        words = np.concatenate([chunk.padded(order) for chunk in runs])
        words |= np.repeat(languages << WORD_HASH_BITS, n_words + order)
        encoded = pa.array(words).dictionary_encode()
        return cls(
            keys, n_words, encoded.dictionary.to_numpy(), encoded.indices.to_numpy()
        )

    @classmethod
    def unpacked(cls, data: pa.Buffer) -> _EncodedBlock:
        vocabulary, *other_columns = decompress_columns(data)
        *keys, n_words, indices = (column.astype(np.int64) for column in other_columns)
        return cls(keys, n_words, vocabulary.astype(np.uint64), indices)

    def packed(self) -> bytes:
        keys = [key.view(np.uint64) for key in self.keys]
        return compress_columns([self.vocabulary, *keys, self.n_words, self.indices])

    def lookups(
        self, max_order: int
    ) -> Iterator[tuple[int, _NgramLookup, _NgramLookup]]:
        """Yield each order from 1 to `max_order` with n-gram and context lookups for all positions."""
        columns = _ngram_windows(self.indices, self.n_words, max_order)
        languages = self.vocabulary >> WORD_HASH_BITS
        words = self.vocabulary & 2**WORD_HASH_BITS - 1
        word_hashes = hash_keys([languages, words])
        lengths = self.n_words + 1
        doc_languages = languages[columns[-1][lengths_to_offsets(lengths)[:-1]]]

        def build_lookup(window: list[np.ndarray]) -> _NgramLookup:
            if not window:
                return _NgramLookup(
                    doc_languages, doc_languages, parent_indices(lengths)
                )
            if len(window) == 1:
                return _NgramLookup(word_hashes, languages, window[0])
            hashes = hash_keys(
                [word_hashes[window[0]], *(words[column] for column in window[1:])]
            )
            return _NgramLookup(hashes, np.repeat(doc_languages, lengths), ...)

        for order in range(1, max_order + 1):
            yield order, build_lookup(columns[-order:]), build_lookup(
                columns[-order:-1]
            )


class _NgramLookup(NamedTuple):
    """Hashes to look up, their languages, and an index mapping each block position to its hash."""

    hashes: np.ndarray
    languages: np.ndarray
    by_position: np.ndarray | EllipsisType


def _ngram_windows(
    padded: np.ndarray, n_words: np.ndarray, order: int
) -> list[np.ndarray]:
    """Return the sliding windows ending at each word and end-of-document token, as `order` columns."""
    is_start = np.ones(len(padded) - order + 1, bool)
    is_start[lengths_to_offsets(n_words + order)[1:-1, None] - np.arange(1, order)] = (
        False
    )
    return [
        padded[offset : offset + len(is_start)][is_start] for offset in range(order)
    ]


def _blocks(
    batches: Iterable[pa.RecordBatch], languages: list
) -> Iterator[list[_DocumentChunk]]:
    """Yield each block as a list of chunks, keeping only documents in the given languages."""
    known_languages = pa.array(languages, pa.string())
    for block in iter_text_blocks(batches, size=BLOCK_BYTES):
        block = block.append_column(
            "language", pc.index_in(block["lang"], known_languages).cast("uint64")
        )
        if block["language"].null_count:
            block = block.filter(block["language"].is_valid())
        if len(block):
            yield [
                _DocumentChunk.of(chunk)
                for chunk in iter_text_blocks([block], size=CHUNK_BYTES)
            ]


def _count_ngrams(
    texts: DataFrame,
    languages: list,
    order: int,
    n_shards: int,
    wave: int,
    n_waves: int,
) -> DataFrame:
    """Compute per-block counts and document frequencies (capped at 2) for one wave's n-grams."""
    n_ranges = relays.range_counts_per_hop(n_shards)[0]

    def extract_ngrams(chunk: _DocumentChunk, doc_offset: int) -> list[np.ndarray]:
        words = _ngram_windows(chunk.padded(order), chunk.n_words, order)
        ngrams = CountTable([np.repeat(chunk.languages, chunk.n_words + 1), *words])
        wave_indices = np.flatnonzero(
            (ngrams.hashes & 0xFFFF) * np.uint64(n_waves) >> 16 == wave
        )
        doc_indices = parent_indices(chunk.n_words + 1)[wave_indices] + doc_offset
        return [
            doc_indices.astype(np.int32),
            *(col[wave_indices] for col in (ngrams.hashes, *ngrams.keys)),
        ]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in _blocks(batches, languages):
            doc_offsets = lengths_to_offsets([len(chunk.n_words) for chunk in chunks])
            doc_indices, hashes, *keys = map(
                np.concatenate, zip(*map(extract_ngrams, chunks, doc_offsets))
            )
            sort_order = np.argsort(hashes)
            bounds = np.append(run_starts(hashes[sort_order]), len(sort_order))
            doc_changes = lengths_to_offsets(np.diff(doc_indices[sort_order]) != 0)
            in_multiple_docs = doc_changes[bounds[1:] - 1] > doc_changes[bounds[:-1]]
            distinct_keys = CountTable(keys).take(sort_order[bounds[:-1]]).keys
            count_table = CountTable(
                distinct_keys, [np.diff(bounds), in_multiple_docs + np.uint8(1)]
            )
            # Route by partition ID so a text uses the same relays even if a retry splits blocks differently.
            partition_id = TaskContext.get().partitionId()
            yield from parts_to_table(
                cut(GRAMS, order, count_table, n_ranges), partition_id
            ).to_batches()

    return relays.route_to_shards(
        texts.mapInArrow(count_partition, PARTS_SCHEMA), n_shards
    )


def _summarize_counts(ngram_counts: DataFrame, prune: bool, n_shards: int) -> DataFrame:
    """Build one order's model tables and the continuation counts for the next lower order."""
    n_ranges = relays.range_counts_per_hop(n_shards)[0]

    def summarize_shard(parts: pa.Table) -> pa.Table:
        order = parts["order"][0].as_py()
        ngrams = CountTable.gathered(parts["data"]).added_up()
        (language, *words), (count, support) = ngrams.keys, ngrams.amounts
        is_retained = support > int(prune)
        bucket_masks = [
            is_retained & mask for mask in (count == 1, count == 2, count > 2)
        ]
        contexts = CountTable(
            [hash_keys(ngrams.keys[:-1])], [count, count * ~is_retained, *bucket_masks]
        )
        tables = [
            (
                GRAMS,
                order,
                CountTable([ngrams.hashes], [count]).take(np.flatnonzero(is_retained)),
            ),
            (CONTEXTS, order, contexts.added_up()),
            (_FREQUENCIES, order, _count_of_counts(language, count)),
        ]
        if order > 1:
            suffixes = CountTable(
                [language, *words[1:]], [np.ones(len(count), bool)]
            ).added_up()
            # A suffix's count and its pruning support both equal its number of distinct preceding words.
            tables.append(
                (_SUFFIXES, order - 1, CountTable(suffixes.keys, 2 * suffixes.amounts))
            )
        output_parts = (part for table in tables for part in cut(*table, n_ranges))
        return parts_to_table(output_parts, parts["shard"][0].as_py())

    summaries = ngram_counts.groupBy("shard").applyInArrow(
        summarize_shard, PARTS_SCHEMA
    )
    return _sum_partial_counts(relays.route_to_shards(summaries, n_shards))


def _count_of_counts(languages: np.ndarray, counts: np.ndarray) -> CountTable:
    """Return the number of n-grams with a count of 1, 2, 3, 4 and 5+ for each language."""
    histogram = np.bincount(
        languages.astype(int) * 6 + np.minimum(counts, 5).astype(int)
    )
    nonzero_bins = np.flatnonzero(histogram)
    return CountTable(
        np.divmod(nonzero_bins.astype(np.uint64), 6), [histogram[nonzero_bins]]
    ).added_up()


def _sum_partial_counts(parts: DataFrame) -> DataFrame:
    def sum_group(group: pa.Table) -> pa.Table:
        shard_key = [group[name][0].as_py() for name in SHARD_KEYS]
        return parts_to_table(
            [(*shard_key, CountTable.gathered(group["data"]).added_up().packed())]
        )

    return parts.groupBy(SHARD_KEYS).applyInArrow(sum_group, PARTS_SCHEMA)


def _estimate_discounts(frequencies: Sequence[int]) -> list[float]:
    """Estimate discounts from the count-of-counts using Chen and Goodman's formula."""
    if not all(frequencies[1:4]):
        return FALLBACK_DISCOUNTS
    ratio = frequencies[1] / (frequencies[1] + 2 * frequencies[2])
    discounts = [
        n - (n + 1) * ratio * frequencies[n + 1] / frequencies[n] for n in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _build_lookup_requests(
    block: _EncodedBlock, max_order: int, name: int, n_ranges: int
) -> Iterator[tuple]:
    """Yield the serialized block as a passthrough row, then the hashes it needs from each range."""
    yield PASSTHROUGH_TABLE, 0, name, block.packed()
    for order, ngrams, contexts in block.lookups(max_order):
        for table, hashes in (
            (GRAMS, np.sort(ngrams.hashes)),
            (CONTEXTS, np.sort(contexts.hashes)),
        ):
            yield from cut(
                table, order, CountTable([hashes[run_starts(hashes)]]), n_ranges
            )


def _compute_perplexities(
    parts: pa.Table, vocabulary_sizes: np.ndarray, discounts: np.ndarray
) -> pa.Table:
    """Score a block from its lookup responses. Order 0 is uniform over the vocabulary plus <unk>."""
    responses = defaultdict(list)
    for table, order, data in zip(
        parts["table"], parts["order"], parts["data"], strict=True
    ):
        responses[table.as_py(), order.as_py()].append(data)

    def get_counts(
        table: str, order: int, lookup: _NgramLookup, n_columns: int
    ) -> Iterable[np.ndarray]:
        if not responses[table, order]:
            return np.zeros((n_columns, len(lookup.hashes)))
        return CountTable.gathered(responses[table, order]).amounts_at(lookup.hashes)

    block = _EncodedBlock.unpacked(responses[PASSTHROUGH_TABLE, 0][0].as_buffer())
    probability = None
    for order, ngrams, contexts in block.lookups(len(discounts)):
        if probability is None:
            probability = (1 / (vocabulary_sizes[contexts.languages] + 1))[
                contexts.by_position
            ]
        discount_table = np.pad(discounts[order - 1], ((0, 0), (1, 0)))
        (count,) = get_counts(GRAMS, order, ngrams, 1)
        discounted = (
            count
            - discount_table[
                ngrams.languages.view(int), np.minimum(count, 3).astype(int)
            ]
        )
        total, pruned, *bucket_sizes = get_counts(CONTEXTS, order, contexts, 5)
        backoff_mass = pruned + np.einsum(
            "ck,kc->c", discount_table[contexts.languages, 1:], bucket_sizes
        )
        # Unseen contexts back off entirely to the lower order.
        backoff_mass[total == 0] = total[total == 0] = 1
        ctx_idx = contexts.by_position
        probability = (
            discounted[ngrams.by_position] + backoff_mass[ctx_idx] * probability
        ) / total[ctx_idx]
    neg_log_prob = np.add.reduceat(
        -np.log(probability), lengths_to_offsets(block.n_words + 1)[:-1]
    )
    return pa.table(
        [*block.keys, np.exp(neg_log_prob / (block.n_words + 1))],
        [*DOC_KEY, "perplexity"],
    )
