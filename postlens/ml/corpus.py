"""Prepare a topic model's corpus and distribute term-topic counts to its document blocks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from postlens.functions.arrays import explode_computed
from postlens.ml import kernels
from postlens.ml.ragged import iter_single_row_batches, unpacked
from postlens.ml.task_sums import (
    VECTOR_SCHEMA,
    is_cheap_to_collect,
    merge_vectors,
    sum_vectors,
    to_vector_row,
)
from postlens.session import checkpoint
from postlens.sources.storage import ship_package

TEXT_COLUMN = "processed_selftext"
TERM_COUNTS_SCHEMA = "token string, counts array<double>"
# Sentinel key for the corpus-level summary vector. Real tokens are never empty.
SUMMARY_TOKEN = ""
MAX_BROADCAST_VALUES = 2_000_000

_BLOCK_CONTENT_SCHEMA = (
    "n_documents bigint, tokens array<string>, occurrences array<double>, "
    "sizes binary, term binary, count binary"
)
BLOCK_SCHEMA = f"{_BLOCK_CONTENT_SCHEMA}, block bigint"
# A pass emits one row per block, plus one row per task with its partial sums for the common tokens.
_PASS_RESULT_SCHEMA = f"block bigint, carried binary, rare array<struct<{TERM_COUNTS_SCHEMA}>>, {VECTOR_SCHEMA}"
# `monotonically_increasing_id` starts each partition at a multiple of this.
_ROWS_PER_PARTITION = 2**33

BlockReader = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]]
BlockFunction = Callable[[kernels.Block, np.ndarray, pa.RecordBatch], pa.RecordBatch]
PassFunction = Callable[
    [kernels.Block, np.ndarray, np.ndarray | None], kernels.EStepResult
]


def documents(cleaned: DataFrame, *columns: str) -> DataFrame:
    """Return the non-empty cleaned post bodies and `columns`, checkpointed for repeated reads."""
    return checkpoint(cleaned.select(TEXT_COLUMN, *columns)).filter(
        col(TEXT_COLUMN) != ""
    )


def count_in_blocks(cleaned: DataFrame) -> DataFrame:
    """Count tokens in the non-empty bodies, producing one `BLOCK_SCHEMA` row per Arrow batch.

    Requires no shuffle. The result is checkpointed so that texts are tokenized and counted once
    rather than on every pass.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch[TEXT_COLUMN].filter(pc.not_equal(batch[TEXT_COLUMN], ""))
            if len(texts):
                yield kernels.Block.of_texts(texts).to_row()

    ship_package(cleaned.sparkSession)
    blocks = cleaned.select(TEXT_COLUMN).mapInArrow(count_tokens, _BLOCK_CONTENT_SCHEMA)
    return checkpoint(blocks.withColumn("block", monotonically_increasing_id()))


class TermLookupResult(NamedTuple):
    """Per-token `counts` (zero if unknown) and indices (`places`) in the common vocabulary."""

    counts: np.ndarray
    is_known: np.ndarray
    places: np.ndarray


@dataclass(frozen=True)
class StoredCounts:
    """Common-token counts as a checkpointed `VECTOR_SCHEMA` `row`, with per-topic `totals`."""

    row: DataFrame
    totals: np.ndarray


@dataclass(frozen=True)
class TermTable:
    """Term-topic counts for a vocabulary of `n_terms` tokens.

    A table with at most `MAX_BROADCAST_VALUES` values is broadcast in full. For a larger table,
    only the common tokens are broadcast: those with more than 1/`max_terms` of all occurrences, so
    at most `max_terms` tokens. The `rare` tokens stay in a DataFrame and are joined to the blocks
    that contain them; their low frequency prevents join skew.

    The common `vocabulary` is broadcast separately from its `counts` and reused across the passes
    of a fit, so each worker hashes it once and lookup cost depends only on a block's own tokens.
    Unless they are cheap to collect, the counts from one pass are checkpointed and read directly by
    the next pass's tasks. They reach the driver only when `counts` is accessed after the last pass.
    """

    spark: SparkSession
    n_terms: int
    vocabulary: Broadcast
    common: np.ndarray | StoredCounts
    summary: np.ndarray
    rare: DataFrame | None
    common_tokens: DataFrame | None

    @classmethod
    def of(cls, partial_counts: DataFrame, n_topics: int) -> TermTable:
        """Build a table by summing `partial_counts` when the vocabulary size is not yet known."""
        term_counts = checkpoint(_by_token(partial_counts, n_topics))
        return cls.of_sums(
            term_counts,
            n_topics,
            term_counts.filter(col("token") != SUMMARY_TOKEN).count(),
        )

    @classmethod
    def of_sums(cls, rows: DataFrame, n_topics: int, n_terms: int) -> TermTable:
        """Build a table from aggregated counts, with one `TERM_COUNTS_SCHEMA` row per token."""
        spark = rows.sparkSession
        max_terms = MAX_BROADCAST_VALUES // n_topics
        rare = common_tokens = None
        if n_terms > max_terms:
            rows = checkpoint(rows)
            terms = rows.filter(col("token") != SUMMARY_TOKEN)
            occurrences = aggregate(
                "counts", lit(0.0), lambda total, count: total + count
            )
            is_common = (
                occurrences > terms.agg(F.sum(occurrences)).first()[0] / max_terms
            )
            rare = terms.filter(~is_common)
            common_tokens = terms.filter(is_common).select("token")
            rows = rows.filter(is_common | (col("token") == SUMMARY_TOKEN))

        collected = rows.toArrow().sort_by("token")
        is_summary = pc.equal(collected["token"], SUMMARY_TOKEN)
        summary = kernels.list_array_to_matrix(
            collected["counts"].filter(is_summary), n_topics
        ).sum(axis=1)
        common = collected.filter(pc.invert(is_summary))
        ship_package(spark)
        token_index = kernels.TokenIndex(common["token"].combine_chunks())
        vocabulary = spark.sparkContext.broadcast(token_index)
        counts = kernels.list_array_to_matrix(common["counts"], n_topics)
        return cls(spark, n_terms, vocabulary, counts, summary, rare, common_tokens)

    @property
    def n_topics(self) -> int:
        return len(self.summary)

    @property
    def shape(self) -> tuple[int, int]:
        """Shape of a task's partial sums: one column per common token, then a summary column."""
        return self.n_topics, len(self.vocabulary.value.tokens) + 1

    @cached_property
    def counts(self) -> np.ndarray:
        """Topic-by-token count matrix for the common tokens."""
        if not self._is_stored:
            return self.common
        sums = sum_vectors(self.common.row, 1, math.prod(self.shape))
        return sums.reshape(self.shape)[:, :-1].copy()

    @cached_property
    def totals(self) -> np.ndarray:
        """Total count per topic, across common and rare tokens."""
        common_totals = (
            self.common.totals if self._is_stored else self.common.sum(axis=1)
        )
        if self.rare is None:
            return common_totals
        return common_totals + self.rare.agg(_sum_counts(self.n_topics)).first()[0]

    def next(self, partial_counts: DataFrame) -> TermTable:
        """Build the next table for the same vocabulary from a pass's `partial_counts`."""
        vocabulary, shape = self.vocabulary, self.shape

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape)
            for batch in batches:
                indices = vocabulary.value.places(batch["token"])
                for topic_sums, counts in zip(
                    sums, kernels.list_array_to_matrix(batch["counts"], len(sums))
                ):
                    np.add.at(topic_sums, indices[indices >= 0], counts[indices >= 0])
            yield to_vector_row(sums)

        n_tasks = self.spark.sparkContext.defaultParallelism
        rare = None
        if self.rare is not None:
            rare = partial_counts.join(
                broadcast(self.common_tokens), "token", "left_anti"
            )
        vectors = partial_counts.coalesce(n_tasks).mapInArrow(
            sum_partition, VECTOR_SCHEMA
        )
        return self.following(vectors, n_tasks, rare)

    def following(
        self, vectors: DataFrame, n_tasks: int, rare: DataFrame | None
    ) -> TermTable:
        """Build the next table from per-task `vectors` and partial counts of the `rare` tokens."""
        shape, size = self.shape, math.prod(self.shape)

        def add_marginals(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in iter_single_row_batches(batches):
                sums = unpacked(row, "vector", float).reshape(shape)
                marginals = [sums[:, :-1].sum(axis=1).tolist(), sums[:, -1].tolist()]
                yield row.append_column("margins", pa.array([marginals]))

        if is_cheap_to_collect(n_tasks, size):
            sums = sum_vectors(vectors, n_tasks, size).reshape(shape)
            common, summary = sums[:, :-1].copy(), sums[:, -1]
        else:
            # Always merge, since a join may have repartitioned the blocks of even a single task.
            merged = merge_vectors(vectors, max(2, n_tasks), size, 1)
            row = checkpoint(
                merged.mapInArrow(
                    add_marginals, f"{VECTOR_SCHEMA}, margins array<array<double>>"
                )
            )
            totals, summary = np.array(row.select("margins").first()[0])
            common = StoredCounts(row.select("vector"), totals)
        rare = None if self.rare is None else checkpoint(_by_token(rare, self.n_topics))
        self.release()
        return replace(self, common=common, summary=summary, rare=rare)

    def release(self) -> None:
        """Unpersist the broadcast counts on the executors. Spark resends them if needed."""
        if "_sent_counts" in vars(self):
            self._sent_counts.unpersist()

    def rows(self) -> DataFrame:
        """Return all tokens with their `counts`."""
        columns = {
            "token": self.vocabulary.value.tokens,
            "counts": kernels.matrix_to_list_array(self.counts),
        }
        common_df = self.spark.createDataFrame(pa.table(columns))
        return common_df if self.rare is None else common_df.union(self.rare)

    def with_rare_terms(self, rows: DataFrame, key: str, tokens: Column) -> DataFrame:
        """Add `rare_terms`: the counts for each row's distinct `tokens` that are not broadcast."""
        if self.rare is None:
            return rows.selectExpr(
                "*", f"cast(NULL AS array<struct<{TERM_COUNTS_SCHEMA}>>) rare_terms"
            )
        return self.with_counts_of(rows, key, self.rare_tokens(rows, key, tokens))

    def rare_tokens(self, rows: DataFrame, key: str, tokens: Column) -> DataFrame:
        """Explode each row's distinct `tokens` to (`key`, `token`), excluding broadcast tokens."""
        exploded = explode_computed(rows, tokens, "token", keep=[key])
        return exploded.join(broadcast(self.common_tokens), "token", "left_anti")

    def with_counts_of(
        self, rows: DataFrame, key: str, rare_tokens: DataFrame
    ) -> DataFrame:
        """Add `rare_terms`: the counts for each row's `rare_tokens`."""
        rare_terms = (
            rare_tokens.join(self.rare.hint("merge"), "token")
            .groupBy(key)
            .agg(collect_list(struct("token", "counts")).alias("rare_terms"))
        )
        return rows.join(rare_terms.hint("merge"), key, "left")

    def finder(self) -> Callable[[pa.Array, pa.Array], TermLookupResult]:
        """Return an executor-side function that looks up token counts, given their `rare_terms`."""
        vocabulary = self.vocabulary
        common = self._sent_counts
        return lambda tokens, rare_terms: _lookup_term_counts(
            vocabulary.value, common.value, tokens, rare_terms
        )

    def with_common_counts(self, blocks: DataFrame) -> DataFrame:
        """Attach the checkpointed counts to the first block of each partition.

        This must be the last transformation before `reader` is applied.
        """
        if not self._is_stored:
            return blocks
        is_first = monotonically_increasing_id() % _ROWS_PER_PARTITION == 0
        joined = blocks.crossJoin(self.common.row.hint("shuffle_replicate_nl"))
        return joined.withColumn("vector", when(is_first, col("vector")))

    def reader(self) -> BlockReader:
        """Return an executor-side function that yields `(row, block, lookup_result)` per block."""
        vocabulary, shape = self.vocabulary, self.shape
        broadcast_counts = None if self._is_stored else self._sent_counts

        def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            common = None if broadcast_counts is None else broadcast_counts.value
            for row in iter_single_row_batches(batches):
                if common is None:
                    common = unpacked(row, "vector", float).reshape(shape)
                block = kernels.Block.of_row(row)
                yield row, block, _lookup_term_counts(
                    vocabulary.value, common, block.tokens, row["rare_terms"]
                )

        return read_blocks

    def map_blocks(
        self, blocks: DataFrame, block_fn: BlockFunction, schema: str
    ) -> DataFrame:
        """Apply `block_fn(block, counts, row)` to each block, using this table's token counts."""
        read_blocks = self.reader()

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row, block, lookup_result in read_blocks(batches):
                yield block_fn(block, lookup_result.counts, row)

        blocks_with_counts = self.with_common_counts(
            self.with_rare_terms(blocks, "block", col("tokens"))
        )
        return blocks_with_counts.mapInArrow(map_partition, schema)

    @property
    def _is_stored(self) -> bool:
        return isinstance(self.common, StoredCounts)

    @cached_property
    def _sent_counts(self) -> Broadcast:
        return self.spark.sparkContext.broadcast(self.counts)


class CorpusPassRunner:
    """Run repeated passes over the same blocks, optionally warm-starting from the previous pass.

    Document state is kept in a narrow checkpointed table with one row per block. It is joined to
    the blocks, so they are never rewritten, and executor loss does not recompute earlier passes.
    The set of rare tokens is fixed, so each block's are computed in the first pass and reused.
    """

    def __init__(self, blocks: DataFrame, is_small: bool):
        self._blocks = blocks
        self._n_tasks = blocks.rdd.getNumPartitions()
        self._join = "broadcast" if is_small else "merge"
        self._carried: DataFrame | None = None
        self._rare_tokens: DataFrame | None = None

    @classmethod
    @contextmanager
    def over(
        cls, blocks: DataFrame, terms: TermTable, n_documents: int
    ) -> Iterator[CorpusPassRunner]:
        """Yield a runner, shuffling the blocks once unless no term is rare and the state is small.

        Broadcasting the document-topic counts sends them through the driver on every pass, so it
        is only done when they are cheap to collect.
        """
        is_small = terms.rare is None and is_cheap_to_collect(
            1, n_documents * terms.n_topics
        )
        if is_small:
            yield cls(blocks, is_small)
            return
        partitioned = blocks.repartition("block").sortWithinPartitions("block")
        try:
            yield cls(partitioned.persist(StorageLevel.DISK_ONLY), is_small)
        finally:
            partitioned.unpersist()

    def run(self, terms: TermTable, pass_fn: PassFunction, carry: bool) -> TermTable:
        """Run one pass and return the updated table, with summed log proportions as its `summary`.

        `pass_fn` receives a block, its term-topic counts and, if the previous pass was run with
        `carry`, its document-topic counts.
        """
        blocks = self._with_rare_terms(terms)
        if self._carried is not None:
            blocks = blocks.join(self._carried.hint(self._join), "block")
        task = _make_pass_task(terms.reader(), pass_fn, terms.shape, carry)
        result_df = terms.with_common_counts(blocks.drop("occurrences")).mapInArrow(
            task, _PASS_RESULT_SCHEMA
        )
        if carry or terms.rare is not None:
            result_df = checkpoint(result_df)
        self._carried = result_df.select("block", "carried").dropna() if carry else None
        return terms.following(
            result_df, self._n_tasks, result_df.select(inline("rare"))
        )

    def _with_rare_terms(self, terms: TermTable) -> DataFrame:
        blocks, tokens = self._blocks, col("tokens")
        if terms.rare is None:
            return terms.with_rare_terms(blocks, "block", tokens)
        if self._rare_tokens is None:
            self._rare_tokens = checkpoint(terms.rare_tokens(blocks, "block", tokens))
        return terms.with_counts_of(blocks, "block", self._rare_tokens)


def _lookup_term_counts(
    vocabulary: kernels.TokenIndex,
    common: np.ndarray,
    tokens: pa.Array,
    rare_terms: pa.Array,
) -> TermLookupResult:
    indices = vocabulary.places(tokens)
    counts = np.zeros((len(common), len(tokens)))
    is_known = indices >= 0
    counts[:, is_known] = common.take(indices[is_known], axis=1)
    if len(rare := rare_terms.flatten()):
        rare_indices = pc.index_in(rare.field("token"), tokens).to_numpy()
        counts[:, rare_indices] = kernels.list_array_to_matrix(
            rare.field("counts"), len(common)
        )
        is_known[rare_indices] = True
    return TermLookupResult(counts, is_known, indices)


def _make_pass_task(
    read_blocks: BlockReader, pass_fn: PassFunction, shape: tuple, carry: bool
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, result_batch = np.zeros(shape), None
        for row, block, (counts, _, indices) in read_blocks(batches):
            previous_doc_counts = None
            if "carried" in row.column_names:
                previous_doc_counts = unpacked(row, "carried", float).reshape(
                    len(sums), -1
                )
            doc_counts, term_counts, log_proportions = pass_fn(
                block, counts, previous_doc_counts
            )
            is_rare = indices < 0
            sums[:, indices[~is_rare]] += term_counts[:, ~is_rare]
            sums[:, -1] += log_proportions
            rare = [
                block.tokens.filter(is_rare),
                kernels.matrix_to_list_array(term_counts[:, is_rare]),
            ]
            result_batch = pa.record_batch(
                {
                    "block": row["block"],
                    "carried": pa.array(
                        [doc_counts.tobytes() if carry else None], pa.binary()
                    ),
                    "rare": kernels.to_single_list_array(
                        pa.StructArray.from_arrays(rare, ["token", "counts"])
                    ),
                    "vector": pa.nulls(1, pa.binary()),
                }
            )
            yield result_batch
        if result_batch is not None:
            yield pa.RecordBatch.from_pylist(
                [{"vector": sums.tobytes()}], result_batch.schema
            )

    return map_partition


def _by_token(partial_counts: DataFrame, n_topics: int) -> DataFrame:
    return partial_counts.groupBy("token").agg(_sum_counts(n_topics))


def _sum_counts(n_topics: int) -> Column:
    """Return an aggregate expression for the element-wise sum of `counts`."""
    return expr(
        f"array({', '.join(f'sum(counts[{n}])' for n in range(n_topics))}) AS counts"
    )
