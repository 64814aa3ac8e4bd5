"""Exact BM25 search over a corpus, using hashed max-sketches instead of posting lists.

The index is a table of shards, each covering a few megabytes of adjacent documents. Texts and
postings are never shuffled, so very common terms and large groups of duplicates cause no skew.
Queries are broadcast in blocks of bounded size, and each task returns only its top-k hits.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    broadcast,
    col,
    collect_set,
    desc,
    explode,
    floor,
    inline,
    lit,
    log,
    octet_length,
    regexp_extract_all,
    size,
    struct,
    to_json,
    translate,
)

from postlens.llm.arrays import iter_text_blocks
from postlens.llm.max_sketches import (
    TERM_PATTERN,
    QueryBlock,
    TopKRanker,
    Bm25Scorer,
    Shard,
)
from postlens.llm.ranges import with_running_totals
from postlens.llm.staging import Store, scratch_tables, store
from postlens.operators.groups import top_n_per_group
from postlens.session import union_all
from postlens.sources.storage import Storage, ship_package

SHARD_BYTES = 4 * 2**20
CELLS_PER_TERM = 8
# Parquet buffers at least 100 rows regardless of their size, so cap rows per file to bound memory.
SHARDS_PER_FILE = 4
# Maximum size of a query block, excluding its first query.
QUERY_BLOCK_BYTES = 16 * 2**20
DEFAULT_TOP_K = 10

_COUNTS_SCHEMA = (
    "doc_ids array<bigint>, terms array<string>, holders array<int>, n_terms bigint, "
    "sizes binary, term binary, count binary"
)
_SHARDS_SCHEMA = f"{_COUNTS_SCHEMA}, sketches binary"
# Used to estimate a query's overhead beyond its text, mainly the top-k hits that each task retains.
_BYTES_PER_HIT = 24


@dataclass(frozen=True)
class LexicalIndex:
    """A BM25 index of materialized `shards`, covering `n_documents` and `n_terms` term occurrences."""

    shards: DataFrame
    n_documents: int
    n_terms: int
    scoring: Bm25Scorer

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        scoring: Bm25Scorer = Bm25Scorer(),
        cells_per_term: float = CELLS_PER_TERM,
        shard_bytes: int = SHARD_BYTES,
    ) -> LexicalIndex:
        """Index the full `text` of each row by `doc_id`. No other columns are read.

        Only ASCII letters are lowercased. Texts that are null or have no terms are excluded from
        both the index and the corpus statistics. Duplicate rows are counted and returned separately,
        and empty input produces an empty index. `cells_per_term` and `shard_bytes` affect only
        performance.
        """

        def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches, size=shard_bytes):
                shard = Shard.of_texts(block["doc_id"], block["text"])
                if len(shard.sizes):
                    yield shard.to_row()

        ship_package(docs.sparkSession)
        texts = docs.select(col("doc_id").cast("long"), "text")
        with scratch_tables(docs.sparkSession) as scratch:
            counts = scratch(
                texts.mapInArrow(count_terms, _COUNTS_SCHEMA),
                maxRecordsPerFile=SHARDS_PER_FILE,
            )
            totals_row = counts.agg(F.sum(size("doc_ids")), F.sum("n_terms")).first()
            totals = [total or 0 for total in totals_row]

            def add_sketches(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for row, shard in _iter_shards(batches):
                    sketches = shard.sketches(
                        scoring.impacts(shard, *totals), cells_per_term
                    )
                    yield row.append_column("sketches", [sketches.tobytes()])

            shards = store(
                counts.mapInArrow(add_sketches, _SHARDS_SCHEMA),
                maxRecordsPerFile=SHARDS_PER_FILE,
            )
        return cls(shards, *totals, scoring)

    def search(
        self, queries: DataFrame, limit: int = DEFAULT_TOP_K, key: str = "query_id"
    ) -> DataFrame:
        """Return the top `limit` documents per query `text` as `key`, `rank`, `doc_id` and `score`.

        Results are identical to exhaustive scoring. Query terms are deduplicated and only positive
        scores are returned, so a null or empty query produces no rows. Ties are broken by ascending
        `doc_id`, nulls last. Rows with the same `key`, which may be null, are merged into one query
        with the union of their terms.
        """
        if limit < 1:
            raise ValueError("The limit must be at least 1")
        with scratch_tables(queries.sparkSession) as scratch:
            blocks = scratch(_assign_query_blocks(queries, key, limit, scratch))
            block_ids = [
                row["block"] for row in blocks.select("block").distinct().collect()
            ]
            hits = union_all(
                self._search_block(
                    blocks.filter(col("block") == block_id), limit, scratch
                )
                for block_id in block_ids or [0]
            )
            return store(hits.select(col("key").alias(key), "rank", "doc_id", "score"))

    def save(self, folder: str) -> None:
        """Write the index to a new folder, so that later queries need not read the corpus."""
        self.shards.write.option("maxRecordsPerFile", SHARDS_PER_FILE).parquet(
            f"{folder}/shards"
        )
        settings = {
            "totals": [self.n_documents, self.n_terms],
            "scoring": asdict(self.scoring),
        }
        Storage(self.shards.sparkSession).create(
            f"{folder}/index.json", json.dumps(settings)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LexicalIndex:
        ship_package(spark)
        settings = json.loads(Storage(spark).read_text(f"{folder}/index.json"))
        shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards")
        return cls(shards, *settings["totals"], Bm25Scorer(**settings["scoring"]))

    def _search_block(self, block: DataFrame, limit: int, scratch: Store) -> DataFrame:
        queries_bc = block.sparkSession.sparkContext.broadcast(self._weighted(block))
        ranking_order = [desc("score"), asc_nulls_last("doc_id")]
        ranked = top_n_per_group(
            self._task_hits(queries_bc, limit), ["query"], ranking_order, limit, "rank"
        )
        query_offset = block.agg(F.min("number")).first()[0] or 0
        query_keys = block.select("key", (col("number") - query_offset).alias("query"))
        hits = scratch(ranked.join(broadcast(query_keys), "query"))
        queries_bc.destroy()
        return hits

    def _weighted(self, block: DataFrame) -> QueryBlock:
        """Collect the block's queries in order, weighting each term by its corpus-wide IDF."""
        term_lists = (
            block.select("number", "terms").toArrow().sort_by("number")["terms"]
        )
        term_lists = term_lists.combine_chunks()
        encoded = term_lists.flatten().dictionary_encode()
        query_terms = broadcast(block.select(explode("terms").alias("term")))
        idf_ratio = lit(2.0 * self.n_documents + 2) / (2 * F.sum("holders") + 1)
        idf_table = (
            self.shards.select(
                inline(arrays_zip("terms", "holders")).alias("term", "holders")
            )
            .join(query_terms, "term", "left_semi")
            .groupBy("term")
            .agg(floor(1000 * log(idf_ratio)).alias("weight"))
            .toArrow()
        )
        weights = (
            idf_table["weight"]
            .take(pc.index_in(encoded.dictionary, idf_table["term"]))
            .fill_null(0)
        )
        query_lengths = pc.list_value_length(term_lists).to_numpy()
        return QueryBlock(
            encoded.dictionary,
            weights.to_numpy(),
            query_lengths,
            encoded.indices.to_numpy(),
        )

    def _task_hits(self, queries: Broadcast, limit: int) -> DataFrame:
        scoring = self.scoring
        totals = (self.n_documents, self.n_terms)

        def rank_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            ranker = TopKRanker(queries.value, limit)
            for row, shard in _iter_shards(batches):
                sketches = np.frombuffer(row["sketches"][0].as_buffer(), np.uint8)
                impacts = scoring.impacts(shard, *totals)
                ranker.add(shard, impacts, sketches.reshape(-1, len(shard.sizes)))
            yield from ranker.hits.to_batches()

        projected_shards = self.shards.drop("holders", "n_terms")
        return projected_shards.mapInArrow(
            rank_partition, "query bigint, doc_id bigint, score bigint"
        )


def _assign_query_blocks(
    queries: DataFrame, key: str, limit: int, scratch: Store
) -> DataFrame:
    """Return each query's `key`, distinct `terms`, consecutive `number` and `block` ID."""
    lowercased = translate("text", ascii_uppercase, ascii_lowercase)
    term = explode(regexp_extract_all(lowercased, lit(TERM_PATTERN), 0)).alias("term")
    query_terms = queries.select(col(key).alias("key"), term)
    terms_by_query = query_terms.groupBy("key").agg(collect_set("term").alias("terms"))
    query_bytes = octet_length(to_json(struct("key", "terms"))) + limit * _BYTES_PER_HIT
    numbered = with_running_totals(
        terms_by_query, ["key"], scratch, number=lit(1), end=query_bytes
    )
    block_id = floor((col("end") - 1) / QUERY_BLOCK_BYTES).alias("block")
    return numbered.select("key", "terms", "number", block_id)


def _iter_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Shard]]:
    for batch in batches:
        for row_index in range(len(batch)):
            row = batch.slice(row_index, 1)
            yield row, Shard.of_row(row)
