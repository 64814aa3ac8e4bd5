"""Tests comparing sketch-based search with brute-force BM25 scoring."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from postlens.llm import lexical_search, max_sketches, queries
from postlens.llm.lexical_search import LexicalIndex
from postlens.llm.max_sketches import QueryBlock, TopKRanker, Bm25Scorer, Shard
from tests.llm.corpus import (
    make_document,
    make_documents,
    make_edge_case_documents,
    generate_text,
    table,
)

QUERIES_SCHEMA = "query_id bigint, text string"


def extract_terms(text: str | None) -> list[str]:
    terms = re.findall("[0-9A-Za-z\x80-\U0010ffff]+", text or "")
    return [term.encode().lower().decode() for term in terms]


def reference_search(
    docs: list[tuple], query_rows: list[tuple], limit: int = 10
) -> Counter:
    doc_term_counts = [
        (row[0], Counter(extract_terms(row[1])))
        for row in docs
        if extract_terms(row[1])
    ]
    n_documents = len(doc_term_counts)
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)

    def bm25_score(counts: Counter, terms: set[str]) -> int:
        length_norm = 10 + 90 * counts.total() * n_documents // n_terms
        return sum(
            math.floor(
                1000 * math.log((2 * n_documents + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * counts[term] // (1000 * counts[term] + 8 * length_norm))
            for term in terms
        )

    terms_by_query, hits = defaultdict(set), Counter()
    for query_id, text in query_rows:
        terms_by_query[query_id].update(extract_terms(text))
    for query_id, terms in terms_by_query.items():
        scored_docs = [
            (doc_id, bm25_score(counts, terms)) for doc_id, counts in doc_term_counts
        ]
        scored_docs.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        hits.update(
            (query_id, rank, *hit)
            for rank, hit in enumerate(scored_docs[:limit], 1)
            if hit[1] > 0
        )
    return hits


def collect_hits(hits_df) -> Counter:
    return Counter(map(tuple, hits_df.collect()))


def test_benchmark_query_matches_brute_force(spark, medium_data):
    docs, benchmark_items = (
        [
            tuple(row.values())
            for row in pq.read_table(f"{medium_data}/{name}.parquet").to_pylist()
        ]
        for name in ("documents", "benchmark")
    )
    hits_df = queries.benchmark_matches(spark, medium_data)
    expected_dtypes = [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert hits_df.dtypes == expected_dtypes
    assert collect_hits(hits_df) == reference_search(docs, benchmark_items)


@pytest.mark.parametrize("cells_per_term", [0.01, 4])
def test_search_is_exact_with_edge_cases_ties_and_small_shards_and_blocks(
    spark, monkeypatch, cells_per_term
):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK_BYTES", 600)
    rng = random.Random(2)
    duplicate_docs = [
        make_document(n, "Tied TEXT, tied Éclair") for n in [None, *range(600, 500, -1)]
    ]
    docs = (
        make_documents(generate_text(rng, rng.randrange(1, 80)) for _ in range(200))
        + make_edge_case_documents()
        + duplicate_docs
    )
    query_rows = [(n, generate_text(rng, 6)) for n in range(3)] + [
        (10, None),
        (11, " ... "),
        (12, "unheard"),
        (13, "tied éclair TIED"),
        (14, "Éclair"),
        (14, "石雲 é"),
        (None, "two 😀"),
        (15, make_edge_case_documents()[3][1]),
    ]
    index = LexicalIndex.build(
        table(spark, docs), cells_per_term=cells_per_term, shard_bytes=2000
    )
    hits_df = index.search(table(spark, query_rows, QUERIES_SCHEMA), limit=4)
    assert collect_hits(hits_df) == reference_search(docs, query_rows, limit=4)


def test_saved_index_limits_shards_per_file_and_preserves_results(spark, output):
    rng = random.Random(5)
    docs = make_documents(generate_text(rng, 50) for _ in range(100))
    query_rows = [(query_id, generate_text(rng, 4)) for query_id in range(5)]
    LexicalIndex.build(table(spark, docs), shard_bytes=500).save(output)
    index = LexicalIndex.load(spark, output)
    shards_per_file = [
        n for _, n in index.shards.groupBy("_metadata.file_path").count().collect()
    ]
    assert (
        max(shards_per_file)
        <= lexical_search.SHARDS_PER_FILE
        < sum(shards_per_file) / 3
    )
    assert collect_hits(
        index.search(table(spark, query_rows, QUERIES_SCHEMA))
    ) == reference_search(docs, query_rows)


def test_empty_index_or_queries_return_no_hits(spark):
    empty_index = LexicalIndex.build(table(spark, []))
    assert empty_index.search(table(spark, [(1, "word")], QUERIES_SCHEMA)).isEmpty()
    single_doc_index = LexicalIndex.build(table(spark, make_documents(["word"])))
    assert single_doc_index.search(table(spark, [], QUERIES_SCHEMA)).isEmpty()


def test_upper_bounds_prune_most_documents_before_rescoring(monkeypatch):
    monkeypatch.setattr(max_sketches, "LOOKUPS_PER_BATCH", 1500)
    rng = random.Random(3)
    docs = make_documents(
        generate_text(rng, rng.randrange(50, 150), 20_000) for _ in range(3000)
    )
    query_rows = [(n, generate_text(rng, 12, 20_000)) for n in range(20)]
    query_terms = [sorted(set(extract_terms(text))) for _, text in query_rows]
    encoded_terms = pa.array(
        [term for terms in query_terms for term in terms]
    ).dictionary_encode()
    doc_freqs = Counter(term for row in docs for term in set(extract_terms(row[1])))
    idf_ratios = [
        (2 * len(docs) + 2) / (2 * doc_freqs[term] + 1)
        for term in encoded_terms.dictionary.to_pylist()
    ]
    idf_weights = (1000 * np.log(idf_ratios)).astype(np.int64)
    query_lengths = np.array(list(map(len, query_terms)))
    ranker = TopKRanker(
        QueryBlock(
            encoded_terms.dictionary,
            idf_weights,
            query_lengths,
            encoded_terms.indices.to_numpy(),
        ),
        10,
    )

    n_terms = sum(len(extract_terms(row[1])) for row in docs)
    for start in range(0, len(docs), 500):
        ids, texts, *_ = map(pa.array, zip(*docs[start : start + 500]))
        shard = Shard.of_texts(ids, texts)
        impacts = Bm25Scorer().impacts(shard, len(docs), n_terms)
        ranker.add(
            shard, impacts, shard.sketches(impacts, lexical_search.CELLS_PER_TERM)
        )
    expected = {
        (query_id, doc_id, score)
        for query_id, _, doc_id, score in reference_search(docs, query_rows)
    }
    assert {tuple(hit.values()) for hit in ranker.hits.to_pylist()} == expected
    assert ranker.n_rescored < 0.2 * len(docs) * len(query_rows)
