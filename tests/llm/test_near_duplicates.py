from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from postlens.llm import components, hot_keys, near_duplicates, staging
from postlens.llm.bag_minhash import Multisets
from postlens.llm.components import connected_components
from postlens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from postlens.llm.staging import store
from postlens.session import create_literal_df
from tests.llm.corpus import (
    apply_random_edits,
    make_documents,
    make_edge_case_documents,
    collect_document_rows,
    generate_text,
    table,
    words,
)


@pytest.fixture(autouse=True)
def small_groups_count_as_hot(monkeypatch):
    monkeypatch.setattr(hot_keys, "ROWS_PER_SALT", 2)


def shingles(text: str | None) -> Counter:
    tokens = words(text)
    return Counter(
        tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))
    )


def similarity(left: Counter, right: Counter) -> float:
    overlap = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return overlap and overlap / (left.total() + right.total() - overlap)


def brute_force_duplicate_clusters(rows: list[tuple]) -> list[list[tuple]]:
    shingle_counts, labels = [shingles(row[1]) for row in rows], list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (
            labels[a] != labels[b]
            and similarity(shingle_counts[a], shingle_counts[b]) >= 0.8
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    clusters = (
        [row for row, row_label in zip(rows, labels) if row_label == label]
        for label in set(labels)
    )
    return [
        sorted(cluster, key=lambda row: (row[0] is None, row[0]))
        for cluster in clusters
    ]


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ([1, 1, 1], [1, 1, 4]),
        ([3], [7]),
        ([5, 1000, 2], [6, 700, 300]),
        ([1] * 500, [2, 1] * 250),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(left, right):
    n_components, size = 20_000, len(left)
    elements = np.tile(np.arange(size, dtype=np.uint64), 2)
    multisets = Multisets(
        elements, np.array(left + right), np.array([0, size, 2 * size])
    )
    exact_jaccard = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert multisets.similarity(np.array([0]), np.array([1])) == pytest.approx(
        exact_jaccard
    )
    left_signature, right_signature = multisets.signatures(n_components)
    assert (left_signature == right_signature).mean() == pytest.approx(
        exact_jaccard + (1 - exact_jaccard) / 256, abs=0.012
    )


def test_signature_is_independent_of_other_texts_in_batch():
    rng = random.Random(4)
    texts = ["", "one", "a b " * 99, *(generate_text(rng, 400) for _ in range(200))]
    batch_signatures = Multisets.of_shingles(pa.array(texts), 5).signatures(192)
    for text, signature in zip(texts[:6], batch_signatures):
        assert (
            Multisets.of_shingles(pa.array([text]), 5).signatures(192) == signature
        ).all()


@pytest.mark.parametrize("links_per_task", [5, 100])
def test_long_chain_forms_one_connected_component(spark, monkeypatch, links_per_task):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    chain = random.Random(5).sample(range(-20, 20), 40)
    edges_df = create_literal_df(
        spark, [*zip(chain, chain[1:]), (50, 51), (7, 7)], "a long, b long"
    )
    expected = dict.fromkeys(range(-19, 20), -20) | {51: 50}
    assert dict(connected_components(edges_df, store).collect()) == expected


def test_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_NODES", 16)
    rng = random.Random(6)
    base_text = generate_text(rng, 150)
    shared_prefix = generate_text(rng, 90)
    edit_chain = [generate_text(rng, 200)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    texts = [
        apply_random_edits(rng, base_text, rng.randint(0, 5)) for _ in range(120)
    ] + edit_chain
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(3, 40))}" for _ in range(60)
    ]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "p q " * 50,
        "p q " * 55,
        "p q " * 100,
    ]
    rng.shuffle(texts)
    rows = make_documents(texts) + make_edge_case_documents()
    expected = Counter(
        (row[0], cluster[0][0], len(cluster), position == 0)
        for cluster in brute_force_duplicate_clusters(rows)
        for position, row in enumerate(cluster)
    )
    assert (
        Counter(map(tuple, cluster_near_duplicates(table(spark, rows)).collect()))
        == expected
    )


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []])
def test_keeps_one_row_per_cluster_with_all_columns(spark, rows):
    deduped_rows = collect_document_rows(drop_near_duplicates(table(spark, rows)))
    assert Counter(deduped_rows) == Counter(
        cluster[0] for cluster in brute_force_duplicate_clusters(rows)
    )


def test_tiles_receive_text_only_when_signatures_are_inconclusive(spark, monkeypatch):
    def store_spy(df, folder=None):
        stored_df = store(df, folder)
        if "anchor" in df.columns:
            assert "text" not in df.columns
            row_counts.append(stored_df.count())
        return stored_df

    rng, row_counts = random.Random(21), []
    monkeypatch.setattr(staging, "store", store_spy)
    # Pages with the same template collide in LSH bands but share far too few shingles to be near-duplicates.
    template = generate_text(rng, 100, 10**5)
    texts = [f"{template} {generate_text(rng, 100, 10**5)}" for _ in range(150)]
    texts += [apply_random_edits(rng, texts[-1], 1)]
    config = SimilarityConfig(n_bands=96, band_size=2)
    cluster_rows = cluster_near_duplicates(
        table(spark, make_documents(texts)), config
    ).collect()
    assert [row.class_id for row in sorted(cluster_rows)] == [*range(150), 149]
    n_tiled, n_needing_text = row_counts
    assert n_tiled >= 150 and n_needing_text == 0
