"""Topic models against Python references, across partitionings, and on the supplied archive."""

from __future__ import annotations

import math
import pickle
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from postlens.ml import corpus, kernels, seeded_topics, task_sums
from postlens.ml.seeded_topics import fit_seeded_topics
from postlens.ml.topics import TopicModel
from postlens.queries import inputs
from postlens.queries.sql import load_sql
from postlens.session import create_literal_df
from postlens.sources.tables import InputTables
from tests import plain
from tests.compare import assert_same_rows, collect_by_key, collect_dicts
from tests.tables import generate_edge_case_rows, make_post

CLEANED_SCHEMA = "id string, community string, processed_selftext string"
THEMES = ["apple pear plum fig lime", "bank loan debt bond fee"]
EDGE_CASE_POSTS = generate_edge_case_rows()["posts"]
CLEANED_EDGE_CASE_BODIES = {
    post["id"]: plain.clean(post["selftext"]) for post in EDGE_CASE_POSTS
}


@pytest.fixture(scope="module")
def themed(spark):
    """Documents sampled from one of two themes, each with one unique token."""
    rng = random.Random(5)
    texts = [
        " ".join(rng.choices(THEMES[n % 3 > 0].split(), k=15)) + f" own{n}"
        for n in range(60)
    ]
    rows = [(str(n), "forum", text) for n, text in enumerate(texts)]
    return corpus.documents(create_literal_df(spark, rows, CLEANED_SCHEMA), "id")


def cooccurrence_ratio(terms: list[tuple[int, str]], texts: list[str]) -> float:
    """Return the ratio of mean within-topic to mean cross-topic term co-occurrence counts."""
    docs_by_token = defaultdict(set)
    cooccurrences = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for token in text.split():
            docs_by_token[token].add(doc_id)
    for (topic, term), (other_topic, other_term) in combinations(terms, 2):
        if term != other_term:
            cooccurrences[topic == other_topic].append(
                len(docs_by_token[term] & docs_by_token[other_term])
            )
    return np.mean(cooccurrences[True]) / np.mean(cooccurrences[False])


def test_digamma_matches_numerical_derivative_of_log_gamma():
    points = np.array([0.01, 0.2, 1, 7.5, 4000])
    step = 1e-6
    upper, lower = (
        np.vectorize(math.lgamma)(points * (1 + shift)) for shift in (step, -step)
    )
    derivatives = (upper - lower) / (2 * step * points)
    assert kernels.digamma(points) == pytest.approx(derivatives, rel=1e-6)
    assert kernels.trigamma(np.array([1.0])) == pytest.approx(math.pi**2 / 6)


def test_model_recovers_topics_and_prior_after_save_and_load(spark, themed, output):
    fitted_model = TopicModel.fit(corpus.count_in_blocks(themed), n_topics=2, passes=8)
    fitted_model.save(output)
    model = TopicModel.load(spark, output)
    terms = defaultdict(set)
    for row in collect_dicts(model.top_terms(5)):
        terms[row["topic"]].add(row["term"])
    fruit_topic = int("apple" in terms[1])
    assert [terms[fruit_topic], terms[1 - fruit_topic]] == [
        set(theme.split()) for theme in THEMES
    ]
    assert model.prior[fruit_topic] < model.prior[1 - fruit_topic]

    texts = ["plum fig plum", "plum unheard fig plum", "unheard", ""]
    posts_df = create_literal_df(
        spark, [(text, "forum", text) for text in texts], CLEANED_SCHEMA
    )
    scored = collect_by_key(model.with_topics(posts_df), "id")
    assert_same_rows(
        list(scored.values()), collect_dicts(fitted_model.with_topics(posts_df))
    )
    assert [scored[text]["n_known"] for text in texts] == [3, 3, 0, 0]
    assert scored[texts[0]]["topic_mix"] == scored[texts[1]]["topic_mix"]
    assert scored[texts[0]]["topic_mix"][fruit_topic] > 0.9
    assert scored[""]["topic_mix"] == pytest.approx(model.prior / model.prior.sum())


def test_model_is_independent_of_partitioning_and_broadcast_limit(themed, monkeypatch):
    def fit_and_collect(documents_df):
        model = TopicModel.fit(
            corpus.count_in_blocks(documents_df), n_topics=2, passes=3
        )
        return collect_dicts(model.terms.rows()), collect_dicts(
            model.with_topics(documents_df)
        )

    monkeypatch.setattr("postlens.ml.topics.FRESH_PASSES", 1)
    baseline = fit_and_collect(themed.coalesce(1))
    monkeypatch.setattr(task_sums, "FAN_IN", 2)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_VALUES", 24)
    for joined, broadcast in zip(
        fit_and_collect(themed.repartition(3, "id")), baseline
    ):
        assert_same_rows(joined, broadcast)


def test_archive_topics_are_distinct_and_confidently_assigned(spark, medium_data):
    documents_df = corpus.documents(
        inputs.load_cleaned_bodies(InputTables(spark, medium_data)), "id"
    )
    model = TopicModel.fit(corpus.count_in_blocks(documents_df))
    posts = collect_dicts(model.with_topics(documents_df))
    terms = [(row["topic"], row["term"]) for row in collect_dicts(model.top_terms())]
    assert cooccurrence_ratio(terms, [row[corpus.TEXT_COLUMN] for row in posts]) > 2
    mixtures = np.array([row["topic_mix"] for row in posts if row["n_known"] >= 20])
    assert mixtures.max(axis=1).mean() > 0.7
    assert np.sum(np.bincount(mixtures.argmax(axis=1)) > 0.05 * len(mixtures)) >= 4


def test_seeded_topics_resume_from_checkpoint(spark, odd_data, output, monkeypatch):
    cleaned_df = inputs.load_cleaned_bodies(InputTables(spark, odd_data))
    fit_seeded_topics(cleaned_df, output, passes=2)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_VALUES", 300)
    monkeypatch.setattr(
        seeded_topics, "count_in_blocks", lambda _: pytest.fail("started over")
    )
    resumed_df = fit_seeded_topics(cleaned_df, output, passes=4)
    assert_same_rows(collect_dicts(resumed_df), reference_seeded_weights(passes=4))
    with pytest.raises(ValueError, match="progress of another input"):
        fit_seeded_topics(cleaned_df.limit(5), output, passes=4)


@pytest.mark.parametrize(
    "carried", [None, np.array([[950.0], [1.0]])], ids=["afresh", "carried"]
)
def test_inference_runs_until_convergence(carried):
    block = kernels.Block.of_texts(pa.array(["a " * 500 + "b " * 450 + "c"]))
    weights = np.array([[0.52, 0.47, 0.01], [0.48, 0.51, 0.01]])
    prior = np.array([0.5, 0.5])
    gamma = block.infer(weights, prior, carried)
    next_gamma = (
        prior[:, None] + block.divide(np.exp(kernels.digamma(gamma)), weights)[0]
    )
    assert np.abs(next_gamma - gamma).mean() <= kernels.CONVERGENCE_TOLERANCE


def test_warm_start_saves_iterations_and_converges_to_same_counts(monkeypatch):
    def run_e_step(initial_counts):
        n_calls_before = len(calls)
        return (
            block.expect(weights, prior, initial_counts).by_document,
            len(calls) - n_calls_before,
        )

    block = kernels.Block.of_texts(pa.array(["a " * 600 + "b " * 400 + "c"]))
    calls = []
    weights = np.array([[0.7, 0.29, 0.01], [0.35, 0.64, 0.01]])
    prior = np.array([0.05, 0.05])
    digamma = kernels.digamma
    monkeypatch.setattr(kernels, "digamma", lambda x: calls.append(x) or digamma(x))
    cold_counts, n_cold_calls = run_e_step(None)
    warm_counts, n_warm_calls = run_e_step(cold_counts)
    assert n_warm_calls < n_cold_calls / 2
    assert warm_counts == pytest.approx(cold_counts, abs=0.2)
    assert run_e_step(np.array([[0.0], [1001.0]]))[0] == pytest.approx(
        cold_counts, abs=0.2
    )


@pytest.mark.parametrize(
    "limit", [corpus.MAX_BROADCAST_VALUES, 24], ids=["broadcast", "joined"]
)
def test_per_document_state_is_preserved_between_passes(themed, monkeypatch, limit):
    def fake_e_step(block, counts, previous_state):
        markers = np.arange(2.0 * len(block.sizes)).reshape(2, -1) + 1
        n_previous_passes = (
            np.zeros_like(markers)
            if previous_state is None
            else previous_state / markers
        )
        return kernels.EStepResult(
            markers * (n_previous_passes + 1), counts, n_previous_passes.sum(axis=1)
        )

    monkeypatch.setattr(corpus, "MAX_BROADCAST_VALUES", limit)
    blocks = corpus.count_in_blocks(themed.repartition(3, "id"))
    tables = [TopicModel.fit(blocks, n_topics=2, passes=0).terms]
    with corpus.CorpusPassRunner.over(blocks, tables[0], 60) as runner:
        for save_state in (False, True, True, False):
            tables.append(runner.run(tables[-1], fake_e_step, save_state))
    assert [list(table.summary) for table in tables[1:]] == [
        [0, 0],
        [0, 0],
        [60, 60],
        [120, 120],
    ]
    assert all(table.vocabulary is tables[0].vocabulary for table in tables)


def test_token_index_is_cached_but_not_pickled():
    index = kernels.TokenIndex(pa.array([f"w{i}" for i in range(1000)]))
    initial_size = len(pickle.dumps(index))
    assert list(index.places(pa.array(["w7", "x", "", "w999"]))) == [7, -1, -1, 999]
    assert len(pickle.dumps(index)) == initial_size
    index.tokens = None
    assert list(index.places(pa.array(["w0"]))) == [0]


def reference_seeded_weights(passes: int) -> list[dict]:
    documents = [
        (post["community"], CLEANED_EDGE_CASE_BODIES[post["id"]])
        for post in EDGE_CASE_POSTS
    ]
    documents = [(community, tokens) for community, tokens in documents if tokens]
    doc_counts = Counter(community for community, _ in documents)
    seeds = sorted(
        doc_counts, key=lambda community: (-doc_counts[community], community)
    )[:5]
    weights = defaultdict(lambda: np.full(5, 0.2))
    for community, tokens in documents:
        for token in tokens:
            weights[token] += [community == seed for seed in seeds]
    mixtures = np.full((len(documents), 5), 0.2)
    for _ in range(passes):
        totals, next_weights = sum(weights.values()), defaultdict(
            lambda: np.full(5, 0.2)
        )
        for doc_id, (_, tokens) in enumerate(documents):
            topic_counts = np.full(5, 0.2)
            for token in tokens:
                joint_probs = mixtures[doc_id] * weights[token] / totals
                next_weights[token] += joint_probs / joint_probs.sum()
                topic_counts += joint_probs / joint_probs.sum()
            mixtures[doc_id] = topic_counts / topic_counts.sum()
        weights = next_weights
    totals = sum(weights.values())
    return [
        {"topic": topic, "token": token, "weight": weight}
        for token, counts in weights.items()
        for topic, weight in enumerate((counts / totals).tolist())
    ]


def group_rows(rows: list[dict], key: str) -> list[list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return list(groups.values())


def check_terms(rows):
    assert len(rows) == 50
    for topic_rows in group_rows(
        sorted(rows, key=lambda row: row["term_rank"]), "topic"
    ):
        weights = [row["weight"] for row in topic_rows]
        top_terms = [row["term"] for row in topic_rows[:5]]
        assert weights == sorted(weights, reverse=True)
        assert 0 < sum(weights) <= 1
        label = f"Topic {topic_rows[0]['topic'] + 1}: {', '.join(top_terms)}"
        assert {row["topic_label"] for row in topic_rows} == {label}


def check_communities(rows):
    post_counts = Counter(post["community"] for post in EDGE_CASE_POSTS)
    assert len(rows) == 5 * len(post_counts)
    assert len({(row["topic"], row["topic_label"]) for row in rows}) == 5
    assert all(row["n_posts"] == post_counts[row["community"]] for row in rows)
    for community_rows in group_rows(rows, "community"):
        assert 0.96 <= sum(row["mean_prob"] for row in community_rows) <= 1 + 1e-9


def check_months(rows):
    assert sum(row["n_posts"] for row in rows) == 5 * len(EDGE_CASE_POSTS)
    for month_rows in group_rows(rows, "month_start"):
        assert sum(row["topic_share"] for row in month_rows) == pytest.approx(1)
        weighted_sentiment = sum(
            row["topic_share"] * row["topic_sentiment"] for row in month_rows
        )
        assert weighted_sentiment == pytest.approx(month_rows[0]["month_sentiment"])


def check_coherence(rows):
    expected = [
        plain.coherence_score(row["terms"], CLEANED_EDGE_CASE_BODIES.values())
        for row in rows
    ]
    assert all(len(set(row["terms"])) == 20 for row in rows)
    assert [row["coherence"] for row in rows] == pytest.approx(expected, abs=1e-9)
    assert {row["model_coherence"] for row in rows} == {rows[0]["model_coherence"]}
    assert rows[0]["model_coherence"] == pytest.approx(np.mean(expected), abs=1e-9)


def check_selection(rows):
    models = group_rows(rows, "n_topics")
    assert sorted(map(len, models)) == [3, 5, 8]
    for model in models:
        check_coherence(model)
    best_model = max(models, key=lambda model: model[0]["model_coherence"])
    assert [row for row in rows if row["chosen"]] == best_model
