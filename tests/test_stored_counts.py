"""Topic model fitting with counts kept on the executors between passes."""

from __future__ import annotations

import pytest

from postlens.ml import corpus, seeded_topics, task_sums
from postlens.ml.topics import TopicModel
from postlens.queries import inputs
from postlens.session import checkpoint
from postlens.sources.tables import InputTables
from tests.compare import assert_same_rows, collect_dicts
from tests.test_topics import reference_seeded_weights

PARAMETRIZE_BROADCAST_LIMITS = pytest.mark.parametrize(
    "limit", [corpus.MAX_BROADCAST_VALUES, 300], ids=["whole", "rare"]
)


@pytest.fixture(scope="module")
def cleaned(spark, odd_data):
    bodies_df = inputs.load_cleaned_bodies(InputTables(spark, odd_data)).select(
        "id", "community", corpus.TEXT_COLUMN
    )
    return checkpoint(bodies_df.repartition(6, "id"))


def force_stored_counts(monkeypatch, broadcast_limit: int) -> list[str]:
    """Force counts of any size to be stored, and return a log of calls that collect them to the driver."""

    def spy_on(target, name: str) -> None:
        original = getattr(target, name)
        monkeypatch.setattr(
            target, name, lambda *args: collect_calls.append(name) or original(*args)
        )

    collect_calls = []
    monkeypatch.setattr(task_sums, "MAX_COLLECTED_VALUES", 0)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_VALUES", broadcast_limit)
    spy_on(corpus, "sum_vectors")
    spy_on(corpus.TermTable, "of_sums")
    return collect_calls


@PARAMETRIZE_BROADCAST_LIMITS
def test_fit_collects_counts_only_at_start_and_end(cleaned, monkeypatch, limit):
    monkeypatch.setattr("postlens.ml.topics.FRESH_PASSES", 2)
    blocks_df = checkpoint(corpus.count_in_blocks(cleaned).coalesce(2))
    baseline_model = TopicModel.fit(blocks_df, passes=3)
    collect_calls = force_stored_counts(monkeypatch, limit)
    stored_counts_model = TopicModel.fit(blocks_df, passes=3)
    assert (stored_counts_model.terms.rare is None) == (limit > 300)
    assert_same_rows(
        collect_dicts(stored_counts_model.terms.rows()),
        collect_dicts(baseline_model.terms.rows()),
    )
    assert_same_rows(
        collect_dicts(stored_counts_model.with_topics(cleaned)),
        collect_dicts(baseline_model.with_topics(cleaned)),
    )
    assert collect_calls == ["of_sums", "sum_vectors"]


@PARAMETRIZE_BROADCAST_LIMITS
def test_later_seeded_passes_do_not_collect_counts(cleaned, output, monkeypatch, limit):
    collect_calls = force_stored_counts(monkeypatch, limit)
    weights_df = seeded_topics.fit_seeded_topics(cleaned, output, passes=4)
    assert_same_rows(collect_dicts(weights_df), reference_seeded_weights(passes=4))
    assert collect_calls == ["of_sums", "of_sums", "sum_vectors"]


def capture_second_pass_plans(
    cleaned, monkeypatch, capsys, broadcast_limit: int
) -> str:
    """Return the physical plans checkpointed in the second pass, which reads the first pass's counts."""
    force_stored_counts(monkeypatch, broadcast_limit)
    blocks_df = checkpoint(corpus.count_in_blocks(cleaned).coalesce(2))
    model = TopicModel.fit(blocks_df, passes=0)
    with corpus.CorpusPassRunner.over(
        blocks_df, model.terms, cleaned.count()
    ) as runner:
        terms = runner.run(model.terms, model._expectation(), carry=True)
        monkeypatch.setattr(
            corpus, "checkpoint", lambda df: df.explain() or checkpoint(df)
        )
        runner.run(terms, model._expectation(), carry=True)
    return capsys.readouterr().out


def test_large_stored_counts_are_joined_without_broadcast(cleaned, monkeypatch, capsys):
    plans = capture_second_pass_plans(
        cleaned, monkeypatch, capsys, corpus.MAX_BROADCAST_VALUES
    )
    assert "SortMergeJoin [block" in plans
    assert "BroadcastExchange" not in plans


def test_later_passes_do_not_rebroadcast_common_tokens(cleaned, monkeypatch, capsys):
    plans = capture_second_pass_plans(cleaned, monkeypatch, capsys, 300)
    assert "SortMergeJoin [token" in plans
    assert "BroadcastExchange" not in plans
