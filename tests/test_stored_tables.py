"""Stored tables under upserts, replays and crashes."""

from __future__ import annotations

from pathlib import Path

import pytest

from postlens.plans.archive import ArchiveScoringJob
from postlens.plans.refresh import DailySummary, PostStore, ScoreStore
from postlens.queries.sql import load_sql
from postlens.sources.storage import Storage
from postlens.sources.tables import InputTables
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    collect_dicts,
)
from tests.tables import DAY, NOW, make_fetch, make_post

ITEMS_SCHEMA = "id string, shelf int"


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def stop(*_):
    raise SimulatedCrash


def get_file_mtimes(directory: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_merge_is_atomic_and_replay_is_idempotent(spark, odd_data, output, monkeypatch):
    tables = InputTables(spark, odd_data)
    store = PostStore(spark, output)
    store.load(tables.read("posts"))
    original_rows = collect_dicts(store.table.read())
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Storage, "create", stop)
        store.apply(tables.read("post_fetches"))
    store = PostStore(spark, output)
    assert_same_rows(collect_dicts(store.table.read()), original_rows)
    assert store.table.unused_folders() == []

    store.apply(tables.read("post_fetches"))
    merged_rows = collect_dicts(store.table.read())
    assert {row["merge_action"] for row in merged_rows} == {
        "kept",
        "updated",
        "inserted",
    }
    store.apply(tables.read("post_fetches").filter("fetch_id < 40"))
    assert_same_rows(collect_dicts(store.table.read()), merged_rows)


def test_refresh_scores_only_new_and_edited_texts(spark, make_tables, output):
    archived_posts = [make_post(id, title="good") for id in ("voted", "edited", "idle")]
    fetches = [
        make_fetch(1, 0, "voted", title="good", score=50),
        make_fetch(2, 0, "edited", title="good", selftext=None),
        make_fetch(3, 0, "new", title="good"),
    ]
    tables = make_tables(posts=archived_posts, post_fetches=fetches)
    ScoreStore(spark, output, tables.words).load(tables.read("posts"))
    # Invert the lexicon so that any rescored text gets a negative sentiment.
    store = ScoreStore(
        spark, output, make_tables(lexicon=[("good", -1.0, 1.0, -1.0)]).words
    )
    for _ in range(2):
        store.apply(tables.read("post_fetches"))
        rows = collect_by_key(store.table.read(), "id").items()
        actual = {
            id: (row["refresh_action"], row["combined_sentiment"] < 0)
            for id, row in rows
        }
        assert actual == {
            "voted": ("reused", False),
            "idle": ("reused", False),
            "edited": ("rescored", True),
            "new": ("new", True),
        }
        assert dict(rows)["voted"]["score"] == 50


def test_summary_recomputes_only_affected_days_and_drops_stale_rows(
    spark, make_tables, output
):
    archived_posts = [
        make_post(str(age), created_utc=NOW - age * DAY) for age in range(4)
    ]
    tables = make_tables(
        posts=archived_posts, post_fetches=[make_fetch(1, 0, "2", community="other")]
    )
    score_store = ScoreStore(spark, f"{output}/scores", tables.words)
    summary = DailySummary(spark, f"{output}/days", score_store)
    score_store.load(tables.read("posts"))
    assert len(summary.refresh()) == 4
    score_store.apply(tables.read("post_fetches"))
    assert summary.refresh() == {NOW // DAY, NOW // DAY - 2}
    assert summary.refresh() == set()
    daily_df = summary.table.read().selectExpr(
        "community", "string(post_day)", "n_refreshed"
    )
    assert sorted(daily_df.collect()) == [
        ("forum", "2024-06-28", 0),
        ("forum", "2024-06-30", 0),
        ("forum", "2024-07-01", 0),
        ("other", "2024-07-01", 1),
    ]


def test_archive_scoring_resumes_after_crash_in_each_step(
    spark, odd_data, output, monkeypatch
):
    tables = InputTables(spark, odd_data)
    statuses = []
    cleaned_mtimes = []
    for _ in range(4):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(Storage, "create", stop)
            ArchiveScoringJob(tables, output, n_parts=2).run()
        job = ArchiveScoringJob(tables, output, n_parts=2 if not statuses else 5)
        statuses.append(list(job.status().values()))
        with pytest.raises(RuntimeError, match="not complete"):
            job.read("statistics")
        assert len(job.run(max_steps=1)) == 1
        cleaned_mtimes.append(get_file_mtimes(f"{output}/cleaned"))
    assert statuses == [
        ["pending", "pending", "pending"],
        ["complete", "pending", "pending"],
        ["complete", "partial", "pending"],
        ["complete", "complete", "pending"],
    ]
    assert cleaned_mtimes[0] == cleaned_mtimes[-1]
    assert_matches_sql(job.read("statistics"), load_sql("community_metrics"), odd_data)
    final_mtimes = get_file_mtimes(output)
    assert ArchiveScoringJob(tables, output).run() == []
    assert get_file_mtimes(output) == final_mtimes


def test_archive_scoring_refuses_to_resume_with_changed_input(make_tables, output):
    tables = make_tables(posts=[make_post("a", title="good")])
    ArchiveScoringJob(tables, output).run(max_steps=1)
    make_tables(posts=[make_post("b")]).read("posts").write.parquet(
        tables.location("posts"), "append"
    )
    with pytest.raises(ValueError, match="progress of another input"):
        ArchiveScoringJob(tables, output).run()
