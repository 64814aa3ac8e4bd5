"""Streaming jobs that crash mid-batch. Uninterrupted runs are checked against reference SQL."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from postlens.operators.sentiment import score_posts
from postlens.queries.sql import load_sql
from postlens.sources.schemas import RAW_POST_SCHEMA
from postlens.sources.storage import Storage
from postlens.sources.tables import InputTables
from postlens.streaming import latest, logs
from tests.compare import assert_matches_sql
from tests.tables import make_fetch


def inject_crash_before_create(patch: pytest.MonkeyPatch, path_suffix: str) -> None:
    original_create = Storage.create

    def create_or_crash(storage: Storage, path: str, content: str) -> None:
        if path.endswith(path_suffix):
            raise RuntimeError("killed")
        original_create(storage, path, content)

    patch.setattr(Storage, "create", create_or_crash)


def test_text_analysis_supports_streaming_dataframes(spark, odd_data, output):
    tables = InputTables(spark, odd_data)
    stream_df = spark.readStream.schema(RAW_POST_SCHEMA).parquet(
        tables.location("posts")
    )
    scored_df = score_posts(stream_df, tables.words).select(
        "id", "title_compound", "text_compound"
    )
    writer = scored_df.writeStream.trigger(availableNow=True)
    writer.start(
        f"{output}/scores", checkpointLocation=f"{output}/checkpoint"
    ).awaitTermination()
    assert_matches_sql(
        spark.read.parquet(f"{output}/scores"), load_sql("compound_scores"), odd_data
    )


@pytest.mark.parametrize(
    ("module", "job", "n_different"),
    [(latest, latest.CommunityMetrics, 500), (logs, logs.FetchScores, 1)],
)
def test_fetches_are_deduplicated_before_scoring(
    make_tables, output, monkeypatch, module, job, n_different
):
    def score_posts_spy(posts, words):
        scored_counts.append(posts.count())
        return score_posts(posts, words)

    scored_counts = []
    monkeypatch.setattr(module, "score_posts", score_posts_spy)
    tables = make_tables(
        post_fetches=[make_fetch(n % n_different, 0, "a") for n in range(500)]
    )
    job(tables, output).process(tables.read("post_fetches"))
    assert scored_counts == [1]
