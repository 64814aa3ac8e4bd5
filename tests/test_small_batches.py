"""Small incremental batches must match a full rebuild while scanning little of the stored tables."""

from __future__ import annotations

import random
from itertools import groupby
from operator import itemgetter

import pytest

from postlens.operators import leaders
from postlens.streaming.latest import LatestPosts, TopPosts
from tests.tables import make_fetch
from tests.test_streams import inject_crash_before_create


class TopPostsHarness:
    """Sends score updates to a `TopPosts` job and builds the expected ranking with a full sort."""

    def __init__(self, make_tables, output: str, limit: int):
        self.job = TopPosts(make_tables(), output, limit)
        self._make_tables = make_tables
        self._limit = limit
        self._fetches: list[dict] = []

    def send(self, *updates: tuple[str, str, int | None]) -> None:
        batch = [
            make_fetch(
                fetch_id,
                fetch_id,
                post_id,
                community=community,
                score=score,
                title=f"fetch {fetch_id}",
            )
            for fetch_id, (community, post_id, score) in enumerate(
                updates, len(self._fetches)
            )
        ]
        self._fetches += batch
        self.job.process(self._make_tables(post_fetches=batch).read("post_fetches"))

    def expected(self) -> list[tuple]:
        def sort_key(post: dict) -> tuple:
            return (
                post["community"],
                post["score"] is None,
                -(post["score"] or 0),
                post["id"],
            )

        posts = sorted(
            {fetch["id"]: fetch for fetch in self._fetches}.values(), key=sort_key
        )
        return [
            (community, rank, post["id"], post["title"], post["score"])
            for community, community_posts in groupby(posts, itemgetter("community"))
            for rank, post in enumerate(list(community_posts)[: self._limit], 1)
        ]

    def assert_equals_sorting(self) -> None:
        assert sorted(map(tuple, self.job.result().collect())) == self.expected()


def test_full_rerank_runs_only_when_candidate_buffer_is_exhausted(
    make_tables, output, monkeypatch
):
    def spy_leaders_of(posts_df, depth):
        ranked_counts.append(posts_df.count())
        return original_leaders_of(posts_df, depth)

    ranked_counts = []
    original_leaders_of = leaders.leaders_of
    harness = TopPostsHarness(make_tables, output, limit=2)
    monkeypatch.setattr(leaders, "leaders_of", spy_leaders_of)
    harness.send(
        *(
            (community, f"{community}{n}", 100 - n)
            for community in "ab"
            for n in range(50)
        )
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="killed"):
        inject_crash_before_create(patch, "ranking/versions/2.json")
        harness.send(("a", "a0", None), ("b", "b40", 500))
    harness.send(("a", "a1", 0))
    harness.assert_equals_sorting()
    assert ranked_counts == []
    harness.send(("b", "a2", 98), ("a", "a3", 0))
    harness.assert_equals_sorting()
    assert ranked_counts == [49]
