"""Compare incrementally updated community metrics with a full rebuild from the latest posts."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from postlens.operators import groups, ordering, rank_blocks
from postlens.operators.metrics import group_metrics
from postlens.sources import id_index
from postlens.streaming.latest import CommunityMetrics
from tests.compare import assert_same_rows, collect_dicts
from tests.tables import FIRST_FETCH
from tests.test_streams import inject_crash_before_create

SCORED_SCHEMA = ", ".join(
    ["community string", *map(" ".join, rank_blocks.POST_FIELDS.items())]
)


class PostFeedHarness:
    """Sends batches of post versions to the job and tracks the latest version of each post."""

    def __init__(self, tables, output: str):
        self.job = CommunityMetrics(tables, output)
        self.latest: dict[str, dict] = {}
        self._spark = tables.spark
        self._n_sent = 0
        self._batch = None

    def send(self, posts: list[dict], is_late: bool = False) -> None:
        self._n_sent += 1
        fetch_metadata = {
            "fetched_at": FIRST_FETCH,
            "fetch_id": 0 if is_late else self._n_sent,
        }
        versions = {post["id"]: post | fetch_metadata for post in posts}
        self.latest = versions | self.latest if is_late else self.latest | versions
        self._batch = self._frame(versions)
        self.resend()

    def resend(self) -> None:
        self.job.update(self._batch)

    def assert_equals_rebuild(self) -> None:
        rebuilt_df = group_metrics(self._frame(self.latest))
        assert_same_rows(collect_dicts(self.job.result()), collect_dicts(rebuilt_df))

    def _frame(self, versions: dict[str, dict]):
        table = pa.Table.from_pylist(list(versions.values()))
        return self._spark.createDataFrame(
            table.select(["community", *rank_blocks.POST_FIELDS]), SCORED_SCHEMA
        )


@pytest.fixture
def feed(make_tables, output) -> PostFeedHarness:
    return PostFeedHarness(make_tables(), output)


def version(
    rng: random.Random, post_no: int, community: str = "large", **overrides
) -> dict:
    return {
        "id": f"p{post_no}",
        "community": community,
        "score": rng.choice([None, 1, 1, rng.randrange(-5, 400), rng.randrange(400)]),
        "comments": rng.choice([None, *range(9)]),
        "combined_sentiment": rng.uniform(-1, 1),
    } | overrides


def test_incremental_batches_match_full_rebuild(feed, monkeypatch):
    monkeypatch.setattr(rank_blocks, "BLOCK_POSTS", 3)
    monkeypatch.setattr(ordering, "SLICE_ROWS", 20)
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", 2)
    rng = random.Random(8)
    communities = ["large"] * 8 + ["small", "tiny"]
    feed.send(
        [version(rng, post_no, rng.choice(communities)) for post_no in range(300)]
    )
    for _ in range(3):
        changes = [
            version(rng, rng.randrange(330), rng.choice(communities)) for _ in range(12)
        ]
        feed.send(
            [*changes, version(rng, rng.randrange(330), score=rng.randrange(500, 900))]
        )
        feed.assert_equals_rebuild()
    stored_df = rank_blocks.posts_in(feed.job.blocks.read())
    assert_same_rows(collect_dicts(stored_df), list(feed.latest.values()))


def test_upsert_retracts_old_versions_and_ignores_late_ones(feed, monkeypatch):
    monkeypatch.setattr(id_index, "ROW_GROUP_ENTRIES", 1)
    rng = random.Random(1)
    base_posts = [
        version(rng, post_no, combined_sentiment=0.7) for post_no in range(80)
    ]
    extreme_values = {"combined_sentiment": -1.0, "score": 2**40}
    outliers = [base_posts[0] | extreme_values, base_posts[1] | {"community": "gone"}]
    feed.send(base_posts + outliers)
    restored_posts = [*base_posts[:2], version(rng, 80, "new")]
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="killed"):
        inject_crash_before_create(patch, "metrics/versions/2.json")
        feed.send(restored_posts)
    feed.resend()
    feed.assert_equals_rebuild()
    assert dict(feed.job.result().select("community", "sentiment_skew").collect()) == {
        "large": None,
        "new": None,
    }
    version_before = feed.job.blocks.version()
    feed.send(outliers, is_late=True)
    assert feed.job.blocks.version() == version_before


def test_small_batch_reranks_only_posts_near_changes(feed, monkeypatch):
    def spy_with_post_rank(posts_df):
        ranked_counts.append(posts_df.count())
        return original_with_post_rank(posts_df)

    rng, n_posts = random.Random(2), 20_000
    ranked_counts = []
    original_with_post_rank = rank_blocks.with_post_rank
    monkeypatch.setattr(rank_blocks, "with_post_rank", spy_with_post_rank)
    feed.send([version(rng, post_no) for post_no in range(n_posts)])
    # The changes are spread evenly over the ranking, which is the worst case.
    for n_changes in (n_posts // 100, n_posts // 1000):
        feed.send(
            [version(rng, post_no) for post_no in rng.sample(range(n_posts), n_changes)]
        )
    assert ranked_counts[0] == n_posts
    assert ranked_counts[1] < 0.35 * n_posts
    assert ranked_counts[2] < 0.05 * n_posts
    feed.assert_equals_rebuild()
