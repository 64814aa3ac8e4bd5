"""Streaming jobs based on each post's latest fetch: current posts, metrics and rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from postlens.functions.times import epoch_day
from postlens.operators import leaders, rank_blocks
from postlens.operators.metrics import METRICS_SCHEMA
from postlens.operators.posts import FETCH_ORDER, get_latest_versions, normalize
from postlens.operators.selection import DEFAULT_POST_LIMIT
from postlens.operators.sentiment import score_posts
from postlens.session import checkpoint
from postlens.sources import schemas
from postlens.sources.id_index import IdIndex
from postlens.sources.snapshots import SnapshotTable
from postlens.sources.tables import InputTables

_FETCH_FIELDS = "fetched_at timestamp_ntz, fetch_id bigint"
CURRENT_POSTS_SCHEMA = (
    f"{schemas.POST_SCHEMA}, first_fetched_at timestamp_ntz, {_FETCH_FIELDS}"
)
CURRENT_VOTES_SCHEMA = (
    f"id string, community string, title string, score bigint, {_FETCH_FIELDS}"
)
INDEX_ENTRY_SCHEMA = f"id string, community string, score bigint, {_FETCH_FIELDS}"
RANKING_SCHEMA = "community string, post_rank int, id string, title string, score bigint, is_whole boolean"

COMMUNITY_BUCKETS = 4096
# Full rebuild threshold: a batch with this many posts per stored block would touch nearly all blocks.
REBUILD_POSTS_PER_BLOCK = 0.5
# A ranking stores up to this multiple of the post limit. The extra posts are a buffer for backfill.
RANKING_DEPTH = 2


class LatestPosts:
    """Upserts each post's latest version into `posts`, with its first and last fetch timestamps."""

    feed = "post_fetches"

    def __init__(self, tables: InputTables, output: str):
        spark = tables.spark
        created_day = epoch_day(col("created_utc"))
        self.posts = SnapshotTable(
            spark, f"{output}/posts", CURRENT_POSTS_SCHEMA, created_day
        )
        index_schema = "id string, created_utc timestamp_ntz"
        self._index = IdIndex(spark, f"{output}/post_ids", self.posts, index_schema)

    def process(self, batch_df: DataFrame) -> None:
        fetches = normalize(batch_df).withColumn("first_fetched_at", col("fetched_at"))
        _upsert_latest(
            self.posts, self._index, fetches, first_fetched_at=F.min("first_fetched_at")
        )

    def result(self) -> DataFrame:
        posts = self.posts.read()
        return posts.withColumnRenamed("fetched_at", "last_fetched_at").drop("fetch_id")


class CommunityMetrics:
    """Maintains per-community statistics in `metrics`, derived from the ranking in `blocks`.

    Each batch re-ranks and rewrites only the blocks affected by its posts, unless it is large
    enough that a full rebuild is cheaper. Only the latest fetch of each post in a batch is
    scored, and fetches that are not newer than the stored version are ignored.
    """

    feed = "post_fetches"

    def __init__(self, tables: InputTables, output: str):
        spark = tables.spark
        schema = f"community string, {METRICS_SCHEMA}"
        self.blocks = SnapshotTable(
            spark,
            f"{output}/blocks",
            rank_blocks.RANK_BLOCK_SCHEMA,
            _community_bucket(),
        )
        self.metrics = SnapshotTable(
            spark, f"{output}/metrics", schema, _community_bucket()
        )
        self._index = IdIndex(
            spark,
            f"{output}/places",
            self.blocks,
            INDEX_ENTRY_SCHEMA,
            rank_blocks.posts_in,
        )
        self._words = tables.words

    def process(self, batch_df: DataFrame) -> None:
        self.update(score_posts(get_latest_versions(normalize(batch_df)), self._words))

    def update(self, scored_df: DataFrame) -> None:
        """Apply already scored fetches. Expects at most one row per post."""
        fetches = checkpoint(scored_df.select("community", *rank_blocks.POST_FIELDS))
        n_fetches = fetches.count()
        if n_fetches > REBUILD_POSTS_PER_BLOCK * self.blocks.version().n_rows():
            latest_posts = get_latest_versions(
                rank_blocks.posts_in(self.blocks.read()).union(fetches)
            )
            self.blocks.overwrite(rank_blocks.build_rank_blocks(latest_posts))
        elif n_fetches:
            self._move(fetches)
        self.metrics.refresh_from(self.blocks, rank_blocks.block_metrics)

    def result(self) -> DataFrame:
        return self.metrics.read()

    def _move(self, fetches: DataFrame) -> None:
        rank_key = struct("community", "score", "id")
        fetch_order = struct(*FETCH_ORDER)
        index_entries = self._index.find(fetches)
        previous_df = index_entries.select(
            "id", rank_key.alias("old_place"), fetch_order.alias("old_order")
        )
        is_newer = col("old_order").isNull() | (fetch_order > col("old_order"))
        updates_df = checkpoint(
            fetches.join(previous_df.hint("merge"), "id", "left").filter(is_newer)
        )
        rank_keys_df = updates_df.select(
            inline(array_compact(array(rank_key, "old_place")))
        )
        affected_partitions = self.blocks.partitions_of(rank_keys_df)
        affected_blocks = rank_blocks.find_affected_blocks(
            self.blocks.read(affected_partitions), rank_keys_df
        )
        self.blocks.upsert(
            affected_blocks.union(updates_df.select("id")),
            lambda existing_blocks, _: rank_blocks.upsert_into_blocks(
                existing_blocks, updates_df
            ),
            affected_partitions,
        )


class TopPosts:
    """Maintains each community's top-scoring posts in `ranking`.

    Scores can decrease, so votes are stored for all posts, not just the current top N.
    Each batch merges its posts into the stored ranking. A community bucket is fully re-ranked
    only when one of its communities has exhausted its buffer of extra posts.
    """

    feed = "post_fetches"

    def __init__(
        self, tables: InputTables, output: str, limit: int = DEFAULT_POST_LIMIT
    ):
        spark = tables.spark
        self.votes = SnapshotTable(
            spark, f"{output}/votes", CURRENT_VOTES_SCHEMA, _community_bucket()
        )
        self.ranking = SnapshotTable(
            spark, f"{output}/ranking", RANKING_SCHEMA, _community_bucket()
        )
        index_schema = "id string, community string"
        self._index = IdIndex(spark, f"{output}/vote_ids", self.votes, index_schema)
        self._limit = limit

    def process(self, batch_df: DataFrame) -> None:
        _upsert_latest(self.votes, self._index, batch_df)
        self.ranking.refresh_from(self.votes, lambda _: self._changed_leaders())

    def result(self) -> DataFrame:
        return (
            self.ranking.read().filter(col("post_rank") <= self._limit).drop("is_whole")
        )

    def _changed_leaders(self) -> DataFrame:
        """Return the top posts for buckets whose votes changed since the ranking was last written."""
        last_version = self.ranking.version().source_version
        depth = RANKING_DEPTH * self._limit
        stale_buckets = self.votes.version().changed_after(last_version)
        previous_df = self.ranking.read(stale_buckets)
        changes_df = self.votes.read(stale_buckets, after=last_version)
        updated_df = checkpoint(
            leaders.update_leaders(previous_df, changes_df.drop(*FETCH_ORDER), depth)
        )
        underfilled_buckets = self.votes.partitions_of(
            leaders.find_underfilled_communities(previous_df, updated_df, self._limit)
        )
        if not underfilled_buckets:
            return updated_df
        recomputed_df = leaders.leaders_of(
            self.votes.read(underfilled_buckets).drop(*FETCH_ORDER), depth
        )
        return updated_df.filter(
            ~_community_bucket().isin(*underfilled_buckets)
        ).unionByName(recomputed_df)


def _community_bucket() -> Column:
    return pmod(xxhash64("community"), lit(COMMUNITY_BUCKETS))


def _upsert_latest(
    table: SnapshotTable, index: IdIndex, fetches: DataFrame, **aggregates: Column
) -> None:
    def merge(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return get_latest_versions(existing_df.unionByName(incoming_df), **aggregates)

    changes_df = get_latest_versions(fetches.select(table.columns), **aggregates)
    table.upsert(changes_df, merge, index.partitions_with(changes_df))
