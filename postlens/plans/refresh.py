"""Tables that are updated incrementally from the fetch feed.

Every table tracks which fetch each row came from, so applying fetches is idempotent and
order-independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, every, lit, when

from postlens.functions.text import text_digest
from postlens.functions.times import epoch_day
from postlens.operators.posts import get_latest_versions, normalize
from postlens.operators.sentiment import score_posts
from postlens.session import checkpoint
from postlens.sources import schemas
from postlens.sources.snapshots import SnapshotTable
from postlens.sources.words import WordLookups

_FETCH_SCHEMA = "fetched_at timestamp_ntz, fetch_id bigint"
POST_STORE_SCHEMA = f"{schemas.POST_SCHEMA}, {_FETCH_SCHEMA}, merge_action string"
SCORE_STORE_SCHEMA = (
    "id string, community string, created_utc timestamp_ntz, score bigint, comments bigint, "
    f"{_FETCH_SCHEMA}, digest binary, combined_sentiment double, previous_digest binary, "
    "previous_sentiment double, refresh_action string"
)
DAILY_SUMMARY_SCHEMA = (
    "community string, post_day date, n_posts bigint, sentiment_mean double, total_score bigint, "
    "total_comments bigint, n_refreshed bigint"
)


class PostStore:
    """The posts table. `merge_action` marks a post as kept from the archive, updated or inserted."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(
            spark, path, POST_STORE_SCHEMA, epoch_day(col("created_utc"))
        )

    def load(self, archive_df: DataFrame) -> None:
        """Overwrite the table with a full load of the raw archive."""
        self.table.overwrite(
            _with_null_fetch_columns(archive_df).withColumn("merge_action", lit("kept"))
        )

    def apply(self, fetches_df: DataFrame) -> None:
        """Upsert the latest fetch of each post."""

        def merge(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            combined_df = stored_df.unionByName(
                updates_df.withColumn("merge_action", lit("inserted"))
            )
            is_new = every(col("merge_action") == "inserted")
            action = when(is_new, "inserted").otherwise("updated")
            return get_latest_versions(combined_df, merge_action=action)

        self.table.upsert(normalize(get_latest_versions(fetches_df)), merge)


class ScoreStore:
    """Stores each post's current sentiment and its `previous_sentiment` from the archive.

    Texts are not stored; a digest is enough to detect edits.
    """

    def __init__(self, spark: SparkSession, path: str, words: WordLookups):
        self.table = SnapshotTable(
            spark, path, SCORE_STORE_SCHEMA, epoch_day(col("created_utc"))
        )
        self._words = words

    def load(self, archive_df: DataFrame) -> None:
        """Score the raw archive and overwrite the table with the result."""
        scored_df = score_posts(
            _with_digest(_with_null_fetch_columns(archive_df)), self._words
        )
        baseline_cols = {
            "previous_digest": col("digest"),
            "previous_sentiment": col("combined_sentiment"),
        }
        self.table.overwrite(_with_refresh_action(scored_df.withColumns(baseline_cols)))

    def apply(self, fetches_df: DataFrame) -> None:
        """Upsert the latest fetch of each post, scoring only new or edited texts."""
        updates_df = _with_digest(normalize(get_latest_versions(fetches_df)))
        self.table.upsert(updates_df.drop("url", "author", "upvote_ratio"), self._merge)

    def _merge(self, stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        stored_scores_df = stored_df.select(
            "id",
            col("digest").alias("stored_digest"),
            "combined_sentiment",
            "previous_digest",
            "previous_sentiment",
        )
        joined_df = checkpoint(updates_df.join(stored_scores_df, "id", "left"))
        is_text_unchanged = col("digest").eqNullSafe(col("stored_digest"))
        reused_df = joined_df.filter(is_text_unchanged)
        rescored_df = score_posts(
            joined_df.filter(~is_text_unchanged), self._words
        ).select(joined_df.columns)
        refreshed_df = _with_refresh_action(reused_df.unionByName(rescored_df)).select(
            stored_df.columns
        )
        return get_latest_versions(stored_df.unionByName(refreshed_df))


class DailySummary:
    """Daily post counts, sentiment and engagement per community, kept in sync with a `ScoreStore`."""

    def __init__(self, spark: SparkSession, path: str, scores: ScoreStore):
        self.table = SnapshotTable(
            spark, path, DAILY_SUMMARY_SCHEMA, epoch_day(col("post_day"))
        )
        self._scores = scores

    def refresh(self) -> set[int]:
        """Recompute the days that changed since the last refresh and return them as epoch days."""
        return self.table.refresh_from(self._scores.table, _summarize_days)


def _summarize_days(scores: DataFrame) -> DataFrame:
    return scores.groupBy(
        "community", col("created_utc").cast("date").alias("post_day")
    ).agg(
        count("*").alias("n_posts"),
        avg("combined_sentiment").alias("sentiment_mean"),
        coalesce(F.sum("score"), lit(0)).alias("total_score"),
        coalesce(F.sum("comments"), lit(0)).alias("total_comments"),
        count("fetch_id").alias("n_refreshed"),
    )


def _with_null_fetch_columns(archive_df: DataFrame) -> DataFrame:
    return normalize(archive_df).selectExpr(
        "*",
        "cast(NULL AS timestamp_ntz) AS fetched_at",
        "cast(NULL AS bigint) AS fetch_id",
    )


def _with_digest(posts_df: DataFrame) -> DataFrame:
    return posts_df.withColumn("digest", text_digest("title", "selftext"))


def _with_refresh_action(posts_df: DataFrame) -> DataFrame:
    action = (
        when(col("previous_digest").isNull(), "new")
        .when(col("previous_digest") != col("digest"), "rescored")
        .otherwise("reused")
    )
    return posts_df.withColumn("refresh_action", action)
