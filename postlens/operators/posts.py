"""Schema normalization, deduplication and change history for fetched posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import coalesce, col, lag, lit, max_by, struct

from postlens.functions.text import text_digest
from postlens.functions.times import to_utc_timestamp_ntz
from postlens.operators.ordering import with_row_number, with_trailing_window
from postlens.session import checkpoint

# Placeholder in the author column for a deleted account.
DELETED_AUTHOR = "None"
FETCH_ORDER = ("fetched_at", "fetch_id")


def normalize(raw_posts: DataFrame) -> DataFrame:
    """Rename `num_comments` to `comments`, convert `created_utc` to UTC and fill null authors."""
    normalized_cols = {"created_utc": to_utc_timestamp_ntz(col("created_utc"))}
    if "author" in raw_posts.columns:
        normalized_cols["author"] = coalesce("author", lit(DELETED_AUTHOR))
    return raw_posts.withColumnRenamed("num_comments", "comments").withColumns(
        normalized_cols
    )


def engagement() -> Column:
    """Return score times comments, as a double to avoid integer overflow."""
    return col("score").cast("double") * col("comments")


def get_latest_versions(
    versions: DataFrame, order: Sequence[str] = FETCH_ORDER, **aggregates: Column
) -> DataFrame:
    """Return the latest row for each post id by `order`, treating nulls as oldest.

    Columns named in `aggregates` are computed over all of the post's rows instead. This uses an
    aggregation rather than a window, so a post with many rows is reduced before the shuffle.
    """
    value_cols = [
        name for name in versions.columns if name != "id" and name not in aggregates
    ]
    latest = max_by(struct(*value_cols), struct(*order)).alias("_latest")
    extra_aggs = [column.alias(name) for name, column in aggregates.items()]
    return (
        versions.groupBy("id")
        .agg(latest, *extra_aggs)
        .select("id", "_latest.*", *aggregates)
    )


def get_new_posts(fetches: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the latest fetch of each post that is not in the archive."""
    return get_latest_versions(fetches).join(archive.select("id"), "id", "left_anti")


def change_history(scored_fetches: DataFrame) -> DataFrame:
    """Return each fetch with its per-post sequence number and changes since the previous fetch."""
    measures = {
        "score_change": "score",
        "comments_change": "comments",
        "sentiment_change": "combined_sentiment",
    }

    def build_change_columns(window: WindowSpec) -> dict[str, Column]:
        is_edited = col("digest") != lag("digest").over(window)
        deltas = {
            name: col(source) - lag(source).over(window)
            for name, source in measures.items()
        }
        return deltas | {"edited": coalesce(is_edited, lit(False))}

    digest = text_digest("title", "selftext").alias("digest")
    fetches = checkpoint(
        scored_fetches.select("id", *FETCH_ORDER, *measures.values(), digest).distinct()
    )
    numbered = with_row_number(
        fetches, ["id"], [col(name) for name in FETCH_ORDER], "seq"
    )
    return with_trailing_window(
        numbered, ["id"], "seq", 1, build_change_columns
    ).select(
        "fetch_id",
        "id",
        col("seq").cast("int"),
        "fetched_at",
        "combined_sentiment",
        *measures,
        "edited",
    )
