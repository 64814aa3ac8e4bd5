"""Sentiment, engagement and volatility statistics for groups of scored posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    col,
    count,
    kurtosis,
    skewness,
    stddev_samp,
    try_divide,
    when,
)

from postlens.operators.groups import join_group_values
from postlens.operators.ordering import with_row_number, with_trailing_window

STATISTICS = (
    "sentiment_mean",
    "sentiment_std",
    "sentiment_skew",
    "sentiment_kurtosis",
    "engagement_score",
    "volatility",
)
METRICS_SCHEMA = ", ".join(
    ["n_posts bigint", *(f"{name} double" for name in STATISTICS)]
)

# Number of posts in the rolling standard deviation window.
ROLLING_WINDOW_SIZE = 5
ROLLING_LOOKBACK = ROLLING_WINDOW_SIZE - 1
# Weight applied to both comments and score in the engagement score.
ENGAGEMENT_WEIGHT = 0.5
# Tolerance below which sentiment differences are treated as floating-point noise.
EPSILON = 1e-9


def ranking_order() -> list[Column]:
    """Return ascending sort keys that order by score descending, nulls last, then by id."""
    score = col("score")
    return [score.isNull(), bitwise_not(score), col("id")]


def has_variance(values: Column | str) -> Column:
    """Return an aggregate that checks whether the values vary beyond floating-point noise."""
    return F.max(values) - F.min(values) >= EPSILON


def with_post_rank(
    posts: DataFrame, group: Sequence[str] = ("community",)
) -> DataFrame:
    """Add `post_rank`, each post's row number within its group by descending score."""
    return with_row_number(posts, group, ranking_order(), "post_rank")


def rolling_std(window: WindowSpec) -> Column:
    """Return the sentiment stddev over a post and the previous four, or null if there are fewer."""
    stddev = stddev_samp("combined_sentiment").over(
        window.rowsBetween(-ROLLING_LOOKBACK, 0)
    )
    return when(col("post_rank") > ROLLING_LOOKBACK, stddev)


def with_rolling_std(
    ranked_posts: DataFrame, group: Sequence[str] = ("community",)
) -> DataFrame:
    """Add `rolling_std`, computed within each group in `post_rank` order."""

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        return {"rolling_std": rolling_std(window)}

    return with_trailing_window(
        ranked_posts, group, "post_rank", ROLLING_LOOKBACK, build_rolling_columns
    )


def group_metrics(
    scored_posts: DataFrame, group: Sequence[str] = ("community",)
) -> DataFrame:
    """Compute `n_posts` and the `STATISTICS` of each group. Undefined statistics are null.

    Volatility is computed in `post_rank` order. If that column is missing, posts are ranked by score.
    """
    ranked_posts = (
        scored_posts
        if "post_rank" in scored_posts.columns
        else with_post_rank(scored_posts, group)
    )
    sentiment = col("combined_sentiment")
    sentiment_varies = has_variance(sentiment)
    return (
        with_rolling_std(ranked_posts, group)
        .groupBy(*group)
        .agg(
            count("*").alias("n_posts"),
            avg(sentiment).alias("sentiment_mean"),
            stddev_samp(sentiment).alias("sentiment_std"),
            when(sentiment_varies, skewness(sentiment)).alias("sentiment_skew"),
            when(sentiment_varies, kurtosis(sentiment)).alias("sentiment_kurtosis"),
            _mean_engagement().alias("engagement_score"),
            avg("rolling_std").alias("volatility"),
        )
    )


def scaled_engagement(posts: DataFrame) -> DataFrame:
    """Min-max scale each post's comments and score within its community."""
    ranges = posts.groupBy("community").agg(
        count("*").alias("n_posts"),
        *(F.min(name).alias(f"min_{name}") for name in ("comments", "score")),
        *(F.max(name).alias(f"max_{name}") for name in ("comments", "score")),
    )
    comments, score = (
        min_max_scale(col(name), col(f"min_{name}"), col(f"max_{name}"))
        for name in ("comments", "score")
    )
    return join_group_values(posts, ranges, ["community"], size="n_posts").select(
        "id",
        "community",
        comments.alias("comments_scaled"),
        score.alias("score_scaled"),
        (ENGAGEMENT_WEIGHT * (comments + score)).alias("engagement_scaled"),
    )


def min_max_scale(value: Column, min_value: Column, max_value: Column) -> Column:
    """Scale `value` from [`min_value`, `max_value`] to [0, 1]; null if the bounds are equal."""
    min_value = min_value.cast("double")
    return try_divide(value - min_value, max_value - min_value)


def _mean_engagement() -> Column:
    """Compute mean engagement in one pass by scaling the means, since scaling is linear."""
    is_complete = col("comments").isNotNull() & col("score").isNotNull()
    comments, score = (
        min_max_scale(avg(when(is_complete, col(name))), F.min(name), F.max(name))
        for name in ("comments", "score")
    )
    return ENGAGEMENT_WEIGHT * (comments + score)
