"""Sentiment and emotion trends over time.

Posts are first aggregated by day or week, so the window functions here run over calendar periods
rather than individual posts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, unix_date

from postlens.functions.language import EMOTIONS
from postlens.functions.times import week_start

DAYS_PER_WEEK = 7


def previous_week_value(value: Column, group_cols: Sequence[str]) -> Column:
    """Return the group's `value` for the calendar week before `week_start`, or null if missing."""
    date_window = Window.partitionBy(*group_cols).orderBy(unix_date("week_start"))
    return F.max(value).over(date_window.rangeBetween(-DAYS_PER_WEEK, -DAYS_PER_WEEK))


def daily_sentiment_trend(scored_df: DataFrame) -> DataFrame:
    """Compare each community's daily mean sentiment with its mean over the previous seven days."""
    date_window = Window.partitionBy("community").orderBy(unix_date("post_day"))
    baseline_window = date_window.rangeBetween(-DAYS_PER_WEEK, -1)
    daily_mean = col("sentiment") / col("n_posts")
    baseline_posts = F.sum("n_posts").over(baseline_window)
    baseline_mean = F.sum("sentiment").over(baseline_window) / baseline_posts
    return (
        scored_df.groupBy(
            "community", col("created_utc").cast("date").alias("post_day")
        )
        .agg(
            count("*").alias("n_posts"), F.sum("combined_sentiment").alias("sentiment")
        )
        .select(
            "community",
            "post_day",
            "n_posts",
            daily_mean.alias("sentiment_mean"),
            coalesce(baseline_posts, lit(0)).alias("baseline_posts"),
            baseline_mean.alias("baseline_mean"),
            (daily_mean - baseline_mean).alias("sentiment_shift"),
        )
    )


def weekly_emotion_trends(analyzed_df: DataFrame) -> DataFrame:
    """Compute each community's weekly mean per emotion and its week-over-week change."""
    mean = col("emotion_mean")
    return (
        analyzed_df.groupBy(
            "community", week_start(col("created_utc")).alias("week_start")
        )
        .agg(
            count("*").alias("n_posts"),
            *(avg(f"emotion_scores.{emotion}").alias(emotion) for emotion in EMOTIONS),
        )
        .unpivot(
            ["community", "week_start", "n_posts"],
            list(EMOTIONS),
            "emotion",
            "emotion_mean",
        )
        .select(
            "community",
            "week_start",
            "emotion",
            "n_posts",
            mean,
            (mean - previous_week_value(mean, ["community", "emotion"])).alias(
                "weekly_change"
            ),
        )
    )
