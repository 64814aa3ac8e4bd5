"""Queries for community statistics, rankings and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import language, metrics, profiles, selection, sketches, trends
from postlens.operators.posts import normalize
from postlens.operators.sentiment import score_posts
from postlens.queries import inputs
from postlens.sources.requests import DEFAULT_COMMUNITIES
from postlens.sources.tables import InputTables


def community_metrics(spark: SparkSession, data: str) -> DataFrame:
    """Compute sentiment mean, spread, skew, kurtosis, engagement and volatility per community."""
    return metrics.group_metrics(inputs.load_scored_posts(InputTables(spark, data)))


def timeframe_metrics(spark: SparkSession, data: str) -> DataFrame:
    """Compute the six community metrics for each timeframe, from the last hour to all time."""
    tables = InputTables(spark, data)
    now = selection.latest_creation(tables.read("posts"))
    timeframe_df = selection.with_timeframes(
        score_posts(tables.texts("posts"), tables.words), now
    )
    return metrics.group_metrics(normalize(timeframe_df), ["timeframe", "community"])


def selected_posts(spark: SparkSession, data: str) -> DataFrame:
    """Return the posts selected by a default request, with all columns and their rank."""
    defaults = selection.Selection(DEFAULT_COMMUNITIES)
    return normalize(
        selection.select_posts(InputTables(spark, data).read("posts"), defaults)
    )


def top_posts_per_community(spark: SparkSession, data: str) -> DataFrame:
    """Return the top 100 posts per community and timeframe, with each group's total post count."""
    posts = InputTables(spark, data).read("posts")
    now = selection.latest_creation(posts)
    top_df = selection.top_posts_by_timeframe(posts, now, selection.DEFAULT_POST_LIMIT)
    return top_df.join(
        selection.timeframe_sizes(posts, now), ["community", "timeframe"]
    ).select("timeframe", "id", "community", "post_rank", "score", "n_in_frame")


def engagement_normalized(spark: SparkSession, data: str) -> DataFrame:
    """Scale each post's comment count and score to [0, 1] within its community."""
    return metrics.scaled_engagement(normalize(InputTables(spark, data).read("posts")))


def rolling_sentiment_std(spark: SparkSession, data: str) -> DataFrame:
    """Compute the five-post rolling standard deviation of sentiment per community, by rank."""
    ranked_df = metrics.with_post_rank(
        inputs.load_scored_posts(InputTables(spark, data))
    )
    return metrics.with_rolling_std(ranked_df).select(
        "id", "community", "post_rank", "combined_sentiment", "rolling_std"
    )


def daily_sentiment_trend(spark: SparkSession, data: str) -> DataFrame:
    """Compute daily sentiment per community and its change from the previous seven days."""
    return trends.daily_sentiment_trend(
        inputs.load_scored_posts(InputTables(spark, data))
    )


def weekly_emotion_trends(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate each emotion by community and week, with the week-over-week change."""
    cleaned_df = inputs.load_cleaned_bodies(InputTables(spark, data))
    return trends.weekly_emotion_trends(language.with_emotions(cleaned_df))


def analyzer_agreement(spark: SparkSession, data: str) -> DataFrame:
    """Measure agreement between the analyzers per community and count posts neither can score."""
    return profiles.analyzer_agreement(
        inputs.load_scored_posts(InputTables(spark, data))
    )


def stance_engagement(spark: SparkSession, data: str) -> DataFrame:
    """Compare agreeing, disagreeing and neutral posts by share, sentiment and engagement."""
    return profiles.stance_engagement(
        language.with_stance(inputs.load_scored_posts(InputTables(spark, data)))
    )


def posting_time_profile(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate engagement and sentiment by weekday and hour of posting."""
    return profiles.posting_time_profile(
        inputs.load_scored_posts(InputTables(spark, data))
    )


def approx_metric_quartiles(spark: SparkSession, data: str) -> DataFrame:
    """Approximate the quartiles of sentiment, readability, score and comments in a single pass."""
    return sketches.metric_quartiles(
        language.with_readability(inputs.load_scored_posts(InputTables(spark, data)))
    )
