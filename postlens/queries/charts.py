"""Queries that return chart-ready tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import charts, language
from postlens.queries import inputs
from postlens.sources.tables import InputTables


def sentiment_boxes(spark: SparkSession, data: str) -> DataFrame:
    """Compute exact box-plot statistics of sentiment per community."""
    return charts.sentiment_boxes(inputs.load_scored_posts(InputTables(spark, data)))


def sentiment_outliers(spark: SparkSession, data: str) -> DataFrame:
    """Return the posts whose sentiment is a box-plot outlier within their community."""
    return charts.sentiment_outliers(inputs.load_scored_posts(InputTables(spark, data)))


def engagement_vs_sentiment(spark: SparkSession, data: str) -> DataFrame:
    """Return each post's comment count and sentiment with its community's regression line."""
    return charts.engagement_vs_sentiment(
        inputs.load_scored_posts(InputTables(spark, data))
    )


def community_trend_lines(spark: SparkSession, data: str) -> DataFrame:
    """Return only the regression line of comment count vs. sentiment for each community."""
    return charts.trend_lines(inputs.load_scored_posts(InputTables(spark, data)))


def sentiment_time_series(spark: SparkSession, data: str) -> DataFrame:
    """Return each community's posts and their sentiment in chronological order."""
    return charts.sentiment_time_series(
        inputs.load_scored_posts(InputTables(spark, data))
    )


def analyzer_comparison(spark: SparkSession, data: str) -> DataFrame:
    """Return both analyzers' scores for each post in long format, with shared axis limits."""
    return charts.analyzer_comparison(
        inputs.load_scored_posts(InputTables(spark, data))
    )


def sentiment_density(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the density of each analyzer's scores per community, for violin plots."""
    return charts.sentiment_density(inputs.load_scored_posts(InputTables(spark, data)))


def language_metric_boxes(spark: SparkSession, data: str) -> DataFrame:
    """Compute per-community box plots of subjectivity, readability, length and formality."""
    tables = InputTables(spark, data)
    metrics_df = language.with_language_metrics(
        inputs.load_cleaned_bodies(tables), tables.words
    )
    return charts.language_metric_boxes(metrics_df)


def emotion_distribution(spark: SparkSession, data: str) -> DataFrame:
    """Compute each community's mean count of joy, anger, fear and surprise words per post."""
    cleaned_df = inputs.load_cleaned_bodies(InputTables(spark, data))
    return charts.emotion_distribution(language.with_emotions(cleaned_df))
