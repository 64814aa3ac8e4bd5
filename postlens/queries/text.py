"""Per-post queries for text cleaning, sentiment scoring and language metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import cleaning, language
from postlens.queries import inputs
from postlens.sources.tables import InputTables


def emoji_to_words(spark: SparkSession, data: str) -> DataFrame:
    """Replace each known emoji in titles and bodies with its name."""
    tables = InputTables(spark, data)
    return cleaning.rewrite_posts(
        tables.texts("posts"), cleaning.build_emoji_rewriter(tables.words)
    )


def expand_contractions(spark: SparkSession, data: str) -> DataFrame:
    """Expand contractions in titles and bodies."""
    tables = InputTables(spark, data)
    return cleaning.rewrite_posts(
        tables.texts("posts"), cleaning.build_contraction_rewriter(tables.words)
    )


def clean_text(spark: SparkSession, data: str) -> DataFrame:
    """Return each post's cleaned title and body, the input to downstream steps."""
    return inputs.load_cleaned_posts(InputTables(spark, data)).select(
        "id", "processed_title", "processed_selftext"
    )


def polarity_scores(spark: SparkSession, data: str) -> DataFrame:
    """Return the mean polarity and the number of lexicon matches in each title and body."""
    scored_df = inputs.load_scored_posts(InputTables(spark, data))
    return scored_df.select(
        "id", "title_polarity", "text_polarity", "title_hits", "text_hits"
    )


def compound_scores(spark: SparkSession, data: str) -> DataFrame:
    """Sum the valence of each title and body with boosters and negation, normalized to [-1, 1]."""
    return inputs.load_scored_posts(InputTables(spark, data)).select(
        "id", "title_compound", "text_compound"
    )


def combined_sentiment(spark: SparkSession, data: str) -> DataFrame:
    """Combine both analyzers' title and body scores into one sentiment score per post."""
    return inputs.load_scored_posts(InputTables(spark, data)).select(
        "id",
        "community",
        "combined_polarity",
        "combined_compound",
        "combined_sentiment",
    )


def emotion_scores(spark: SparkSession, data: str) -> DataFrame:
    """Count the joy, anger, fear and surprise words in each body."""
    cleaned_df = inputs.load_cleaned_bodies(InputTables(spark, data))
    return language.with_emotions(cleaned_df).select("id", "emotion_scores.*")


def stance_labels(spark: SparkSession, data: str) -> DataFrame:
    """Label each body as agreeing, disagreeing or neutral, with the underlying word counts."""
    cleaned_df = inputs.load_cleaned_bodies(InputTables(spark, data))
    return language.with_stance(cleaned_df).select("id", "stance_counts.*", "stance")


def language_metrics(spark: SparkSession, data: str) -> DataFrame:
    """Compute subjectivity, readability, length, formality, emotion and stance per cleaned body."""
    tables = InputTables(spark, data)
    metrics_df = language.with_language_metrics(
        inputs.load_cleaned_bodies(tables), tables.words
    )
    return metrics_df.select(
        "id", *language.LANGUAGE_METRICS, "emotion_scores", "stance"
    )


def raw_sentence_metrics(spark: SparkSession, data: str) -> DataFrame:
    """Compute sentence length and reading ease on raw bodies, which retain sentence boundaries."""
    return language.sentence_metrics(InputTables(spark, data).texts("posts"))
