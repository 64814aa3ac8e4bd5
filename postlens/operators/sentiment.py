"""Sentiment scoring for titles, bodies and whole posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from postlens.functions.sentiment import blend_analyzers, blend_fields, score_text
from postlens.functions.text import tokens
from postlens.operators.cleaning import CLEANING_LOOKUPS, with_cleaned_text
from postlens.sources.words import WordLookups


def with_sentiment(cleaned_df: DataFrame, words: WordLookups) -> DataFrame:
    """Add both analyzers' scores for the cleaned title and body, plus the blended scores.

    Adds `{title,text}_{polarity,hits,compound}`, `combined_{polarity,compound,sentiment}` and
    `is_rated`, which is false if neither analyzer recognized any word.
    """
    fields = {"_title": col("processed_title"), "_text": col("processed_selftext")}
    scored_df = words.ratings.apply(
        cleaned_df, fields, split=tokens, combine=lambda _, ratings: score_text(ratings)
    )
    title, body = map(col, fields)
    polarity = blend_fields(title["polarity"], body["polarity"])
    compound = blend_fields(title["compound"], body["compound"])
    return scored_df.withColumns(
        {
            "title_polarity": title["polarity"],
            "text_polarity": body["polarity"],
            "title_hits": title["hits"],
            "text_hits": body["hits"],
            "title_compound": title["compound"],
            "text_compound": body["compound"],
            "combined_polarity": polarity,
            "combined_compound": compound,
            "combined_sentiment": blend_analyzers(polarity, compound),
            "is_rated": title["rated"] | body["rated"],
        }
    ).drop(*fields)


def score_posts(posts: DataFrame, words: WordLookups) -> DataFrame:
    """Clean raw posts and add their sentiment scores."""
    words.preload(*CLEANING_LOOKUPS, "ratings")
    return with_sentiment(with_cleaned_text(posts, words), words)
