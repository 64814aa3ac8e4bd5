"""Language metrics of post bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_divide

from postlens.functions import language
from postlens.functions.text import token_count, tokens
from postlens.operators.cleaning import raw_text
from postlens.sources.words import WordLookups

LANGUAGE_METRICS = (
    "subjectivity",
    "readability_score",
    "avg_sentence_length",
    "formality_score",
)


def with_emotions(cleaned_posts: DataFrame) -> DataFrame:
    """Add `emotion_scores`: the counts of joy, anger, fear and surprise words in the body."""
    counts = language.count_markers(col("processed_selftext"), language.EMOTION_WORDS)
    return cleaned_posts.withColumn("emotion_scores", counts)


def with_stance(cleaned_posts: DataFrame) -> DataFrame:
    """Add `stance_counts` (agreement and disagreement word counts) and the derived `stance`."""
    counts = language.count_markers(col("processed_selftext"), language.STANCE_MARKERS)
    posts_with_counts = cleaned_posts.withColumn("stance_counts", counts)
    return posts_with_counts.withColumn(
        "stance", language.classify_stance(col("stance_counts"))
    )


def with_readability(cleaned_posts: DataFrame) -> DataFrame:
    """Add `readability_score` and `avg_sentence_length`, treating the body as one sentence."""
    body = col("processed_selftext")
    sentence_length = col("avg_sentence_length")
    posts_with_length = cleaned_posts.withColumn(
        "avg_sentence_length", token_count(body).cast("double")
    )
    reading_ease = language.flesch_reading_ease(
        sentence_length, lit(1), language.count_syllables(body)
    )
    return posts_with_length.withColumn("readability_score", reading_ease)


def with_language_metrics(cleaned_posts: DataFrame, words: WordLookups) -> DataFrame:
    """Add the `LANGUAGE_METRICS`, `emotion_scores` and `stance` of the cleaned body."""
    posts_with_style = words.traits.apply(
        cleaned_posts,
        {"_style": col("processed_selftext")},
        split=tokens,
        each=language.word_traits,
        combine=lambda _, traits: language.style_scores(traits),
    ).withColumns(
        {
            "subjectivity": col("_style.subjectivity"),
            "formality_score": col("_style.formality"),
        }
    )
    return with_stance(with_emotions(with_readability(posts_with_style))).drop(
        "_style", "stance_counts"
    )


def sentence_metrics(posts: DataFrame) -> DataFrame:
    """Compute sentence length and reading ease from raw bodies, which keep sentence boundaries."""
    counts = language.readability_counts(raw_text(posts, "selftext"))
    n_sentences = col("counts.sentences")
    n_words = col("counts.words")
    return posts.select("id", counts.alias("counts")).select(
        "id",
        n_sentences.alias("n_sentences"),
        n_words.alias("n_words"),
        coalesce(try_divide(n_words, n_sentences), lit(0.0)).alias(
            "avg_sentence_length"
        ),
        language.flesch_reading_ease(
            n_words, n_sentences, col("counts.syllables")
        ).alias("readability_score"),
    )
