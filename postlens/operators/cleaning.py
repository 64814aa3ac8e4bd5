"""Text preprocessing: convert raw titles and bodies into the cleaned text used downstream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, array_remove, coalesce, col, concat, lit

from postlens.functions import text
from postlens.operators.rewriting import TextRewriter
from postlens.sources.words import WordLookups

TEXT_FIELDS = ("title", "selftext")
CLEANING_LOOKUPS = ("emoji", "long_forms", "base_forms")


def build_emoji_rewriter(words: WordLookups) -> TextRewriter:
    """Build a rewriter that replaces emoji (exact code point match) with space-padded names."""
    return TextRewriter(
        words.emoji, replacement=lambda name: concat(lit(" "), name, lit(" "))
    )


def build_contraction_rewriter(words: WordLookups) -> TextRewriter:
    """Build a rewriter that expands known contractions, matching whole words only."""
    return TextRewriter(
        words.long_forms,
        variants=text.spellings,
        key=text.as_short_form,
        word=text.WORD_CHARACTER,
    )


def raw_text(posts: DataFrame, field: str) -> Column:
    """Return a text field as a string, or '' if the value is null or the column is missing."""
    if field not in posts.columns:
        return lit("")
    return coalesce(col(field).cast("string"), lit(""))


def rewrite_posts(posts: DataFrame, rewriter: TextRewriter) -> DataFrame:
    """Return each post's rewritten `title_text` and `body_text`, and the replacement count."""
    df, results = rewriter.apply(
        posts, {field: raw_text(posts, field) for field in TEXT_FIELDS}
    )
    title, body = results.values()
    return df.select(
        "id",
        title.text.alias("title_text"),
        body.text.alias("body_text"),
        (title.n_replaced + body.n_replaced).alias("n_replaced"),
    )


def with_cleaned_text(
    posts: DataFrame, words: WordLookups, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Add `processed_<field>` for each text field: lowercase lemmas joined by single spaces.

    Emoji are replaced with their names and contractions are expanded; URLs, punctuation, digits
    and stop words are removed. The result is never null.
    """
    words.preload(*CLEANING_LOOKUPS)
    text_cols = {f"processed_{field}": raw_text(posts, field) for field in fields}
    for rewriter in (build_emoji_rewriter(words), build_contraction_rewriter(words)):
        posts, results = rewriter.apply(posts, text_cols)
        text_cols = {name: result.text for name, result in results.items()}
    return words.base_forms.apply(
        posts,
        text_cols,
        split=text.bare_words,
        each=lambda word, lemma: coalesce(lemma, word),
        combine=lambda _, lemmas: array_join(array_remove(lemmas, ""), " "),
    )
