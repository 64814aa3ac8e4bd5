"""Token counts: the corpus dictionary, bags of words, and words with the most sentiment impact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    asc,
    col,
    collect_list,
    concat,
    count,
    inline_outer,
    lit,
    sort_array,
    struct,
    when,
)

from postlens.functions.arrays import explode_computed, count_elements
from postlens.functions.text import tokens
from postlens.operators.groups import join_group_values, top_n_per_group
from postlens.operators.ordering import with_row_number
from postlens.session import checkpoint
from postlens.sources.words import WordLookups

INFLUENTIAL_WORDS = 10


def post_tokens() -> Column:
    """Concatenate the cleaned tokens of a post's title and body."""
    return concat(tokens("processed_title"), tokens("processed_selftext"))


def distinct_tokens(cleaned_df: DataFrame) -> DataFrame:
    """Return each distinct `token` across all post bodies."""
    return explode_computed(
        cleaned_df, tokens("processed_selftext"), "token", keep=[]
    ).distinct()


def token_bags(cleaned_df: DataFrame) -> DataFrame:
    """Return each post's `id` and `bag` of body token counts, computed without a shuffle."""
    return cleaned_df.select(
        "id", count_elements(tokens("processed_selftext")).alias("bag")
    )


def token_dictionary(bags_df: DataFrame) -> DataFrame:
    """Build a dictionary from `token_bags` output, with frequencies and 0-based ids in token order."""
    frequencies_df = (
        _token_counts(bags_df)
        .groupBy("token")
        .agg(
            count("*").alias("n_documents"),
            F.sum("n_occurrences").alias("n_occurrences"),
        )
    )
    numbered_df = with_row_number(
        checkpoint(frequencies_df), [], [col("token")], "place"
    )
    return numbered_df.selectExpr(
        "token", "place - 1 AS token_id", "n_documents", "n_occurrences"
    )


def bag_of_words(cleaned_df: DataFrame) -> DataFrame:
    """Return one row per post and body token, with its id in a dictionary built from all bodies."""
    bags_df = checkpoint(token_bags(cleaned_df))
    token_ids_df = token_dictionary(bags_df).drop("n_occurrences")
    return join_group_values(
        _token_counts(bags_df), token_ids_df, ["token"], size="n_documents"
    ).select("id", "token", "token_id", "n_occurrences")


def encode_with_dictionary(
    cleaned_df: DataFrame, dictionary_df: DataFrame
) -> DataFrame:
    """Encode each body as a `bag` using a frozen dictionary, and count out-of-vocabulary tokens."""
    # Keep an empty body as one row with the token '', which is never in a dictionary.
    counts_df = (
        checkpoint(token_bags(cleaned_df))
        .select("id", inline_outer("bag").alias("token", "n_occurrences"))
        .fillna({"token": "", "n_occurrences": 0})
    )
    known_tokens_df = dictionary_df.select("token", lit(True).alias("is_known"))
    token_stats_df = (
        counts_df.groupBy("token").count().join(known_tokens_df, "token", "left")
    )
    is_known = col("is_known")
    n_occurrences = col("n_occurrences")
    entry = when(is_known, struct("token", n_occurrences))
    return (
        join_group_values(counts_df, token_stats_df, ["token"], size="count")
        .groupBy("id")
        .agg(
            F.sum(n_occurrences).cast("int").alias("n_tokens"),
            F.sum(when(is_known, 0).otherwise(n_occurrences))
            .cast("int")
            .alias("n_unseen"),
            sort_array(collect_list(entry)).alias("bag"),
        )
    )


def influential_words(
    cleaned_df: DataFrame, words: WordLookups, limit: int = INFLUENTIAL_WORDS
) -> DataFrame:
    """Return the top words per community and `direction` by absolute impact (count times polarity)."""
    rated_df = words.polarities.apply(
        cleaned_df,
        {"rated": post_tokens()},
        each=lambda token, polarity: when(
            polarity.isNotNull(),
            struct(token.alias("token"), polarity.alias("polarity")),
        ),
        combine=lambda _, matches: array_compact(matches),
    )
    impacts_df = (
        explode_computed(rated_df, col("rated"), "word", keep=["community"])
        .groupBy("community", "word.token", "word.polarity")
        .agg(count("*").alias("n_occurrences"))
        .withColumn("impact", col("n_occurrences") * col("polarity"))
        .withColumn(
            "direction", when(col("impact") > 0, "positive").otherwise("negative")
        )
    )
    order_by = [F.abs("impact").desc(), asc("token")]
    return top_n_per_group(
        impacts_df, ["community", "direction"], order_by, limit, "word_rank"
    ).select("community", "direction", "word_rank", "token", "n_occurrences", "impact")


def _token_counts(bags_df: DataFrame) -> DataFrame:
    entries_df = explode_computed(bags_df, col("bag"), "entry", keep=["id"])
    return entries_df.selectExpr(
        "id", "entry.item AS token", "entry.count AS n_occurrences"
    )
