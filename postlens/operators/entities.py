"""Named entity extraction and entity-level aggregations over archived posts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    avg,
    coalesce,
    col,
    concat,
    count,
    desc,
    format_string,
    lit,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    stddev_samp,
    transform,
)

from postlens.functions.arrays import explode_computed, count_elements
from postlens.functions.entities import (
    select_leftmost_longest,
    extract_numeric_entities,
    phrase_candidates,
)
from postlens.functions.text import tokens
from postlens.functions.times import week_start
from postlens.operators.cleaning import TEXT_FIELDS, raw_text
from postlens.operators.groups import top_n_per_group
from postlens.operators.ordering import with_row_number
from postlens.operators.trends import previous_week_value
from postlens.session import checkpoint
from postlens.sources.words import WordLookups

ENTITY_COLUMNS = {"title": "title_entities", "selftext": "text_entities"}
TOP_ENTITIES = 10


def with_entities(
    cleaned_posts: DataFrame, words: WordLookups, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Add `title_entities` and `text_entities`: the gazetteer matches in the cleaned text.

    Only tokens that start a known name are expanded into candidate phrases for a second lookup.
    """
    words.preload("name_lengths", "name_labels")
    text_cols = {ENTITY_COLUMNS[field]: col(f"processed_{field}") for field in fields}
    return words.name_labels.apply(
        words.name_lengths.apply(
            cleaned_posts, text_cols, split=tokens, combine=phrase_candidates
        ),
        {name: col(name) for name in text_cols},
        key=lambda candidate: candidate["entity"],
        each=lambda candidate, label: candidate.withField("entity_label", label),
        combine=lambda _, labelled: select_leftmost_longest(labelled),
    )


def entity_spans(tagged_posts: DataFrame) -> DataFrame:
    """Return one row per match from `with_entities`, with its text field and character span."""
    return _explode_spans(
        tagged_posts, {field: col(name) for field, name in ENTITY_COLUMNS.items()}
    )


def numeric_spans(posts: DataFrame) -> DataFrame:
    """Return one row per date, money amount, percentage or number in raw titles and bodies."""
    return _explode_spans(
        posts,
        {
            field: extract_numeric_entities(raw_text(posts, field))
            for field in TEXT_FIELDS
        },
    )


def named_entities() -> Column:
    """The distinct names in a post's title and body, in order."""
    return sort_array(array_distinct(concat(*ENTITY_COLUMNS.values())["entity"]))


def entity_frequencies(tagged_posts: DataFrame) -> DataFrame:
    """Count mentions and posts per entity, and rank entities by mention count."""
    entity_key = format_string("%s (%s)", "entity", "entity_label").alias("entity_key")
    counts = checkpoint(
        _mentions_per_post(tagged_posts, [])
        .groupBy("entity", "entity_label")
        .agg(F.sum("n_mentions").alias("n_mentions"), count("*").alias("n_posts"))
        .select(entity_key, "n_mentions", "n_posts")
    )
    return with_row_number(
        counts, [], [-col("n_mentions"), col("entity_key")], "frequency_rank"
    )


def top_entities(tagged_posts: DataFrame, limit: int = TOP_ENTITIES) -> DataFrame:
    """Return the `limit` most frequently mentioned entities in post bodies."""
    order = [desc("n_mentions"), asc("entity")]
    return (
        explode_computed(tagged_posts, col("text_entities.entity"), "entity", keep=[])
        .groupBy("entity")
        .agg(count("*").alias("n_mentions"))
        .orderBy(*order)
        .limit(limit)
        .select(row_number().over(Window.orderBy(*order)).alias("entity_rank"), "*")
    )


def entity_sentiment(analyzed_posts: DataFrame) -> DataFrame:
    """Aggregate the sentiment and score of the posts that mention each entity, per community."""
    return (
        _mentions_per_post(analyzed_posts, ["community", "combined_sentiment", "score"])
        .groupBy("community", "entity", "entity_label")
        .agg(
            F.sum("n_mentions").alias("n_mentions"),
            count("*").alias("n_posts"),
            avg("combined_sentiment").alias("sentiment_mean"),
            stddev_samp("combined_sentiment").alias("sentiment_std"),
            coalesce(F.sum("score"), lit(0)).alias("total_score"),
        )
    )


def entity_pairs(analyzed_posts: DataFrame) -> DataFrame:
    """Return the post count, community count and mean sentiment of co-occurring entity pairs.

    Pairs are generated within each row from the post's distinct entities, so the work is bounded
    by the length of one text and avoids a self-join that would be skewed by popular entities.
    """
    keep_cols = ["community", "combined_sentiment"]
    post_entities = analyzed_posts.select(*keep_cols, named_entities().alias("names"))
    exploded = post_entities.select(
        "*", posexplode_outer("names").alias("place", "entity_a")
    )
    remaining_names = F.slice("names", col("place") + 2, size("names"))
    return (
        explode_computed(
            exploded, remaining_names, "entity_b", keep=[*keep_cols, "entity_a"]
        )
        .groupBy("entity_a", "entity_b", "community")
        .agg(
            count("*").alias("n_posts"), F.sum("combined_sentiment").alias("sentiment")
        )
        .groupBy("entity_a", "entity_b")
        .agg(
            F.sum("n_posts").alias("n_posts"),
            count("*").alias("n_communities"),
            (F.sum("sentiment") / F.sum("n_posts")).alias("sentiment_mean"),
        )
    )


def trending_entities(tagged_posts: DataFrame, limit: int = TOP_ENTITIES) -> DataFrame:
    """Return each week's top entities by week-over-week increase in post count."""
    posts_with_week = tagged_posts.withColumn(
        "week_start", week_start(col("created_utc"))
    )
    previous_count = coalesce(previous_week_value(col("n_posts"), ["entity"]), lit(0))
    rising_entities = (
        explode_computed(
            posts_with_week, named_entities(), "entity", keep=["week_start"]
        )
        .groupBy("entity", "week_start")
        .agg(count("*").alias("n_posts"))
        .withColumn("previous_posts", previous_count)
        .withColumn("rise", col("n_posts") - col("previous_posts"))
        .filter(col("rise") > 0)
    )
    order = [desc("rise"), asc("entity")]
    return top_n_per_group(
        rising_entities, ["week_start"], order, limit, "trend_rank"
    ).select("week_start", "trend_rank", "entity", "n_posts", "previous_posts", "rise")


def _explode_spans(posts: DataFrame, spans_by_field: Mapping[str, Column]) -> DataFrame:
    def tag_spans(field: str) -> Column:
        return transform(
            spans_by_field[field], lambda span: span.withField("text_field", lit(field))
        )

    spans = explode_computed(
        posts, concat(*map(tag_spans, spans_by_field)), "found", keep=["id"]
    )
    span_fields = ("text_field", "start_char", "end_char", "entity", "entity_label")
    return spans.select("id", *(f"found.{name}" for name in span_fields))


def _mentions_per_post(tagged_posts: DataFrame, keep_cols: list[str]) -> DataFrame:
    """Return one row per post and entity, with `n_mentions` counted without a shuffle."""
    matches = transform(
        concat(*ENTITY_COLUMNS.values()),
        lambda span: span.dropFields("start_char", "end_char"),
    )
    mention_counts = explode_computed(
        tagged_posts, count_elements(matches), "tally", keep_cols
    )
    return mention_counts.select(
        *keep_cols, "tally.item.*", col("tally.count").alias("n_mentions")
    )
