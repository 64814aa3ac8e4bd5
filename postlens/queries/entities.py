"""Queries that extract and aggregate named entities and numeric expressions in posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.ml import tagger
from postlens.operators import entities
from postlens.queries import inputs
from postlens.sources.tables import InputTables


def post_entities(spark: SparkSession, data: str) -> DataFrame:
    """Extract known entities from cleaned titles and bodies, with labels and character spans."""
    return entities.entity_spans(_load_tagged_posts(InputTables(spark, data)))


def pretrained_entity_tagging(spark: SparkSession, data: str) -> DataFrame:
    """Tag entities (known or not) and parts of speech in cleaned text with the pretrained model."""
    tables = InputTables(spark, data)
    model = tagger.Tagger(tables.read("tagger_weights"))
    tagged_df = tagger.with_tagged_entities(inputs.load_cleaned_posts(tables), model)
    return tagger.with_word_classes(tagged_df, model).select(
        "id", "title_pos", "text_pos", "title_entities", "text_entities"
    )


def pattern_entities(spark: SparkSession, data: str) -> DataFrame:
    """Extract dates, money, percentages and numbers from raw text, since cleaning removes them."""
    return entities.numeric_spans(InputTables(spark, data).texts("posts"))


def entity_frequencies(spark: SparkSession, data: str) -> DataFrame:
    """Rank all mentioned entities by their frequency in the archive."""
    return entities.entity_frequencies(_load_tagged_posts(InputTables(spark, data)))


def top_entities(spark: SparkSession, data: str) -> DataFrame:
    """Return the ten most frequently mentioned entities in post bodies."""
    tables = InputTables(spark, data)
    tagged_df = entities.with_entities(
        inputs.load_cleaned_bodies(tables), tables.words, ["selftext"]
    )
    return entities.top_entities(tagged_df)


def entity_sentiment(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate sentiment by community and mentioned entity."""
    return entities.entity_sentiment(
        _load_tagged_scored_posts(InputTables(spark, data))
    )


def entity_pairs(spark: SparkSession, data: str) -> DataFrame:
    """Return entity pairs that co-occur in posts, with their prevalence and sentiment."""
    return entities.entity_pairs(_load_tagged_scored_posts(InputTables(spark, data)))


def trending_entities(spark: SparkSession, data: str) -> DataFrame:
    """Return each week's top ten entities by week-over-week increase in post count."""
    return entities.trending_entities(_load_tagged_posts(InputTables(spark, data)))


def _load_tagged_posts(tables: InputTables) -> DataFrame:
    return entities.with_entities(inputs.load_cleaned_posts(tables), tables.words)


def _load_tagged_scored_posts(tables: InputTables) -> DataFrame:
    return entities.with_entities(inputs.load_scored_posts(tables), tables.words)
