"""Shared query inputs: the post archive at each stage of preprocessing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators.cleaning import CLEANING_LOOKUPS, with_cleaned_text
from postlens.operators.language import with_language_metrics
from postlens.operators.posts import get_new_posts, normalize
from postlens.operators.sentiment import score_posts
from postlens.session import make_temp_path
from postlens.sources.tables import InputTables


def posts(tables: InputTables) -> DataFrame:
    """Return the normalized archive."""
    return normalize(tables.texts("posts"))


def load_new_posts(tables: InputTables) -> DataFrame:
    """Return the normalized latest fetch of each post that is not in the archive."""
    return normalize(get_new_posts(tables.read("post_fetches"), tables.read("posts")))


def load_cleaned_posts(tables: InputTables) -> DataFrame:
    """Return the archive with cleaned titles and bodies."""
    return with_cleaned_text(posts(tables), tables.words)


def load_cleaned_bodies(
    tables: InputTables, source: DataFrame | None = None
) -> DataFrame:
    """Return `source` (default: the archive) with cleaned bodies."""
    source = posts(tables) if source is None else source
    return with_cleaned_text(source, tables.words, ["selftext"])


def load_scored_posts(tables: InputTables) -> DataFrame:
    """Return the archive with cleaned text and sentiment scores."""
    return score_posts(posts(tables), tables.words)


def load_posts_with_metrics(tables: InputTables) -> DataFrame:
    """Return the archive with cleaned text, sentiment scores and language metrics."""
    tables.words.preload(*CLEANING_LOOKUPS, "ratings", "traits")
    return with_language_metrics(load_scored_posts(tables), tables.words)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if set, otherwise a new temporary path in the checkpoint directory."""
    return output or make_temp_path(spark, "output")
