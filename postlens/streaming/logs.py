"""Streaming jobs that count each record exactly once: append-only tables and windowed aggregates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    floor,
    sequence,
)

from postlens.functions.arrays import explode_computed
from postlens.functions.language import EMOTIONS
from postlens.functions.times import epoch_hour, from_epoch_hour
from postlens.operators.cleaning import with_cleaned_text
from postlens.operators.entities import named_entities, with_entities
from postlens.operators.language import with_emotions, with_stance
from postlens.operators.sentiment import score_posts
from postlens.session import checkpoint
from postlens.sources import listings, schemas
from postlens.sources.snapshots import SnapshotTable
from postlens.sources.tables import InputTables

LISTED_POSTS_SCHEMA = (
    f"page_id bigint, child_no int, crawl_id bigint, {schemas.POST_SCHEMA}"
)
FETCH_SENTIMENT_SCHEMA = (
    "fetch_id bigint, id string, community string, fetched_at timestamp_ntz, "
    "combined_sentiment double"
)
FETCH_SCORES_SCHEMA = ", ".join(
    [FETCH_SENTIMENT_SCHEMA, *(f"{name} int" for name in EMOTIONS), "stance string"]
)
HOURLY_SENTIMENT_SCHEMA = (
    "community string, window_start timestamp_ntz, n_fetches bigint, sentiment_mean double, "
    "sentiment_min double, sentiment_max double"
)
MENTIONS_SCHEMA = "slot bigint, entity string, id string, community string"
MENTION_WINDOWS_SCHEMA = (
    "window_start timestamp_ntz, entity string, n_posts bigint, n_communities bigint"
)

# Mentions are aggregated over a 24-hour window that slides every six hours.
SLOT_HOURS = 6
SLOTS_PER_WINDOW = 4

_FETCH_TEXT_COLUMNS = ["fetch_id", "id", "community", "fetched_at", "title", "selftext"]


class ListingIngest:
    """Appends posts from incoming listing pages to `posts` and invalid records to `quarantine`."""

    feed = "listing_pages"

    def __init__(self, tables: InputTables, output: str):
        spark = tables.spark
        fetch_hour = epoch_hour(col("fetched_at"))
        posts_schema = f"{LISTED_POSTS_SCHEMA}, fetched_at timestamp_ntz"
        self.posts = SnapshotTable(spark, f"{output}/posts", posts_schema, fetch_hour)
        self.quarantine = SnapshotTable(
            spark, f"{output}/quarantine", listings.QUARANTINE_SCHEMA, fetch_hour
        )

    def process(self, batch_df: DataFrame) -> None:
        records = checkpoint(listings.parse_listing_records(batch_df))
        self.posts.insert_new(records.filter("is_post"), listings.RECORD_KEY)
        self.quarantine.insert_new(
            listings.get_quarantined_records(records), listings.RECORD_KEY
        )

    def result(self) -> DataFrame:
        return self.posts.read().drop("fetched_at")


class FetchScores:
    """Appends the sentiment, emotions and stance of each incoming fetch to `scores`."""

    feed = "post_fetches"

    def __init__(self, tables: InputTables, output: str):
        spark = tables.spark
        fetch_hour = epoch_hour(col("fetched_at"))
        self.scores = SnapshotTable(
            spark, f"{output}/scores", FETCH_SCORES_SCHEMA, fetch_hour
        )
        self._words = tables.words

    def process(self, batch_df: DataFrame) -> None:
        self.scores.insert_new(
            batch_df.select(_FETCH_TEXT_COLUMNS), ["fetch_id"], self._score
        )

    def result(self) -> DataFrame:
        return self.scores.read()

    def _score(self, fetches: DataFrame) -> DataFrame:
        scored_df = with_stance(with_emotions(score_posts(fetches, self._words)))
        return scored_df.select("*", "emotion_scores.*")


class HourlySentiment:
    """Maintains hourly sentiment per community in `hours`; late data updates its original window."""

    feed = "post_fetches"

    def __init__(self, tables: InputTables, output: str):
        spark = tables.spark
        fetch_hour = epoch_hour(col("fetched_at"))
        window_hour = epoch_hour(col("window_start"))
        self.fetches = SnapshotTable(
            spark, f"{output}/fetches", FETCH_SENTIMENT_SCHEMA, fetch_hour
        )
        self.hours = SnapshotTable(
            spark, f"{output}/hours", HOURLY_SENTIMENT_SCHEMA, window_hour
        )
        self._words = tables.words

    def process(self, batch_df: DataFrame) -> None:
        score_fn = partial(score_posts, words=self._words)
        self.fetches.insert_new(
            batch_df.select(_FETCH_TEXT_COLUMNS), ["fetch_id"], score_fn
        )
        self.hours.refresh_from(self.fetches, _aggregate_hourly_sentiment)

    def result(self) -> DataFrame:
        return self.hours.read()


class EntityMentions:
    """Maintains per-entity post and community counts over a 24-hour sliding window in `windows`."""

    feed = "post_fetches"

    def __init__(self, tables: InputTables, output: str):
        spark = tables.spark
        first_slot = floor(epoch_hour(col("window_start")) / SLOT_HOURS)
        self.mentions = SnapshotTable(
            spark, f"{output}/mentions", MENTIONS_SCHEMA, col("slot")
        )
        self.windows = SnapshotTable(
            spark, f"{output}/windows", MENTION_WINDOWS_SCHEMA, first_slot
        )
        self._words = tables.words

    def process(self, batch_df: DataFrame) -> None:
        slotted_df = batch_df.withColumn(
            "slot", floor(epoch_hour(col("fetched_at")) / SLOT_HOURS)
        )
        tagged_df = with_entities(
            with_cleaned_text(slotted_df, self._words), self._words
        )
        mentions = explode_computed(
            tagged_df, named_entities(), "entity", ["slot", "id", "community"]
        )
        self.mentions.insert_new(mentions, self.mentions.columns)
        self.windows.refresh_from(self.mentions, _count_mentions, span=SLOTS_PER_WINDOW)

    def result(self) -> DataFrame:
        return self.windows.read()


def _aggregate_hourly_sentiment(fetches: DataFrame) -> DataFrame:
    window_start = from_epoch_hour(epoch_hour(col("fetched_at"))).alias("window_start")
    return fetches.groupBy("community", window_start).agg(
        count("*").alias("n_fetches"),
        avg("combined_sentiment").alias("sentiment_mean"),
        F.min("combined_sentiment").alias("sentiment_min"),
        F.max("combined_sentiment").alias("sentiment_max"),
    )


def _count_mentions(mentions: DataFrame) -> DataFrame:
    first_slots = sequence(col("slot") - (SLOTS_PER_WINDOW - 1), col("slot"))
    return (
        mentions.withColumn("first_slot", explode(first_slots))
        .groupBy(
            from_epoch_hour(col("first_slot") * SLOT_HOURS).alias("window_start"),
            "entity",
        )
        .agg(
            count_distinct("id").alias("n_posts"),
            count_distinct("community").alias("n_communities"),
        )
    )
