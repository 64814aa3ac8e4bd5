"""Batch queries that load the archive and apply its feeds. Tables are written under `output`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import crawls
from postlens.operators.posts import change_history, normalize
from postlens.operators.sentiment import score_posts
from postlens.plans import ingest
from postlens.plans.refresh import DailySummary, PostStore, ScoreStore
from postlens.queries.inputs import resolve_output_folder
from postlens.sources.listings import parse_listing_records
from postlens.sources.tables import InputTables


def normalize_posts(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Load the raw archive into the normalized post table used for analysis."""
    return ingest.load_archive(
        InputTables(spark, data), resolve_output_folder(spark, output)
    )


def ingest_listing_pages(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Parse raw listing pages into the post table and quarantine invalid records."""
    return ingest.ingest_listings(
        InputTables(spark, data), resolve_output_folder(spark, output)
    )


def crawl_status(spark: SparkSession, data: str) -> DataFrame:
    """Report each crawl's status, what it collected and its first failure."""
    records = parse_listing_records(InputTables(spark, data).texts("listing_pages"))
    return crawls.crawl_status(crawls.annotate_crawl_records(records))


def crawl_metrics(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Compute the six summary metrics for each crawl, over its posts in arrival order."""
    return ingest.compute_crawl_metrics(
        InputTables(spark, data), resolve_output_folder(spark, output)
    )


def merge_post_fetches(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Upsert each post's latest fetch into the stored post table and return the table."""
    tables = InputTables(spark, data)
    post_store = PostStore(spark, f"{resolve_output_folder(spark, output)}/posts")
    if post_store.table.is_new():
        post_store.load(tables.read("posts"))
    post_store.apply(tables.read("post_fetches"))
    return (
        post_store.table.read()
        .withColumnRenamed("fetched_at", "last_fetched_at")
        .drop("fetch_id")
    )


def refresh_scored_posts(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored sentiment table, scoring only new and edited posts."""
    tables = InputTables(spark, data)
    score_store = _open_score_store(tables, resolve_output_folder(spark, output))
    score_store.apply(tables.read("post_fetches"))
    return score_store.table.read().select(
        "id",
        "community",
        "score",
        "combined_sentiment",
        "previous_sentiment",
        "refresh_action",
    )


def refresh_daily_summary(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored daily summary, recomputing only the days affected by fetches."""
    tables = InputTables(spark, data)
    output_dir = resolve_output_folder(spark, output)
    score_store = _open_score_store(tables, output_dir)
    summary = DailySummary(spark, f"{output_dir}/daily_summary", score_store)
    summary.refresh()
    score_store.apply(tables.read("post_fetches"))
    summary.refresh()
    return summary.table.read()


def post_change_history(spark: SparkSession, data: str) -> DataFrame:
    """Track each post's edits and its changes in score, comments and sentiment between fetches."""
    tables = InputTables(spark, data)
    return change_history(
        score_posts(normalize(tables.texts("post_fetches")), tables.words)
    )


def _open_score_store(tables: InputTables, output_dir: str) -> ScoreStore:
    score_store = ScoreStore(tables.spark, f"{output_dir}/scores", tables.words)
    if score_store.table.is_new():
        score_store.load(tables.texts("posts"))
    return score_store
