"""Jobs that ingest raw inputs into tables and quarantine invalid records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postlens.operators import crawls
from postlens.operators.posts import normalize
from postlens.operators.sentiment import score_posts
from postlens.session import checkpoint
from postlens.sources import listings
from postlens.sources.files import FileDataset, read_post_folders, store
from postlens.sources.tables import InputTables


def load_archive(tables: InputTables, output_dir: str) -> DataFrame:
    """Write the normalized archive to the `posts` table in `output_dir` and return it."""
    tables.check_posts()
    return store(normalize(tables.read("posts")), output_dir, "posts")


def ingest_sources(
    spark: SparkSession, sources: Sequence[FileDataset], output_dir: str
) -> DataFrame:
    """Union the posts of all readable sources and write a `source_report` table to `output_dir`."""
    posts_df, report_df = read_post_folders(spark, sources)
    store(report_df, output_dir, "source_report")
    return posts_df


def ingest_listings(tables: InputTables, output_dir: str) -> DataFrame:
    """Parse listings into the `posts` and `quarantine` tables in `output_dir` and return the posts."""
    records_df = checkpoint(
        listings.parse_listing_records(tables.texts("listing_pages"))
    )
    store(listings.get_quarantined_records(records_df), output_dir, "quarantine")
    return store(listings.get_latest_listed_posts(records_df), output_dir, "posts")


def compute_crawl_metrics(tables: InputTables, output_dir: str) -> DataFrame:
    """Return metrics for every crawl, and write crawls that hit a failed page to `failed_crawls`."""
    records_df = listings.parse_listing_records(tables.texts("listing_pages"))
    annotated_df = crawls.annotate_crawl_records(
        records_df, ["title", "selftext", "score", "comments"]
    )
    failed_df = crawls.crawl_status(annotated_df.filter(col("failure").isNotNull()))
    store(failed_df, output_dir, "failed_crawls")
    return crawls.crawl_metrics(
        score_posts(annotated_df.filter("is_collected"), tables.words)
    )
