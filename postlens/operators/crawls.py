"""Status and metrics of paginated listing crawls, each treated as ending at its first failure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, struct, when

from postlens.operators.groups import join_group_values
from postlens.operators.metrics import group_metrics
from postlens.operators.ordering import with_row_number
from postlens.session import checkpoint

CRAWL_KEYS = ("crawl_id", "community")
COLLECTION_ORDER = ("page_no", "page_id", "child_no")
MEASURES = ("combined_sentiment", "score", "comments")


def annotate_crawl_records(
    records: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate listing records and add their crawl's first `failure` and `is_collected`.

    A post is collected if it was listed before that failure. `extra_cols` are passed through.
    """
    columns = [
        *CRAWL_KEYS,
        *COLLECTION_ORDER,
        "page_error",
        "is_post",
        "id",
        *extra_cols,
    ]
    deduplicated = checkpoint(records.select(columns).distinct())
    page = struct("page_no", "page_id", "page_error")
    crawls = deduplicated.groupBy(*CRAWL_KEYS).agg(
        F.count("*").alias("n_records"),
        F.min(when(col("page_error").isNotNull(), page)).alias("failure"),
    )
    is_before_failure = col("failure").isNull() | (page < col("failure"))
    annotated = join_group_values(deduplicated, crawls, CRAWL_KEYS, size="n_records")
    return annotated.withColumn("is_collected", col("is_post") & is_before_failure)


def crawl_status(annotated_records: DataFrame) -> DataFrame:
    """Return each crawl's page and post counts, status, and first failed page with its error."""
    collected_id = when(col("is_collected"), col("id"))
    status = (
        when(col("error").isNull(), "ok")
        .when(col("n_posts") > 0, "partial")
        .otherwise("failed")
    )
    counts = {
        "n_pages": count_if(col("child_no") <= 1),
        "n_posts": F.count(collected_id),
        "n_distinct_posts": count_distinct(collected_id),
    }
    return (
        annotated_records.groupBy(
            *CRAWL_KEYS,
            col("failure.page_no").alias("failed_page_no"),
            col("failure.page_error").alias("error"),
        )
        .agg(*(count.alias(name) for name, count in counts.items()))
        .select(*CRAWL_KEYS, *counts, status.alias("status"), "failed_page_no", "error")
    )


def crawl_metrics(scored_posts: DataFrame) -> DataFrame:
    """Compute statistics of each crawl's collected posts, with volatility in collection order."""
    projected = checkpoint(
        scored_posts.select(*CRAWL_KEYS, *COLLECTION_ORDER, "id", *MEASURES)
    )
    order = [col(name) for name in COLLECTION_ORDER]
    return group_metrics(
        with_row_number(projected, CRAWL_KEYS, order, "post_rank"), CRAWL_KEYS
    )
