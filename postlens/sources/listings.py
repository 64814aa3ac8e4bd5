"""Parse raw listing pages: the paginated JSON responses listing a community's top posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    lit,
    posexplode_outer,
    transform,
    when,
)

from postlens.functions.json_text import parse_strictly
from postlens.operators.posts import get_latest_versions, normalize
from postlens.sources import schemas

HTTP_OK = 200
PAGE_COLUMNS = ("page_id", "crawl_id", "community", "page_no", "fetched_at")
RECORD_KEY = ("page_id", "child_no")
QUARANTINE_SCHEMA = (
    "page_id bigint, child_no int, crawl_id bigint, community string, fetched_at timestamp_ntz, "
    "reason string"
)

_CHILD_SCHEMA = f"struct<data: struct<id string, {schemas.POST_FIELDS}>>"


def parse_listing_records(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per child, with page columns, 1-based `child_no` and post fields.

    A page without children still produces one row, with `child_no` 0. `page_error` holds the
    failure reason and is null for valid pages. `is_post` flags the children that are valid posts.
    """
    status = col("http_status")
    children = when(status == HTTP_OK, _parse_children(col("payload")))
    error = (
        when(status.isNull(), "timeout")
        .when(status != HTTP_OK, concat(lit("http_"), status))
        .when(col("children").isNull(), "bad_payload")
    )
    exploded_children = posexplode_outer("children").alias("place", "child")
    records = (
        pages.withColumn("children", children)
        .select(*PAGE_COLUMNS, error.alias("page_error"), "children")
        .select(*PAGE_COLUMNS, "page_error", exploded_children)
        .select(
            *PAGE_COLUMNS,
            "page_error",
            coalesce(col("place") + 1, lit(0)).alias("child_no"),
            "child.data.*",
        )
    )
    is_post = col("id").isNotNull() & col("created_utc").isNotNull()
    return normalize(records.withColumn("is_post", is_post))


def get_quarantined_records(records: DataFrame) -> DataFrame:
    """Return failed pages and invalid children from `parse_listing_records`, with a `reason`."""
    child_error = when(col("id").isNull(), "missing_id").otherwise(
        "missing_created_utc"
    )
    reason = coalesce(
        "page_error", when((col("child_no") > 0) & ~col("is_post"), child_error)
    )
    rejected_df = records.withColumn("reason", reason).filter(col("reason").isNotNull())
    return rejected_df.select(schemas.column_names(QUARANTINE_SCHEMA)).distinct()


def get_latest_listed_posts(records: DataFrame) -> DataFrame:
    """Build the post table from the most recently listed version of each post."""
    columns = schemas.column_names(schemas.POST_SCHEMA)
    order_by = ["fetched_at", *RECORD_KEY]
    return get_latest_versions(
        records.filter("is_post").select(*columns, *order_by), order_by
    ).select(columns)


def _parse_children(payload: Column) -> Column:
    """Parse a page's children; return null unless the payload is valid JSON with a children array."""

    def parse_children_as(child_type: str) -> Column:
        page = parse_strictly(
            payload, f"struct<data: struct<children: array<{child_type}>>>"
        )
        return page["data"]["children"]

    # One malformed child fails the typed parse, so fall back to per-child parsing to keep the page.
    parsed_per_child = transform(
        parse_children_as("string"), lambda child: from_json(child, _CHILD_SCHEMA)
    )
    return coalesce(parse_children_as(_CHILD_SCHEMA), parsed_per_child)
