"""Incremental community statistics that avoid re-ranking unchanged posts.

A community's ranking is stored in small blocks. Each block holds its posts, copies of the preceding
few posts (the overlap, `lead_in`), and a `summary` of partial aggregates. When a post changes rank,
only the blocks around its old and new positions are rebuilt, and their summaries are replaced.

Summaries store central moments, which merge without catastrophic cancellation. Subtracting from
running sums would accumulate rounding errors from replaced versions, and could not retract a minimum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    inline,
    kurtosis,
    lit,
    sequence,
    skewness,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from postlens.operators.groups import broadcast_if_small, join_group_values
from postlens.operators.metrics import (
    ENGAGEMENT_WEIGHT,
    EPSILON,
    ROLLING_LOOKBACK,
    ranking_order,
    rolling_std,
    min_max_scale,
    with_post_rank,
)
from postlens.operators.ordering import with_running_total, with_trailing_window
from postlens.operators.posts import get_latest_versions
from postlens.session import checkpoint

# An update rebuilds about four blocks, and finding them sorts one key per block in the community.
# Smaller blocks make the rebuild cheaper but the sort more expensive.
BLOCK_POSTS = 8

POST_FIELDS = {
    "id": "string",
    "score": "bigint",
    "combined_sentiment": "double",
    "comments": "bigint",
    "fetched_at": "timestamp_ntz",
    "fetch_id": "bigint",
}
_OVERLAP_FIELDS = {
    name: POST_FIELDS[name] for name in ("id", "score", "combined_sentiment")
}
_ENGAGEMENT_COLUMNS = ("comments", "score")
_SUMMARY_FIELDS = dict.fromkeys(
    [
        *(
            "mean",
            "second",
            "third",
            "fourth",
            "least",
            "most",
            "n_rolled",
            "rolled",
            "n_complete",
        ),
        *(
            f"{agg}_{name}"
            for name in _ENGAGEMENT_COLUMNS
            for agg in ("sum", "min", "max")
        ),
    ],
    "double",
)
# Source priority for deduplication: of two rows with the same id, the higher value wins.
_COPIED, _STORED, _ARRIVED = range(3)


def _struct_ddl(fields: dict[str, str]) -> str:
    return f"struct<{','.join(map(':'.join, fields.items()))}>"


# A block is keyed by the `id` and `score` of its first post.
RANK_BLOCK_SCHEMA = (
    f"id string, community string, score bigint, n_posts bigint, posts array<{_struct_ddl(POST_FIELDS)}>, "
    f"lead_in array<{_struct_ddl(_OVERLAP_FIELDS)}>, summary {_struct_ddl(_SUMMARY_FIELDS)}"
)


def build_rank_blocks(scored_df: DataFrame) -> DataFrame:
    """Build `RANK_BLOCK_SCHEMA` rows from scored posts.

    The input must have the `POST_FIELDS` columns and contain every post of each community in it.
    """
    return _split_into_blocks(
        checkpoint(
            scored_df.select("community", *POST_FIELDS, lit(_STORED).alias("source"))
        )
    )


def posts_in(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per post; the inverse of `build_rank_blocks`."""
    return blocks.select("community", inline("posts"))


def find_affected_blocks(blocks: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Return the `id` of each block affected by inserting or removing posts at the given positions.

    `positions_df` must be materialized. A position is a `community`, `score` and `id`. It affects
    the block it falls into and any block whose overlap extends into that one. Only block keys are
    read, not the posts.
    """
    key_cols = ("community", "score", "id")
    block_size = col("n_posts")
    end_rank = col("running_total")
    candidates_df = blocks.join(
        broadcast_if_small(positions_df.select("community")), "community", "left_semi"
    )
    keys_df = checkpoint(
        candidates_df.select(*key_cols, block_size).union(
            positions_df.select(*key_cols, lit(0))
        )
    )
    # Position rows have size 0, so their running total is the last rank of the containing block.
    ranked_df = checkpoint(
        with_running_total(
            keys_df, ["community"], [*ranking_order(), block_size == 0], block_size
        )
    )

    def explode_ranks(condition: Column, ranks: Column) -> DataFrame:
        return ranked_df.filter(condition).select(
            "community", "id", explode(ranks).alias("rank")
        )

    affected_ranks_df = explode_ranks(
        block_size == 0, sequence(end_rank, end_rank + ROLLING_LOOKBACK)
    ).drop("id")
    boundaries_df = explode_ranks(
        block_size > 0, array(end_rank - block_size + 1, end_rank)
    )
    return boundaries_df.join(
        broadcast_if_small(affected_ranks_df), ["community", "rank"], "left_semi"
    ).select("id")


def upsert_into_blocks(affected_blocks: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert posts into the blocks around their old and new positions and return the rebuilt blocks."""
    sources = {
        _COPIED: affected_blocks.select("community", inline("lead_in")),
        _STORED: posts_in(affected_blocks),
        _ARRIVED: updates_df.select("community", *POST_FIELDS),
    }
    overlap_df, stored_df, new_df = (
        df.withColumn("source", lit(priority)) for priority, df in sources.items()
    )
    combined_df = stored_df.unionByName(new_df).unionByName(
        overlap_df, allowMissingColumns=True
    )
    return _split_into_blocks(checkpoint(get_latest_versions(combined_df, ["source"])))


def block_metrics(blocks: DataFrame) -> DataFrame:
    """Compute the same statistics as `metrics.group_metrics` using only the block summaries."""
    summaries_df = blocks.select("community", "n_posts", "summary.*")
    block_size = col("n_posts")

    def weighted_mean(value: Column) -> Column:
        return F.sum(block_size * value) / F.sum(block_size)

    community_mean = weighted_mean(col("mean")).alias("centre")
    means_df = summaries_df.groupBy("community").agg(
        count("*").alias("n_blocks"), community_mean
    )
    m2, m3, m4 = map(col, ("second", "third", "fourth"))
    delta = col("mean") - col("centre")
    delta_sq = delta * delta
    variance = weighted_mean(m2 + delta_sq)
    third_moment = weighted_mean(m3 + delta * (3 * m2 + delta_sq))
    fourth_moment = weighted_mean(m4 + 4 * delta * m3 + delta_sq * (6 * m2 + delta_sq))
    has_variance = F.max("most") - F.min("least") >= EPSILON

    def scaled_mean(name: str) -> Column:
        mean = try_divide(F.sum(f"sum_{name}"), F.sum("n_complete"))
        return min_max_scale(mean, F.min(f"min_{name}"), F.max(f"max_{name}"))

    aggregations = {
        "n_posts": F.sum(block_size),
        "sentiment_mean": F.max("centre"),
        "sentiment_std": sqrt(
            try_divide(variance * F.sum(block_size), F.sum(block_size) - 1)
        ),
        "sentiment_skew": when(has_variance, third_moment / variance**1.5),
        "sentiment_kurtosis": when(has_variance, fourth_moment / variance**2 - 3),
        "engagement_score": ENGAGEMENT_WEIGHT
        * (scaled_mean("comments") + scaled_mean("score")),
        "volatility": try_divide(F.sum("rolled"), F.sum("n_rolled")),
    }
    joined_df = join_group_values(
        summaries_df, means_df, ["community"], size="n_blocks"
    )
    return joined_df.groupBy("community").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )


def _split_into_blocks(posts: DataFrame) -> DataFrame:
    """Split contiguous segments of a ranking, each preceded by its overlap rows, into blocks.

    Ranks are relative to the input rows. Overlap rows fill the first window frames of a segment and
    prevent a block from spanning the gap to the previous segment.
    """

    def lookback_columns(window: WindowSpec) -> dict[str, Column]:
        preceding = collect_list(struct(*_OVERLAP_FIELDS)).over(
            window.rowsBetween(-ROLLING_LOOKBACK, -1)
        )
        return {"lead_in": preceding, "rolling_std": rolling_std(window)}

    rank = col("post_rank")
    is_overlap = col("source") == _COPIED
    segment_id = count_if(is_overlap).over(
        Window.partitionBy("community", "part").orderBy(rank)
    )
    member = struct(rank, struct(*POST_FIELDS).alias("post"), "lead_in")
    sorted_members = sort_array(collect_list(member)).alias("members")
    ranked_df = with_post_rank(posts)
    return (
        with_trailing_window(
            ranked_df, ["community"], "post_rank", ROLLING_LOOKBACK, lookback_columns
        )
        .withColumn("part", floor((rank - 1) / BLOCK_POSTS))
        .withColumn("stretch", segment_id)
        .filter(~is_overlap)
        .groupBy("community", "part", "stretch")
        .agg(
            count("*").alias("n_posts"),
            sorted_members,
            _block_summary().alias("summary"),
        )
        .selectExpr(
            "members[0].post.id AS id",
            "community",
            "members[0].post.score AS score",
            "n_posts",
            "members.post AS posts",
            "members[0].lead_in AS lead_in",
            "summary",
        )
    )


def _block_summary() -> Column:
    sentiment = col("combined_sentiment")
    variance = var_pop(sentiment)
    is_complete = col("comments").isNotNull() & col("score").isNotNull()
    aggregations = {
        "mean": avg(sentiment),
        "second": variance,
        "third": coalesce(skewness(sentiment) * variance**1.5, lit(0)),
        "fourth": coalesce((kurtosis(sentiment) + 3) * variance**2, lit(0)),
        "least": F.min(sentiment),
        "most": F.max(sentiment),
        "n_rolled": count("rolling_std"),
        "rolled": F.sum("rolling_std"),
        "n_complete": count_if(is_complete),
    }
    for name in _ENGAGEMENT_COLUMNS:
        total = F.sum(when(is_complete, col(name).cast("double")))
        aggregations |= {
            f"sum_{name}": total,
            f"min_{name}": F.min(name),
            f"max_{name}": F.max(name),
        }
    return struct(
        *(aggregations[name].cast("double").alias(name) for name in _SUMMARY_FIELDS)
    )
