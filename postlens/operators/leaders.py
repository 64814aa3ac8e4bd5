"""Incremental maintenance of each community's top-ranked posts.

A community's leaders are a prefix of its ranking: the displayed posts plus a buffer of runners-up.
All other posts rank after the last leader, which acts as a cutoff. A changed post that ranks
before the cutoff can therefore be ranked exactly, and the buffer fills the gap when a leader drops
out. The other posts only need to be rescanned once the buffer is exhausted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from postlens.operators.groups import top_n_per_group
from postlens.operators.metrics import ranking_order


def leaders_of(posts: DataFrame, depth: int) -> DataFrame:
    """Return each community's top `depth` posts with `post_rank`; `is_whole` if none were cut."""
    return _truncate_to_depth(
        _rank_with_lookahead(posts, depth), depth, was_whole=lit(True)
    )


def update_leaders(
    leaders: DataFrame, changed_posts: DataFrame, depth: int
) -> DataFrame:
    """Merge in the current version of every changed post, keeping only leaders with exact ranks."""
    sort_key = struct(*ranking_order())
    cutoff = col("last_place")
    cutoffs = (
        _filter_truncated(leaders)
        .groupBy("community")
        .agg(F.max(sort_key).alias("last_place"))
    )
    unchanged_leaders = leaders.select(changed_posts.columns).join(
        changed_posts.select("id"), "id", "left_anti"
    )
    ranked = _rank_with_lookahead(
        unchanged_leaders.unionByName(changed_posts), depth
    ).join(cutoffs, "community", "left")
    within_cutoff = ranked.filter(cutoff.isNull() | (sort_key <= cutoff))
    return _truncate_to_depth(within_cutoff, depth, was_whole=cutoff.isNull()).drop(
        "last_place"
    )


def find_underfilled_communities(
    before: DataFrame, after: DataFrame, limit: int
) -> DataFrame:
    """Return communities truncated in `before` that have fewer than `limit` leaders in `after`."""
    filled_communities = after.filter(col("post_rank") == limit).select("community")
    truncated_communities = (
        _filter_truncated(before).filter(col("post_rank") == 1).select("community")
    )
    return truncated_communities.join(filled_communities, "community", "left_anti")


def _filter_truncated(leaders: DataFrame) -> DataFrame:
    return leaders.filter("is_whole IS NOT TRUE")


def _rank_with_lookahead(posts: DataFrame, depth: int) -> DataFrame:
    """Return each community's top `depth + 1` posts; the extra row detects truncation."""
    return top_n_per_group(
        posts, ["community"], ranking_order(), depth + 1, "post_rank"
    )


def _truncate_to_depth(
    ranked_posts: DataFrame, depth: int, was_whole: Column
) -> DataFrame:
    is_within_depth = F.max("post_rank").over(Window.partitionBy("community")) <= depth
    return ranked_posts.withColumn("is_whole", was_whole & is_within_depth).filter(
        col("post_rank") <= depth
    )
