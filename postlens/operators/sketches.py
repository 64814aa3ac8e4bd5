"""Single-pass approximate aggregations that use constant memory per community."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_format,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode_outer,
    sequence,
    when,
)

from postlens.functions.arrays import explode_computed
from postlens.functions.text import tokens
from postlens.functions.times import month_start, to_utc_timestamp_ntz
from postlens.operators.groups import merge_salt
from postlens.operators.quantiles import QUARTILES
from postlens.operators.vocabulary import post_tokens

# The rank error of an approximate quantile is about 1/QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 2_000
# Points that summarize each salt bucket of a group; adds at most 1/SUMMARY_POINTS to the rank error.
SUMMARY_POINTS = 500
# 2**14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14
# A frequent-items sketch of this size has a count error below 0.05% of the total.
MAX_TRACKED_TERMS = 6_000
# A token is frequent at 0.5% of all tokens; the threshold is lowered by more than the sketch error.
MIN_FREQUENT_TERM_SHARE = 0.0045
WHOLE_PERIOD = "all"


def metric_quartiles(analyzed_df: DataFrame) -> DataFrame:
    """Estimate quartiles of sentiment, readability, score and comments per community.

    Sketches are first merged within salt buckets. Each bucket is then summarized by evenly spaced
    quantiles, and the quartiles are computed from the weighted points of all buckets.
    """
    metrics = [
        col("combined_sentiment"),
        col("readability_score"),
        col("score").cast("double").alias("score"),
        col("comments").cast("double").alias("num_comments"),
    ]
    group_cols = ["community", "metric"]
    n_values = col("n_values")
    probabilities = lit((np.arange(SUMMARY_POINTS) + 0.5) / SUMMARY_POINTS)
    n_points = least(n_values, lit(SUMMARY_POINTS))
    nearest_index = floor((col("point") + 0.5) / n_points * SUMMARY_POINTS).cast("int")
    points_df = (
        analyzed_df.unpivot("community", metrics, "metric", "value")
        .withColumn("part", merge_salt())
        .groupBy(*group_cols, "part")
        .agg(
            count("value").alias("n_values"),
            percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .filter(n_values > 0)
        .withColumn("point", explode(sequence(lit(0), n_points - 1)))
        .withColumns(
            {"value": col("quantiles")[nearest_index], "weight": n_values / n_points}
        )
    )
    group_window = Window.partitionBy(*group_cols)
    weight_sum = F.sum("weight")
    cdf = weight_sum.over(group_window.orderBy("value")) / weight_sum.over(group_window)
    quartiles = (
        F.min(when(col("reached") >= probability, col("value"))).alias(name)
        for name, probability in QUARTILES.items()
    )
    total_count = F.round(weight_sum).cast("bigint").alias("n_values")
    return (
        points_df.withColumn("reached", cdf)
        .groupBy(*group_cols)
        .agg(total_count, *quartiles)
    )


def distinct_counts(cleaned_df: DataFrame) -> DataFrame:
    """Estimate distinct tokens and authors per community and month, plus an 'all' rollup.

    The posts must not be normalized, as that would collapse all deleted accounts into one author.
    """

    def estimate_distinct(sketch_col: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch_col))

    exploded_tokens = posexplode_outer(tokens("processed_selftext")).alias(
        "place", "token"
    )
    month = month_start(to_utc_timestamp_ntz(col("created_utc"))).alias("month")
    is_first_row = coalesce("place", lit(0)) == 0
    # The sketch ignores empty strings, so add a prefix to make an empty author name count.
    author = when(is_first_row, concat(lit("@"), "author"))
    monthly_df = (
        cleaned_df.select("community", "author", "processed_selftext", month)
        .select("community", "month", "author", exploded_tokens)
        .withColumn("part", merge_salt())
        .groupBy("community", "month", "part")
        .agg(
            count_if(is_first_row).alias("n_posts"),
            hll_sketch_agg("token", HLL_PRECISION).alias("tokens"),
            hll_sketch_agg(author, HLL_PRECISION).alias("authors"),
        )
    )
    periods = array(date_format("month", "yyyy-MM"), lit(WHOLE_PERIOD))
    return (
        monthly_df.withColumn("period", explode(periods))
        .groupBy("community", "period")
        .agg(
            F.sum("n_posts").alias("n_posts"),
            estimate_distinct("tokens").alias("approx_tokens"),
            estimate_distinct("authors").alias("approx_authors"),
        )
    )


def frequent_terms(cleaned_df: DataFrame) -> DataFrame:
    """Return the tokens that make up about 0.5% or more of a community's titles and bodies."""
    sketch_sql = f"approx_top_k_accumulate(token, {MAX_TRACKED_TERMS})"
    combine_sql = f"approx_top_k_combine(sketch, {MAX_TRACKED_TERMS})"
    top_k_sql = f"approx_top_k_estimate({combine_sql}, {math.ceil(1 / MIN_FREQUENT_TERM_SHARE)})"
    return (
        explode_computed(cleaned_df, post_tokens(), "token", keep=["community"])
        .withColumn("part", merge_salt())
        .groupBy("community", "part")
        .agg(expr(sketch_sql).alias("sketch"), count("*").alias("n_tokens"))
        .groupBy("community")
        .agg(expr(top_k_sql).alias("leaders"), F.sum("n_tokens").alias("total_tokens"))
        .select(
            "community",
            inline("leaders").alias("token", "approx_count"),
            "total_tokens",
        )
        .filter(col("approx_count") >= MIN_FREQUENT_TERM_SHARE * col("total_tokens"))
    )
