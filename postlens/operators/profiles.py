"""Per-community breakdowns of posts by stance, posting time and sentiment analyzer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    hour,
    least,
    stddev_pop,
    try_divide,
    weekday,
    when,
)

from postlens.operators.metrics import EPSILON, has_variance
from postlens.operators.posts import engagement
from postlens.operators.quantiles import quantiles


def stance_engagement(analyzed_posts: DataFrame) -> DataFrame:
    """Compute post share and mean sentiment, score and comments per community and stance."""
    mean_cols = {
        "sentiment_mean": "combined_sentiment",
        "score_mean": "score",
        "comments_mean": "comments",
    }
    share = col("n_posts") / F.sum("n_posts").over(Window.partitionBy("community"))
    return (
        analyzed_posts.groupBy("community", "stance")
        .agg(
            count("*").alias("n_posts"),
            *(avg(source).alias(name) for name, source in mean_cols.items()),
        )
        .select("community", "stance", "n_posts", share.alias("post_share"), *mean_cols)
    )


def posting_time_profile(scored_posts: DataFrame) -> DataFrame:
    """Aggregate engagement and sentiment per community, weekday (Monday is 0) and UTC hour."""
    group_cols = ["community", "day_of_week", "post_hour"]
    posts = scored_posts.withColumns(
        {
            "day_of_week": weekday("created_utc"),
            "post_hour": hour("created_utc"),
            "engagement": engagement(),
        }
    )
    medians = quantiles(posts, group_cols, "engagement", {"engagement_median": 0.5})
    means = posts.groupBy(*group_cols).agg(
        count("*").alias("n_posts"),
        avg("engagement").alias("engagement_mean"),
        avg("combined_sentiment").alias("sentiment_mean"),
    )
    return means.join(medians, group_cols, "left").select(
        *group_cols, "n_posts", "engagement_mean", "engagement_median", "sentiment_mean"
    )


def analyzer_agreement(scored_posts: DataFrame) -> DataFrame:
    """Measure agreement between the two analyzers per community and count posts neither rates."""
    polarity = col("combined_polarity")
    compound = col("combined_compound")
    # Computed manually because `corr` raises on a constant column in ANSI mode.
    correlation = try_divide(
        covar_pop(polarity, compound), stddev_pop(polarity) * stddev_pop(compound)
    )
    has_opposite_signs = (least(polarity, compound) < -EPSILON) & (
        greatest(polarity, compound) > EPSILON
    )
    return scored_posts.groupBy("community").agg(
        count("*").alias("n_posts"),
        when(has_variance(polarity) & has_variance(compound), correlation).alias(
            "correlation"
        ),
        avg(F.abs(polarity - compound)).alias("mean_gap"),
        count_if(has_opposite_signs).alias("n_opposed"),
        count_if(~col("is_rated")).alias("n_unrated"),
    )
