"""Build the data tables for a report's charts. Rendering is left to any plotting tool."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    explode,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    stddev_samp,
    when,
)

from postlens.functions.language import EMOTIONS
from postlens.operators.groups import join_group_values
from postlens.operators.language import LANGUAGE_METRICS
from postlens.operators.metrics import EPSILON, has_variance
from postlens.operators.ordering import with_row_number
from postlens.operators.quantiles import (
    QUARTILES,
    box_summaries,
    iqr_fences,
    outlier_side,
    quantiles,
)
from postlens.session import checkpoint

ANALYZERS = ("polarity", "compound")
TRENDS = ("Positive", "Negative")
# A density curve has 100 points and extends two bandwidths beyond the min and max values.
DENSITY_POINTS = 100
DENSITY_MARGIN = 2


def sentiment_boxes(scored: DataFrame) -> DataFrame:
    """Return the box-plot summary of sentiment per community."""
    return box_summaries(scored, ["community"], "combined_sentiment")


def sentiment_outliers(scored: DataFrame) -> DataFrame:
    """Return posts outside their community's IQR fences, with the `side` and `fence` crossed."""
    points = checkpoint(scored.select("id", "community", "combined_sentiment"))
    quartiles = quantiles(points, ["community"], "combined_sentiment", QUARTILES)
    side = outlier_side(col("combined_sentiment"))
    lower, upper = iqr_fences()
    fence = when(side == "low", lower).otherwise(upper)
    return (
        join_group_values(points, quartiles, ["community"], size="n_values")
        .filter(side.isNotNull())
        .select(*points.columns, side.alias("side"), fence.alias("fence"))
    )


def trend_lines(scored: DataFrame) -> DataFrame:
    """Fit a least-squares line of comments on sentiment per community; null if undefined."""
    comments = col("comments")
    sentiment = col("combined_sentiment")
    can_fit = has_variance(when(comments.isNotNull(), sentiment))
    return scored.groupBy("community").agg(
        count("*").alias("n_posts"),
        when(can_fit, regr_slope(comments, sentiment)).alias("slope"),
        when(can_fit, regr_intercept(comments, sentiment)).alias("intercept"),
    )


def engagement_vs_sentiment(scored: DataFrame) -> DataFrame:
    """Return one point per post, with its community's trend line and its fitted comment count."""
    points = checkpoint(
        scored.select("id", "community", "combined_sentiment", "comments", "score")
    )
    fitted = col("intercept") + col("slope") * col("combined_sentiment")
    return join_group_values(
        points, trend_lines(points), ["community"], size="n_posts"
    ).select(*points.columns, "slope", "intercept", fitted.alias("fitted_comments"))


def sentiment_time_series(scored: DataFrame) -> DataFrame:
    """Return each community's posts with a row number `seq`, ordered by creation time."""
    numbered = with_row_number(
        scored, ["community"], [col("created_utc"), col("id")], "seq"
    )
    return numbered.select(
        "id", "community", "seq", "created_utc", "combined_sentiment"
    )


def analyzer_scores(scored: DataFrame) -> DataFrame:
    """Unpivot the scores to one `sentiment` row per post and `analyzer`."""
    scores = [col(f"combined_{name}").alias(name) for name in ANALYZERS]
    return scored.unpivot(["id", "community"], scores, "analyzer", "sentiment")


def analyzer_comparison(scored: DataFrame) -> DataFrame:
    """Return `analyzer_scores` with axis limits that cover both analyzers."""
    scores = checkpoint(
        analyzer_scores(scored).select("id", "analyzer", "community", "sentiment")
    )
    axis_min, axis_max = scores.agg(F.min("sentiment"), F.max("sentiment")).first()
    limits = {"axis_min": axis_min, "axis_max": axis_max}
    return scores.withColumns(
        {name: lit(value).cast("double") for name, value in limits.items()}
    )


def sentiment_density(scored: DataFrame) -> DataFrame:
    """Estimate a Gaussian kernel density per community and analyzer, with Scott's bandwidth.

    Duplicate scores are common, so each distinct value gets one kernel weighted by its count.
    """
    group_cols = ["community", "analyzer"]
    values = checkpoint(analyzer_scores(scored).select(*group_cols, "sentiment"))
    bandwidth = stddev_samp("sentiment") * F.pow(count("*"), -1 / 5)
    span = F.max("sentiment") - F.min("sentiment")
    kde_params = values.groupBy(*group_cols).agg(
        count("*").alias("n_values"),
        span.alias("span"),
        bandwidth.alias("bandwidth"),
        (F.min("sentiment") - DENSITY_MARGIN * bandwidth).alias("start"),
        ((span + 2 * DENSITY_MARGIN * bandwidth) / (DENSITY_POINTS - 1)).alias("step"),
    )
    grid_value = col("start") + col("grid_no") * col("step")
    distance = (grid_value - col("sentiment")) / col("bandwidth")
    kernel = exp(-distance * distance / 2) / (col("bandwidth") * math.sqrt(2 * math.pi))
    value_counts = values.groupBy(*group_cols, "sentiment").count()
    return (
        join_group_values(
            value_counts,
            kde_params.filter(col("span") >= EPSILON),
            group_cols,
            size="n_values",
        )
        .withColumn("grid_no", explode(sequence(lit(0), lit(DENSITY_POINTS - 1))))
        .groupBy(*group_cols, "grid_no")
        .agg(
            F.min(grid_value).alias("grid_value"),
            F.min("bandwidth").alias("bandwidth"),
            F.sum(kernel * col("count") / col("n_values")).alias("density"),
        )
    )


def language_metric_boxes(analyzed: DataFrame) -> DataFrame:
    """Return box-plot summaries per community and `metric`, for the language metrics present."""
    metric_cols = [name for name in LANGUAGE_METRICS if name in analyzed.columns]
    long_form = analyzed.unpivot("community", metric_cols, "metric", "value")
    return box_summaries(long_form, ["community", "metric"], "value")


def emotion_distribution(analyzed: DataFrame) -> DataFrame:
    """Return each community's mean count per post for every emotion."""
    means = [avg(f"emotion_scores.{emotion}").alias(emotion) for emotion in EMOTIONS]
    return analyzed.groupBy("community").agg(count("*").alias("n_posts"), *means)


def prediction_analysis(predicted: DataFrame) -> DataFrame:
    """Add the range and mean of the actual sentiment, against which predictions are plotted."""
    summary = predicted.agg(
        F.min("combined_sentiment").alias("actual_min"),
        F.max("combined_sentiment").alias("actual_max"),
    ).first()
    limits = {
        name: lit(value).cast("double") for name, value in summary.asDict().items()
    }
    return predicted.withColumns(limits).withColumnRenamed("threshold", "actual_mean")


def predicted_engagement_boxes(predicted: DataFrame) -> DataFrame:
    """Return box-plot summaries of predicted engagement for both `TRENDS` of every community."""
    group_cols = ["community", "trend_direction"]
    boxes = box_summaries(predicted, group_cols, "predicted_engagement").withColumn(
        "community_posts", F.sum("n_posts").over(Window.partitionBy("community"))
    )
    # A community whose posts all share one trend also gets an empty box for the other.
    is_only_trend = col("n_posts") == col("community_posts")
    output_trends = when(is_only_trend, lit(list(TRENDS))).otherwise(
        array("trend_direction")
    )
    has_posts = col("shown") == col("trend_direction")
    stat_cols = [*QUARTILES, "whisker_low", "whisker_high"]
    return boxes.withColumn("shown", explode(output_trends)).select(
        "community",
        col("shown").alias("trend_direction"),
        "community_posts",
        when(has_posts, col("n_posts")).otherwise(0).alias("n_posts"),
        *(when(has_posts, col(name)).alias(name) for name in stat_cols),
        when(has_posts, col("n_outliers")).otherwise(0).alias("n_outliers"),
    )
