"""Features and targets for the prediction models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, hour, lit, stddev_pop, struct, weekday

from postlens.functions.language import EMOTIONS
from postlens.operators.posts import engagement
from postlens.session import checkpoint

FEATURES = (
    "post_hour",
    "day_of_week",
    "subjectivity",
    "readability_score",
    "formality_score",
    "sarcasm_score",
    *EMOTIONS,
)
# Maps each target to its label column.
TARGETS = {"sentiment": "combined_sentiment", "engagement": "engagement"}


def with_features(analyzed_df: DataFrame) -> DataFrame:
    """Add the remaining `FEATURES` and `engagement` to posts that already have language metrics.

    `sarcasm_score` is the body's sarcasm score, or 0 if the posts were not scored for sarcasm.
    """
    sarcasm = col("text_sarcasm") if "text_sarcasm" in analyzed_df.columns else lit(0.0)
    return analyzed_df.withColumns(
        {
            "post_hour": hour("created_utc"),
            "day_of_week": weekday("created_utc"),
            "sarcasm_score": sarcasm,
            **{emotion: col(f"emotion_scores.{emotion}") for emotion in EMOTIONS},
            "engagement": engagement(),
        }
    )


def standardize(features_df: DataFrame) -> DataFrame:
    """Scale `FEATURES` to zero mean and unit population variance. Constant features become 0."""
    checkpointed = checkpoint(features_df.select("id", *FEATURES))
    feature_stats = checkpointed.agg(
        *(
            struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
            for name in FEATURES
        )
    ).first()

    def scale(name: str, mean: float, stddev: float, has_variance: bool) -> Column:
        return ((col(name) - mean) / stddev if has_variance else lit(0.0)).alias(name)

    return checkpointed.select(
        "id", *(scale(name, *stats) for name, stats in zip(FEATURES, feature_stats))
    )
