"""Exact quantiles and box-plot summaries for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, greatest, least, when

from postlens.operators.groups import join_group_values
from postlens.operators.metrics import EPSILON
from postlens.operators.ordering import with_running_total
from postlens.session import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Distance from the quartiles to the outlier fences, in interquartile ranges.
IQR_MULTIPLIER = 1.5


def quantiles(
    rows: DataFrame, group: Sequence[str], value_col: str, levels: Mapping[str, float]
) -> DataFrame:
    """Return `n_values` and one linearly interpolated quantile per level, ignoring nulls.

    Spark's `percentile` holds all of a group's values in one task's memory. This instead counts
    each distinct value and locates the target positions with a range-partitioned running total.
    """
    return _quantiles_from_counts(_value_counts(rows, group, value_col), group, levels)


def iqr_fences() -> tuple[Column, Column]:
    """Return the lower and upper outlier fences, computed from the `q1` and `q3` columns."""
    margin = IQR_MULTIPLIER * (col("q3") - col("q1"))
    return col("q1") - margin, col("q3") + margin


def outlier_side(value: Column) -> Column:
    """Return 'low' or 'high' for a value outside the `iqr_fences`, otherwise null."""
    lower, upper = iqr_fences()
    return when(value < lower - EPSILON, "low").when(value > upper + EPSILON, "high")


def box_summaries(rows: DataFrame, group: Sequence[str], value_col: str) -> DataFrame:
    """Return `n_posts`, the `QUARTILES`, both whiskers and `n_outliers` for each group."""
    counts = _value_counts(rows, group, value_col)
    quartiles = _quantiles_from_counts(counts, group, QUARTILES)
    is_inlier = outlier_side(col("value")).isNull()
    inlier_value = when(is_inlier, col("value"))
    return (
        join_group_values(counts, quartiles, group, size="n_values")
        .groupBy(*group, col("n_values").alias("n_posts"), *QUARTILES)
        .agg(
            least(F.min(inlier_value), "q1").alias("whisker_low"),
            greatest(F.max(inlier_value), "q3").alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("count"))).alias("n_outliers"),
        )
    )


def _value_counts(rows: DataFrame, group: Sequence[str], value_col: str) -> DataFrame:
    """Count the occurrences of each non-null value per group.

    Nulls are filtered after the checkpoint so predicate pushdown cannot re-evaluate an expensive
    `value_col`.
    """
    counts = rows.groupBy(*group, col(value_col).cast("double").alias("value")).count()
    return checkpoint(counts).filter(col("value").isNotNull())


def _quantiles_from_counts(
    counts: DataFrame, group: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    def value_at(position: Column) -> Column:
        return F.min(when(col("running_total") > position, col("value")))

    def interpolate_quantile(level: float) -> Column:
        position = (col("n_values") - 1) * level
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (position - floor(position)) * (upper - lower)

    return (
        with_running_total(counts, group, [col("value")], col("count"))
        .withColumnRenamed("group_total", "n_values")
        .groupBy(*group, "n_values")
        .agg(
            *(interpolate_quantile(level).alias(name) for name, level in levels.items())
        )
    )
