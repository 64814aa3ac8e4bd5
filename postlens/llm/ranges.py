"""Global row numbers and running totals, computed without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from postlens.llm.staging import Store

# Number of low bits in which `monotonically_increasing_id` stores the per-partition row index.
ROW_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], store: Store
) -> DataFrame:
    """Add a consecutive, zero-based `row_number` in `order_by` order. Ties get adjacent numbers."""
    sorted_df = _range_partition_and_sort(df, order_by, store)
    index_in_partition = F.col("place").bitwiseAND(2**ROW_BITS - 1)
    return (
        _with_partition_offsets(sorted_df, {"rows": lit(1)})
        .withColumn("row_number", F.col("earlier.rows") + index_in_partition)
        .drop("place", "range", "earlier")
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], store: Store, **value_cols: Column
) -> DataFrame:
    """Add the cumulative sum of each of `value_cols`, up to and including the current row."""
    sorted_df = _range_partition_and_sort(df, order_by, store)
    window = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.col("earlier")[name] + F.sum(col).over(window)
        for name, col in value_cols.items()
    }
    with_offsets = _with_partition_offsets(sorted_df, value_cols)
    return with_offsets.withColumns(totals).drop("place", "range", "earlier")


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str], store: Store
) -> DataFrame:
    """Range-partition and sort `df`, adding the partition id `range` and an increasing id `place`.

    The result is materialized because Spark samples different range boundaries on every run. Tied
    rows from different input partitions may land in different ranges, which limits skew from
    frequent sort keys.
    """
    return store(
        df.withColumn("range", spark_partition_id())
        .repartitionByRange(*order_by, "range")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"range": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )


def _with_partition_offsets(
    sorted_df: DataFrame, value_cols: dict[str, Column]
) -> DataFrame:
    """Add `earlier`, the sums over all preceding partitions, computed from one row per partition."""
    window = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = [F.sum(col).alias(name) for name, col in value_cols.items()]
    offsets = [
        coalesce(F.sum(name).over(window), lit(0)).alias(name) for name in value_cols
    ]
    offsets_df = (
        sorted_df.groupBy("range")
        .agg(*sums)
        .select("range", struct(*offsets).alias("earlier"))
    )
    return sorted_df.join(broadcast(offsets_df), "range")
