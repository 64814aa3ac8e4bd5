"""Row numbers, running totals and trailing windows for groups too large for one task.

A plain window sorts each group in a single task. Here rows are range-partitioned into slices at
sampled boundaries; each slice is windowed independently and offset by the total of the preceding
slices. The boundaries only affect load balancing: results are exact for any choice of boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    from_json,
    get,
    lit,
    sequence,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

SLICE_ROWS = 50_000
MAX_SLICES = 50_000
# Number of keys sampled per boundary. Oversampling keeps the slices roughly equal in size.
SAMPLES_PER_SLICE = 10


def with_row_number(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column], name: str
) -> DataFrame:
    """Number each group's rows from 1 by the ascending keys in `order`, which must have no ties."""
    numbered = with_running_total(rows, group, order, lit(1))
    return numbered.withColumnRenamed("running_total", name).drop("group_total")


def with_running_total(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column], weight: Column
) -> DataFrame:
    """Add the cumulative sum of `weight` (`running_total`) and its sum per group (`group_total`).

    `rows` is counted and scanned three times, twice for the keys only. Checkpoint it first if it
    is expensive to compute.
    """
    group_key = struct(*group)
    sort_key = struct(
        group_key.alias("owner"),
        *(column.alias(f"by_{n}") for n, column in enumerate(order)),
    )
    boundaries = _RangeBoundaries(rows, sort_key)
    if group and not boundaries.keys:
        return rows.withColumns(_total_columns(weight, group, order))

    sliced = boundaries.with_slice(rows)
    slice_key = struct(*group, "_slice")
    slice_total = col("size")
    # Only groups containing a boundary span slices, so `offsets` has at most two rows per slice.
    spanning_rows = (
        sliced.join(boundaries.owners(), group_key == col("_owner"), "semi")
        if group
        else sliced
    )
    offsets = (
        spanning_rows.groupBy(*group, "_slice")
        .agg(F.sum(weight).alias("size"))
        .withColumns(_total_columns(slice_total, group, [col("_slice")]))
        .select(
            slice_key.alias("_place"),
            (col("running_total") - slice_total).alias("_before"),
            col("group_total").alias("_whole"),
        )
    )
    adjusted_totals = {
        "running_total": col("running_total") + coalesce("_before", lit(0)),
        "group_total": coalesce("_whole", "group_total"),
    }
    return (
        sliced.withColumns(_total_columns(weight, [*group, "_slice"], order))
        .join(broadcast(offsets), slice_key == col("_place"), "left")
        .withColumns(adjusted_totals)
        .drop("_slice", "_place", "_before", "_whole")
    )


def with_trailing_window(
    rows: DataFrame,
    group: Sequence[str],
    row_number_col: str,
    reach: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns that look back at most `reach` rows, ordered by `row_number_col`.

    `row_number_col` must number each group from 1 without gaps. Rows are windowed in overlapping
    blocks: each block also gets a copy of the last `reach` rows of the previous block.
    """
    block_size = max(SLICE_ROWS, reach)
    primary_block = floor((col(row_number_col) - 1) / block_size)
    overlap_block = floor((col(row_number_col) - 1 + reach) / block_size)
    blocks = rows.withColumn("_block", explode(sequence(primary_block, overlap_block)))
    window = Window.partitionBy(*group, "_block").orderBy(row_number_col)
    return (
        blocks.withColumns(build_columns(window))
        .filter(col("_block") == primary_block)
        .drop("_block")
    )


def _total_columns(
    weight: Column, group: Sequence[str], order: Sequence[Column]
) -> dict[str, Column]:
    window = Window.partitionBy(*group).orderBy(*order)
    frame_ends = {
        "running_total": Window.currentRow,
        "group_total": Window.unboundedFollowing,
    }
    return {
        name: F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, end))
        for name, end in frame_ends.items()
    }


class _RangeBoundaries:
    """Range partition boundaries (`keys`), about `SLICE_ROWS` rows apart.

    The spacing grows if there would otherwise be more than `MAX_SLICES` slices. A table that fits
    in one task has no boundaries. The sampling fraction depends on the row count, so no step
    handles more than about `SAMPLES_PER_SLICE` keys per slice, regardless of table size.
    """

    def __init__(self, rows: DataFrame, key: Column):
        keys = rows.select(key.alias("key"))
        n_rows = rows.count()
        self.keys = []
        if n_rows > SLICE_ROWS:
            samples_per_slice = min(SAMPLES_PER_SLICE, SLICE_ROWS)
            sampled_keys = keys.sample(
                samples_per_slice / max(SLICE_ROWS, n_rows / MAX_SLICES), seed=0
            )
            sorted_keys = (
                sampled_keys.repartition(1)
                .sortWithinPartitions("key")
                .select(to_json("key"))
            )
            self.keys = [
                row[0]
                for row in sorted_keys.collect()[samples_per_slice::samples_per_slice]
            ]
        self._key = key
        self._layout = ArrayType(keys.schema["key"].dataType)
        self._spark = rows.sparkSession

    def with_slice(self, rows: DataFrame) -> DataFrame:
        """Add `_slice`, the number of boundaries at or before each row, using binary search.

        Each search step is a separate projection, which Spark compiles. Do not filter on the
        result: predicate pushdown would double the size of the filter expression at each step.
        """
        sliced = rows.withColumn("_slice", lit(0))
        slice_index = col("_slice")
        for power in reversed(range(max(1, len(self.keys).bit_length()))):
            midpoints = self._constant(self.keys[2**power - 1 :: 2 ** (power + 1)])
            is_upper_half = get(midpoints, slice_index) <= self._key
            sliced = sliced.withColumn(
                "_slice", 2 * slice_index + when(is_upper_half, 1).otherwise(0)
            )
        return sliced

    def owners(self) -> DataFrame:
        """Return the group key of each boundary as `_owner`, with a broadcast hint."""
        group_keys = self._constant(self.keys)["owner"]
        return broadcast(self._spark.tvf.explode(group_keys).toDF("_owner"))

    def _constant(self, json_keys: Sequence[str]) -> Column:
        return from_json(lit(f"[{','.join(json_keys)}]"), self._layout)
