"""Skew-resistant joins and top-N selection per group."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    spark_partition_id,
)

from postlens.session import checkpoint

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_TEXT_BYTES = 64 * 2**20
FAN_IN = 256


def broadcast_if_small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Hint a broadcast join for a narrow table if it is small, otherwise a sort-merge join.

    Pass `n_rows` to skip computing the table's size, but only if it contains nothing but ids.
    """
    n_bytes = 0
    if n_rows is None:
        n_rows, n_bytes = df.agg(count("*"), F.sum(_estimate_text_bytes(df))).first()
    return broadcast(df) if _is_broadcastable(n_rows, n_bytes) else df.hint("merge")


def join_group_values(
    rows: DataFrame, groups: DataFrame, join_keys: Sequence[str], size: str
) -> DataFrame:
    """Inner-join `rows` with the narrow table `groups`, whose `size` column counts matching rows.

    `groups` is broadcast in full if it is small enough. Otherwise only the skewed keys are: if n
    rows of the maximum row size fit in a broadcast, these are the groups with more than 1/n of all
    matches, so there are at most n of them. The remaining keys use a sort-merge join.
    """
    join_keys = list(join_keys)
    groups, row_bytes = checkpoint(groups), _estimate_text_bytes(groups)
    stats = groups.agg(count("*"), F.sum(row_bytes), F.max(row_bytes), F.sum(size))
    n_groups, n_bytes, max_row_bytes, n_matches = stats.first()
    if _is_broadcastable(n_groups, n_bytes):
        return rows.join(broadcast(groups), join_keys)
    max_skewed_groups = min(
        MAX_BROADCAST_ROWS, MAX_BROADCAST_TEXT_BYTES / max(1, max_row_bytes)
    )
    skewed_groups = groups.filter(col(size) > n_matches / max_skewed_groups)
    remaining_rows = rows.join(
        broadcast(skewed_groups.select(join_keys)), join_keys, "left_anti"
    )
    return rows.join(broadcast(skewed_groups), join_keys).unionByName(
        remaining_rows.join(groups.hint("merge"), join_keys)
    )


def merge_salt() -> Column:
    """Return a salt that spreads per-task partial results over `FAN_IN` intermediate merges."""
    return spark_partition_id() % FAN_IN


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group by `order`, numbered from 1 in `rank_col`."""
    return top_n_per_small_group(
        top_n_candidates(rows, keys, order, limit), keys, order, limit, rank_col
    )


def top_n_candidates(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return at most `FAN_IN * limit` rows per group, guaranteed to include its top `limit`.

    Spark applies the limit to each input partition before the shuffle, and salting spreads the
    remaining rows of a large group over several tasks instead of one.
    """
    salted = rows.withColumn("_part", merge_salt())
    return top_n_per_small_group(salted, [*keys, "_part"], order, limit, "_rank").drop(
        "_part", "_rank"
    )


def top_n_per_small_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Like `top_n_per_group`, but with a single unsalted window, for groups known to be small."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def _estimate_text_bytes(rows: DataFrame) -> Column:
    """Estimate the size in bytes of a row's variable-length columns."""
    text_cols = [
        col(name) for name, dtype in rows.dtypes if dtype in ("string", "binary")
    ]
    nested_cols = (
        name
        for name, dtype in rows.dtypes
        if re.search("array<|map<|:string|:binary", dtype)
    )
    text_cols += [col(name).cast("string") for name in nested_cols]
    return sum((coalesce(octet_length(column), lit(0)) for column in text_cols), lit(0))


def _is_broadcastable(n_rows: int, n_text_bytes: int | None) -> bool:
    return (
        n_rows <= MAX_BROADCAST_ROWS and (n_text_bytes or 0) <= MAX_BROADCAST_TEXT_BYTES
    )
