"""A salted shuffle join that keeps partitions balanced when the join key is skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

ROWS_PER_SALT = 1024
MAX_HOT_KEYS = 100_000


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join the materialized `rows` to `lookup` on `key`, salting hot keys.

    Rows with a hot key are distributed across salts by a hash of the `salt_by` column, and the
    matching lookup rows are replicated to every salt. Each hot key accounts for more than
    1/`MAX_HOT_KEYS` of the rows, which bounds their number. Only their hashes are broadcast, so
    the lookup values can be of any size.
    """
    rows_per_salt = max(ROWS_PER_SALT, rows.count() / MAX_HOT_KEYS)
    hot_counts = (
        rows.groupBy(xxhash64(key).alias("_hash"))
        .count()
        .filter(col("count") > rows_per_salt)
    )
    hot_keys = broadcast(
        hot_counts.select("_hash", ceil(col("count") / rows_per_salt).alias("_n_salts"))
    )
    n_salts = coalesce("_n_salts", lit(1))

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_hash", xxhash64(key))
            .join(hot_keys, "_hash", "left")
            .drop("_hash")
        )

    salted = with_salt_count(rows).withColumn("_salt", pmod(xxhash64(salt_by), n_salts))
    replicated = with_salt_count(lookup).withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("_n_salts")
        .join(replicated.drop("_n_salts"), [key, "_salt"], how)
        .drop("_salt")
    )
