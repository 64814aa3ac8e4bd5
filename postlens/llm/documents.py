"""Helpers for passing input rows through an operator without column name collisions.

An operator wraps each input row in a single `row` struct column, adds its own working columns
alongside it, and unwraps the struct at the end.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_count,
    struct,
    xxhash64,
)
from pyspark.sql.types import DataType

from postlens.llm.arrays import BLOCK_BYTES, iter_text_blocks

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Document identifier and sort key: id (nulls last), then content hash.
DOC_KEY = ["ordinal", "digest"]
MAX_ORDINAL = 2**63 - 1


def wrap_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Wrap each row in a `row` struct and add the derived `columns` alongside it."""
    aliased_cols = [column.alias(name) for name, column in columns.items()]
    return rows.select(struct("*").alias("row"), *aliased_cols)


def unwrap_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Expand the `row` struct into columns and add `results`, replacing same-named columns."""
    row = col("row")
    for name, column in results.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def with_doc_key(docs: DataFrame, *content_cols: str) -> DataFrame:
    """Wrap documents and add `DOC_KEY`, shared only by rows equal in id, text and `content_cols`."""
    hash_cols = [col(name) for name in ("doc_id", "text", *content_cols)]
    return wrap_rows(
        docs,
        ordinal=coalesce(col("doc_id").cast("long"), lit(MAX_ORDINAL)),
        digest=xxhash64(*hash_cols, *(column.isNull() for column in hash_cols)),
    )


def join_results(docs: DataFrame, results: DataFrame, how: str = "inner") -> DataFrame:
    """Join documents to narrow `results` on `DOC_KEY`, using a hash join to avoid sorting texts."""
    return docs.join(results.hint("shuffle_hash"), DOC_KEY, how)


def word_count(text: Column) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `kernel` to texts in blocks of about `block_bytes` bytes."""

    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        blocks = iter_text_blocks(
            pa.table({"text": texts}).to_batches(), size=block_bytes
        )
        return pa.concat_arrays([kernel(block["text"]) for block in blocks])

    return arrow_udf(apply_in_blocks, return_type)
