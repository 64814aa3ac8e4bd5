"""Token-level lookups against a word table that preserve one row per input text."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    create_map,
    from_json,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import ArrayType, MapType, StringType

from postlens.functions.arrays import bind_once
from postlens.operators.groups import join_group_values
from postlens.session import checkpoint

MAX_INLINE_ENTRIES = 100_000
MAX_INLINE_BYTES = 16 * 2**20

ColumnTransform = Callable[[Column], Column]
BinaryColumnTransform = Callable[[Column, Column], Column]


def unchanged(column: Column) -> Column:
    return column


def _take_second(_: Column, column: Column) -> Column:
    return column


class TokenLookup:
    """A lookup table for token arrays, with a unique string `key` and a `value` of any type.

    A table of up to `MAX_INLINE_ENTRIES` rows is inlined in the query plan, so the texts are
    neither exploded nor shuffled, and Spark can prune the lookup if its result is unused. A larger
    table is joined with the exploded tokens. Both strategies return the same rows. Set
    `may_be_long` if entries can be longer than words, to first check the table's size against
    `MAX_INLINE_BYTES`.
    """

    def __init__(self, table: DataFrame, may_be_long: bool = False):
        self.table = table
        json_col = to_json(create_map("key", "value"))
        n_bytes = (
            table.agg(F.sum(octet_length(json_col))).first()[0] if may_be_long else 0
        )
        self.is_inline = (n_bytes or 0) <= MAX_INLINE_BYTES
        if self.is_inline:
            rows = (
                table.select("key", F.hash("key"), json_col)
                .limit(MAX_INLINE_ENTRIES + 1)
                .collect()
            )
            self.is_inline = len(rows) <= MAX_INLINE_ENTRIES
        if not self.is_inline:
            return
        # Spark map lookups are linear scans, so hash the table into buckets of one or two entries.
        self._mask = 2 ** (len(rows) // 2).bit_length() - 1
        buckets: list[list[str]] = [[] for _ in range(self._mask + 1)]
        for _, key_hash, entry_json in rows:
            buckets[key_hash & self._mask].append(entry_json[1:-1])
        buckets_json = (
            "[" + ",".join("{" + ",".join(bucket) + "}" for bucket in buckets) + "]"
        )
        schema = ArrayType(MapType(StringType(), table.schema["value"].dataType))
        self._keys = [row["key"] for row in rows]
        self._buckets = from_json(lit(buckets_json), schema)

    def keys(self) -> list[str]:
        """Return all keys. Only available for inlined tables."""
        return self._keys

    def get(self, key: Column) -> Column:
        """Return the value for `key`, or null if it is missing. Only available for inlined tables."""
        return self._get(self._buckets, key)

    def bind(self, build_expr: Callable[[ColumnTransform], Column]) -> Column:
        """Call `build_expr` with a reusable `get` function, inlining the table only once."""
        return bind_once(
            self._buckets, lambda buckets: build_expr(partial(self._get, buckets))
        )

    def _get(self, buckets: Column, key: Column) -> Column:
        return buckets[F.hash(key).bitwiseAND(self._mask)][key]

    def apply(
        self,
        df: DataFrame,
        text_cols: Mapping[str, Column],
        split: ColumnTransform = unchanged,
        each: BinaryColumnTransform = _take_second,
        combine: BinaryColumnTransform = _take_second,
        key: ColumnTransform = unchanged,
    ) -> DataFrame:
        """Add one column per entry of `text_cols`, computed by looking up the text's elements.

        `split` converts the text to an array. `each` receives every element and the table's value
        for `key(element)`, or null. `combine` builds the column from the array and those results.
        """
        if not self.is_inline:
            array_cols = {name: split(text) for name, text in text_cols.items()}
            return self._apply_by_join(df, array_cols, each, combine, key)

        def look_up(element: Column) -> Column:
            return each(element, self.get(key(element)))

        def process_text(text: Column) -> Column:
            return bind_once(
                split(text), lambda array: combine(array, transform(array, look_up))
            )

        # Process all texts in a single expression so the table is inlined in the plan only once.
        processed = df.withColumn(
            "_texts", transform(F.array(*text_cols.values()), process_text)
        )
        result_cols = {
            name: col("_texts")[index] for index, name in enumerate(text_cols)
        }
        return processed.withColumns(result_cols).drop("_texts")

    def _apply_by_join(
        self,
        df: DataFrame,
        array_cols: Mapping[str, Column],
        each: BinaryColumnTransform,
        combine: BinaryColumnTransform,
        key: ColumnTransform,
    ) -> DataFrame:
        rows = checkpoint(
            df.withColumns({**array_cols, "_row": monotonically_increasing_id()})
        )
        joined, element = rows, col("element")
        for name in array_cols:
            exploded = rows.select("_row", posexplode(name).alias("place", "element"))
            elements = exploded.withColumn("key", key(element))
            key_values = elements.groupBy("key").count().join(self.table, "key", "left")
            indexed_result = struct(
                "place", each(element, col("value")).alias("result")
            )
            row_results = (
                join_group_values(elements, key_values, ["key"], size="count")
                .groupBy("_row")
                .agg(
                    sort_array(collect_list(indexed_result))["result"].alias("_results")
                )
            )
            combined = combine(col(name), coalesce("_results", F.array()))
            joined = (
                joined.join(row_results, "_row", "left")
                .withColumn(name, combined)
                .drop("_results")
            )
        return joined.drop("_row")
