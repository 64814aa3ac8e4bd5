"""Helpers for array column expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    element_at,
    explode_outer,
    flatten,
    get,
    least,
    lit,
    log2,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    when,
)

# Sizes of the nested chunks that `scan` iterates over, outermost first.
SCAN_CHUNK_SIZES = (32**3, 32**2, 32, 1)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `func`.

    An expression referenced inside a lambda is re-evaluated for every array element, and the
    optimizer may inline a named column there. A lambda variable is never inlined.
    """
    return transform(F.array(value), lambda bound: func(bound))[0]


def explode_computed(
    df: DataFrame, array: Column, alias: str, keep: list[str]
) -> DataFrame:
    """Explode an expensive `array` into one row per non-null element, with the `keep` columns.

    A plain `explode` makes Spark push a non-empty filter below the projection, which evaluates
    the array two more times.
    """
    exploded_df = df.select(*keep, explode_outer(array).alias(alias))
    return exploded_df.filter(col(alias).isNotNull())


def count_elements(array: Column) -> Column:
    """Count the distinct elements of `array`, returning (`item`, `count`) structs sorted by item."""

    def run_length_encode(sorted_items: Column) -> Column:
        def mark_run_start(item: Column, index: Column) -> Column:
            return when(item == get(sorted_items, index - 1), -1).otherwise(index)

        def build_runs(starts: Column) -> Column:
            def build_run(start: Column, run_index: Column) -> Column:
                end = coalesce(get(starts, run_index + 1), size(sorted_items))
                return struct(
                    sorted_items[start].alias("item"), (end - start).alias("count")
                )

            return transform(starts, build_run)

        return bind_once(
            array_remove(transform(sorted_items, mark_run_start), -1), build_runs
        )

    return bind_once(sort_array(array), run_length_encode)


def cumulative_sums(array: Column) -> Column:
    """Compute the inclusive prefix sums of `array` by doubling the stride on each pass.

    Appending to an array inside `aggregate` would copy that array at every step.
    """

    def add_shifted(sums: Column, stride: Column) -> Column:
        return transform(sums, lambda x, i: coalesce(x + get(sums, i - stride), x))

    def compute_prefix_sums(values: Column) -> Column:
        exponents = sequence(lit(0), log2(size(values) + 0.5).cast("int"))
        strides = transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))
        sums = aggregate(strides, values, add_shifted)
        return when(size(values) > 1, sums).otherwise(values)

    return bind_once(array, compute_prefix_sums)


def scan(
    length: Column, initial_state: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Fold `step(state, index)` over `length` indices and return the state after each step.

    A fold can only append to an array by copying it, so states are collected in nested chunks.
    Each state is then copied a few dozen times instead of once per subsequent index.
    """

    def scan_range(
        state: Column, start: Column, end: Column, chunk_sizes: Sequence[int]
    ) -> Column:
        chunk_size, *inner_sizes = chunk_sizes

        def append_chunk(states: Column, index: Column) -> Column:
            last_state = element_at(states, -1)
            if not inner_sizes:
                return concat(states, F.array(step(last_state, index)))
            return concat(
                states,
                scan_range(
                    last_state, index, least(index + chunk_size, end), inner_sizes
                ),
            )

        chunk_starts = sequence(start, end - 1, lit(chunk_size))
        return F.slice(
            aggregate(chunk_starts, F.array(state), append_chunk), 2, end - start
        )

    return when(
        length > 0, scan_range(initial_state, lit(0), length, SCAN_CHUNK_SIZES)
    ).otherwise(F.array())


@dataclass(frozen=True)
class PackedScan:
    """A `scan` that bit-packs multiple integer states into each long.

    States range from 0 to `start`, which is also the initial state. Each step is a bit shift
    instead of an array copy.
    """

    start: int

    def run(self, length: Column, step: Callable[[Column, Column], Column]) -> Column:
        """Apply `step(state, index)` over `length` indices and return the bit-packed states."""

        def push_state(packed: Column, index: Column) -> Column:
            state = step(self._last(packed), index).cast("long")
            return shiftleft(packed, self._bits).bitwiseOR(state)

        def pack_long(packed: Column, long_index: Column) -> Column:
            first_index = long_index * self._per_long
            indices = sequence(
                first_index, first_index + self._n_states(length, long_index) - 1
            )
            return aggregate(indices, packed, push_state)

        n_longs = ceil(length / self._per_long).cast("int")
        return scan(n_longs, lit(self.start).cast("long"), pack_long)

    def states(
        self, longs: Column, length: Column, func: Callable[[Column], Column]
    ) -> Column:
        """Unpack the `length` states that `run` packed into `longs` and apply `func` to each."""

        def unpack(packed: Column, long_index: Column) -> Column:
            def extract_state(shift: Column) -> Column:
                return func(self._last(call_function("shiftright", packed, shift)))

            max_shift = (self._n_states(length, long_index) - 1) * self._bits
            return transform(
                sequence(max_shift, lit(0), lit(-self._bits)), extract_state
            )

        return flatten(transform(longs, unpack))

    @property
    def _bits(self) -> int:
        return self.start.bit_length()

    @property
    def _per_long(self) -> int:
        return 64 // self._bits

    def _n_states(self, length: Column, long_index: Column) -> Column:
        return least(length - long_index * self._per_long, lit(self._per_long))

    def _last(self, packed: Column) -> Column:
        return packed.bitwiseAND(2**self._bits - 1)
