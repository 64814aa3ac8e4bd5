"""Detect and collapse repetition loops, as found in generated spam and degenerate model output.

A run is a maximal periodic span of words that meets the `RepeatThresholds`, reported with its
smallest period. Documents are exploded into overlapping tiles for each octave of periods. Tiles are
searched independently, and the run fragments are then shuffled by document and period and merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    octet_length,
    size,
    sort_array,
    struct,
    when,
)

from postlens.llm.arrays import BLOCK_BYTES, iter_text_blocks, to_utf8_buffer
from postlens.llm.documents import DOC_KEY, join_results, with_doc_key, unwrap_rows
from postlens.llm.period_tiles import (
    WORD_ID_DTYPE,
    RepeatThresholds,
    split_into_tiles,
    find_runs_in_tiles,
    remove_repeats,
)
from postlens.llm.staging import get_shuffle_partitions, store

# Stride in words between tiles for short periods.
TILE_STRIDE = 4096
# Tiles of texts above this size are repartitioned across tasks. All others avoid the shuffle.
SPREAD_BYTES = 2 * 2**20

_KEY_SCHEMA = "ordinal bigint, digest bigint"
_TILES_SCHEMA = f"{_KEY_SCHEMA}, octave int, offset bigint, words binary"
_FRAGMENTS_SCHEMA = f"{_KEY_SCHEMA}, period bigint, start bigint, end bigint"


def with_periodic_runs(
    docs: DataFrame,
    thresholds: RepeatThresholds = RepeatThresholds(),
    stride: int = TILE_STRIDE,
) -> DataFrame:
    """Add a `runs` column with the periodic runs in each `text`, replacing any existing one.

    Each run has a zero-based `start`, a `length` and a `period`, all in words. Runs are sorted by
    start, then period, and may overlap. Words are split on ASCII whitespace and compared exactly.
    The full text is searched for all periods regardless of its length, and `stride` affects only
    performance. A null or blank text has no runs. All rows and other columns are preserved,
    including rows with null or duplicate ids. Empty input produces empty output.
    """
    rows = with_doc_key(docs)
    runs_df = store(
        _merge_fragments(
            _find_run_fragments(_build_tiles(rows, thresholds, stride), thresholds)
        )
    )
    return unwrap_rows(
        join_results(rows, runs_df, "left"), runs=coalesce("runs", array())
    )


def collapse_runs(
    docs: DataFrame,
    thresholds: RepeatThresholds = RepeatThresholds(),
    stride: int = TILE_STRIDE,
) -> DataFrame:
    """Apply `with_periodic_runs` and collapse each run in `text` to its first period.

    Only the repeated words and their preceding whitespace are removed, so a text without runs,
    including a null one, is unchanged. Word positions in `runs` still refer to the original text.
    """

    @arrow_udf("string")
    def remove_repeats_udf(texts: pa.Array, runs: pa.Array) -> pa.Array:
        blocks = iter_text_blocks(pa.table({"text": texts, "runs": runs}).to_batches())
        return pa.concat_arrays(
            [remove_repeats(block["text"], block["runs"]) for block in blocks]
        )

    has_runs = size("runs") > 0
    collapsed_text = remove_repeats_udf(when(has_runs, col("text")), "runs")
    annotated_df = with_periodic_runs(docs, thresholds, stride)
    return annotated_df.withColumn(
        "text", when(has_runs, collapsed_text).otherwise(col("text"))
    )


def _build_tiles(
    rows: DataFrame, thresholds: RepeatThresholds, stride: int
) -> DataFrame:
    def explode_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            for tiles in split_into_tiles(
                block["text"], thresholds, stride, BLOCK_BYTES // WORD_ID_DTYPE.itemsize
            ):
                octave = np.full(len(tiles.text), tiles.octave, np.int32)
                key_columns = {name: block[name].take(tiles.text) for name in DOC_KEY}
                tile_columns = {
                    "octave": octave,
                    "offset": tiles.offset,
                    "words": tiles.words,
                }
                yield pa.record_batch(key_columns | tile_columns)

    texts_df = rows.select(*DOC_KEY, col("row.text").alias("text"))
    is_long = octet_length("text") > SPREAD_BYTES
    short_df, long_df = (
        texts_df.filter(condition).mapInArrow(explode_tiles, _TILES_SCHEMA)
        for condition in (~is_long, is_long)
    )
    repartitioned_df = long_df.repartition(
        get_shuffle_partitions(rows.sparkSession), *DOC_KEY, "octave", "offset"
    )
    return short_df.union(repartitioned_df)


def _find_run_fragments(tiles_df: DataFrame, thresholds: RepeatThresholds) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, ["words"]):
            for octave in pc.unique(block["octave"]).to_pylist():
                octave_tiles = block.filter(pc.equal(block["octave"], octave))
                data, tile_offsets = to_utf8_buffer(octave_tiles["words"])
                words = data.view(WORD_ID_DTYPE)
                tile_offsets = tile_offsets // WORD_ID_DTYPE.itemsize
                tile_idx, period, start, end = find_runs_in_tiles(
                    words, tile_offsets, octave, thresholds
                )
                offset = octave_tiles["offset"].to_numpy()[tile_idx]
                key_columns = {
                    name: octave_tiles[name].take(tile_idx) for name in DOC_KEY
                }
                fragment_columns = {
                    "period": period,
                    "start": offset + start,
                    "end": offset + end,
                }
                yield pa.record_batch(key_columns | fragment_columns)

    # Duplicate rows produce identical fragments, so deduplicate before they all land in one task.
    return tiles_df.mapInArrow(search_partition, _FRAGMENTS_SCHEMA).distinct()


def _merge_fragments(fragments_df: DataFrame) -> DataFrame:
    """Merge fragments into one row of `runs` per document.

    Two fragments with the same period belong to the same run if they overlap by a full period.
    Multiples of a run's period match the same span, so only the smallest period is kept.
    """
    window = Window.partitionBy(*DOC_KEY, "period").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    continues_run = col("start") + col("period") <= prev_max_end
    run_start = F.max("beginning").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    run = struct("start", (col("end") - col("start")).alias("length"), "period")
    sorted_runs = sort_array(collect_list(struct("start", "period", run.alias("run"))))
    return (
        fragments_df.withColumn(
            "beginning", when(continues_run, None).otherwise(col("start"))
        )
        .withColumn("start", run_start)
        .groupBy(*DOC_KEY, "period", "start")
        .agg(F.max("end").alias("end"))
        .groupBy(*DOC_KEY, "start", "end")
        .agg(F.min("period").alias("period"))
        .groupBy(*DOC_KEY)
        .agg(sorted_runs["run"].alias("runs"))
    )
