"""Filter documents using heuristic text metrics and per-language perplexity bands.

Unusually high perplexity indicates junk, while unusually low perplexity indicates templated text or
a single repeated phrase.

A model fitted on the corpus itself must count each group of duplicates once. Otherwise duplicates
lower each other's perplexity: junk that occurs twice looks normal, and a good text with many
duplicates looks like a template.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log,
    percentile,
    struct,
    xxhash64,
)

from postlens.llm.arrays import (
    WordSpans,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    hash_spans,
    hash_with_parent,
)
from postlens.llm.documents import (
    DOC_KEY,
    join_results,
    with_doc_key,
    make_text_udf,
    unwrap_rows,
)
from postlens.llm.language_model import (
    COUNTING_WAVES,
    CHUNK_BYTES,
    SCORING_WAVES,
    KneserNeyModel,
)
from postlens.llm.staging import Store, scratch_tables, store
from postlens.operators.groups import broadcast_if_small, join_group_values

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# In log space, a band's upper bound is the language's median plus this multiple of (Q3 - median).
# It is always at least `MIN_UPPER_FACTOR` times the median perplexity.
UPPER_SPREAD_MULTIPLIER = 5.0
MIN_UPPER_FACTOR = 3.0
# The lower bound is this fraction of the median log-perplexity. It is deliberately low, because a
# model fitted on the corpus gives low perplexity to good texts that others quote heavily.
LOWER_MEDIAN_FRACTION = 0.25
# MinHash LSH: texts are duplicates if they share a bucket, a hash of several MinHashes of their word
# shingles. Identical texts share all buckets. A pair with similarity 0.8 is missed 1 time in 4,600.
COPY_BUCKETS, BUCKET_HASHES = 16, 4
# `percentile` requires integer frequencies, so weights are scaled by this factor.
WEIGHT_SCALE = 2**20


def evaluate_quality(
    docs: DataFrame, model: KneserNeyModel | None = None, n_waves: int = SCORING_WAVES
) -> DataFrame:
    """Return each row's `doc_id`, `METRIC_COLUMNS`, `base_failed`, `kept`, perplexity and band.

    The metrics count words, their code points, `SYMBOLS`, non-blank lines that duplicate an earlier
    line, and words covered by a repeated shingle of `REPEAT_WINDOW` words. A document fails the base
    rules if it is too short or too repetitive, which includes null and empty texts. Bands are
    computed from the documents that pass. Exact duplicates share a total weight of one, and
    near-duplicates approximately one. Band bounds are inclusive. Duplicate rows are preserved and
    get the same result. A document in a language missing from the model has no perplexity, so only
    the base rules apply. Texts are never truncated, other columns are ignored, and empty input
    produces empty output.

    If `model` is not given, one is fitted on `docs` after removing exact and near-duplicates within
    each language. Every row is still scored.
    """
    return _compute_verdicts(docs, model, n_waves).drop(*DOC_KEY)


def drop_low_quality(
    docs: DataFrame, model: KneserNeyModel | None = None, n_waves: int = SCORING_WAVES
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, unchanged."""
    passing_keys_df = (
        _compute_verdicts(docs, model, n_waves)
        .filter("kept")
        .select(DOC_KEY)
        .distinct()
    )
    return unwrap_rows(
        join_results(with_doc_key(docs, "lang"), passing_keys_df, "semi")
    )


def compute_text_metrics(texts: pa.Array) -> pa.StructArray:
    """Compute the `METRIC_COLUMNS` for each text."""
    words = WordSpans.of(texts)
    return pa.StructArray.from_arrays(
        _compute_metric_arrays(words, *words.shingles(REPEAT_WINDOW)), METRIC_COLUMNS
    )


def _compute_metrics_and_buckets(texts: pa.Array) -> pa.StructArray:
    words = WordSpans.of(texts)
    shingles = words.shingles(REPEAT_WINDOW)
    columns = [
        *_compute_metric_arrays(words, *shingles),
        _compute_duplicate_buckets(*shingles),
    ]
    return pa.StructArray.from_arrays(columns, [*METRIC_COLUMNS, "buckets"])


def _compute_metric_arrays(
    words: WordSpans, shingles: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    n_bytes = np.diff(lengths_to_offsets(words.ends - words.starts)[words.offsets])
    n_continuation_bytes = _count_flags_per_range(
        words.data & 0xC0 == 0x80, words.byte_offsets
    )
    is_symbol = reduce(or_, (words.data == symbol for symbol in SYMBOLS))
    return [
        words.counts,
        n_bytes - n_continuation_bytes,
        _count_flags_per_range(is_symbol, words.byte_offsets),
        _count_duplicate_lines(words),
        _count_repeated_words(words, shingles, counts),
    ]


def _compute_duplicate_buckets(
    shingles: np.ndarray, counts: np.ndarray
) -> pa.ListArray:
    hashes = mix64(shingles).astype(np.uint32)
    starts = lengths_to_offsets(counts)[:-1]
    multipliers = (
        mix64(np.arange(COPY_BUCKETS * BUCKET_HASHES, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    minhashes = np.array(
        [np.minimum.reduceat(hashes * multiplier, starts) for multiplier in multipliers]
    )
    buckets = np.zeros((COPY_BUCKETS, len(counts)), np.uint64)
    for minhash_chunk in np.split(minhashes, BUCKET_HASHES):
        buckets = mix64(buckets + minhash_chunk)
    offsets = COPY_BUCKETS * np.arange(len(counts) + 1, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, buckets.T.ravel().view(np.int64))


def _compute_verdicts(
    docs: DataFrame, model: KneserNeyModel | None, n_waves: int
) -> DataFrame:
    with scratch_tables(docs.sparkSession) as scratch:
        metrics_df = _measure_documents(docs, scratch)
        if model is None:
            deduplicated_df = _deduplicate_documents(docs, metrics_df, scratch)
            model = KneserNeyModel.fit(
                deduplicated_df, n_waves=min(n_waves, COUNTING_WAVES)
            )
        scored_df = store(
            metrics_df.join(model.perplexities(docs, n_waves), DOC_KEY, "left")
        )
    perplexity = col("perplexity")
    in_band = coalesce(perplexity.between(col("band_low"), col("band_high")), lit(True))
    passes_filters = (~col("base_failed") & in_band).alias("kept")
    # Safe to broadcast: there is at most one band per model language, and their count is validated.
    return scored_df.join(
        broadcast(store(_compute_perplexity_bands(scored_df))), "language", "left"
    ).select(
        *DOC_KEY,
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        passes_filters,
        perplexity,
        "band_low",
        "band_high",
    )


def _measure_documents(docs: DataFrame, materialize: Store) -> DataFrame:
    """Compute each row's metrics and `n_copies`, the size of its largest LSH bucket.

    A row is flagged `is_copy` unless it has the smallest digest in all of its buckets.
    """
    schema = (
        ", ".join(f"{name} long" for name in METRIC_COLUMNS) + ", buckets array<long>"
    )
    metrics_udf = make_text_udf(_compute_metrics_and_buckets, schema, CHUNK_BYTES)
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    bucket_size = count("*").alias("size")
    min_digest = F.min("digest").alias("first")
    with scratch_tables(docs.sparkSession) as scratch:
        metrics_df = scratch(
            with_doc_key(docs, "lang")
            .select(
                *DOC_KEY,
                "row.doc_id",
                "row.lang",
                metrics_udf("row.text").alias("measures"),
            )
            .select(*DOC_KEY, "doc_id", struct("lang").alias("language"), "measures.*")
            .withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)
        )
        doc_buckets_df = metrics_df.select(
            *DOC_KEY, "language", explode("buckets").alias("bucket")
        ).select(*DOC_KEY, xxhash64("language", "bucket").alias("bucket"))
        shared_buckets_df = scratch(
            doc_buckets_df.groupBy("bucket")
            .agg(bucket_size, min_digest)
            .filter("size > 1")
        )
        duplicate_stats_df = (
            join_group_values(doc_buckets_df, shared_buckets_df, ["bucket"], "size")
            .groupBy(DOC_KEY)
            .agg(
                F.max("size").alias("n_copies"),
                expr("bool_or(first < digest) AS is_copy"),
            )
        )
        return materialize(
            join_results(metrics_df.drop("buckets"), duplicate_stats_df, "left")
        )


def _deduplicate_documents(
    docs: DataFrame, metrics_df: DataFrame, scratch: Store
) -> DataFrame:
    """Return `lang` and `text` for rows not flagged `is_copy`, keeping one of each repeated row."""
    texts_df = with_doc_key(docs, "lang").select(*DOC_KEY, "row.lang", "row.text")
    key_counts_df = (
        metrics_df.filter(col("n_copies") > 1).groupBy(*DOC_KEY, "is_copy").count()
    )
    duplicates_df = scratch(key_counts_df.filter(col("is_copy") | (col("count") > 1)))
    unique_df = texts_df.join(
        broadcast_if_small(duplicates_df.select(DOC_KEY)), DOC_KEY, "anti"
    )
    repeated_keys_df = duplicates_df.filter(~col("is_copy")).select(DOC_KEY)
    if repeated_keys_df.isEmpty():
        return unique_df
    representatives_df = texts_df.join(
        broadcast_if_small(repeated_keys_df), DOC_KEY, "semi"
    ).dropDuplicates(DOC_KEY)
    return unique_df.union(scratch(representatives_df))


def _compute_perplexity_bands(scored_df: DataFrame) -> DataFrame:
    quartiles = percentile("level", [0.5, 0.75], col("frequency"))
    median = quartiles[0]
    spread = quartiles[1] - quartiles[0]
    log_upper_bound = median + greatest(
        UPPER_SPREAD_MULTIPLIER * spread, lit(math.log(MIN_UPPER_FACTOR))
    )
    return (
        _log_perplexity_histogram(
            scored_df.filter(~col("base_failed") & col("perplexity").isNotNull())
        )
        .groupBy("language")
        .agg(
            exp(LOWER_MEDIAN_FRACTION * median).alias("band_low"),
            exp(log_upper_bound).alias("band_high"),
        )
    )


def _log_perplexity_histogram(scored_df: DataFrame) -> DataFrame:
    """Return the weighted `frequency` of each log-perplexity bin (`level`) per language.

    Rows are weighted by `1 / n_copies` so that a large duplicate group cannot skew the quartiles.
    """
    # Binning in 1% steps keeps cardinality low, so the exact quartiles need little memory.
    log_perplexity_bin = F.round(log("perplexity"), 2).alias("level")
    frequency = F.round(F.sum(WEIGHT_SCALE / coalesce("n_copies", lit(1)))).cast("long")
    return scored_df.groupBy("language", log_perplexity_bin).agg(
        frequency.alias("frequency")
    )


def _count_duplicate_lines(words: WordSpans) -> np.ndarray:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_word], ends[has_word]
    doc_idx = np.searchsorted(words.byte_offsets, starts, "right") - 1
    keys = hash_with_parent(hash_spans(words.data, starts, ends), doc_idx)
    duplicate_doc_idx = np.delete(doc_idx, np.unique(keys, return_index=True)[1])
    return np.bincount(duplicate_doc_idx, minlength=len(words.counts))


def _count_repeated_words(
    words: WordSpans, shingles: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    keys = hash_with_parent(shingles, parent_indices(counts))
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    shingle_starts = concat_ranges(words.offsets[:-1], counts)[
        order[np.append(duplicate_idx, duplicate_idx + 1)]
    ]
    is_covered = np.zeros(words.offsets[-1], bool)
    is_covered[shingle_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return _count_flags_per_range(is_covered, words.offsets)


def _count_flags_per_range(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))
