"""Toxicity scoring with maximal-scoring segments, to detect short toxic passages in long texts.

1. Token log-odds of toxicity are estimated from labelled documents with Dirichlet priors. Stems
   significantly more frequent in toxic documents get their own; all others share a background value.
2. A linear-time scan finds every maximal-scoring passage in the full text.
3. In clean text of n words, the top passage score follows an extreme value distribution: it reaches
   S with probability 1 - exp(-K n exp(-lambda S)) (Karlin and Altschul, 1990). K and lambda are
   fitted on out-of-fold scans of clean documents.
4. The surprisals of all significant passages are summed and calibrated to a probability with
   Platt scaling.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    expm1,
    lit,
    log,
    log1p,
    pmod,
    size,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from postlens.llm.arrays import WordSpans, parent_indices, run_starts, iter_text_blocks
from postlens.llm.bag_minhash import Multisets, lsh_band_buckets, signature_array
from postlens.llm.documents import make_text_udf, unwrap_rows, wrap_rows
from postlens.llm.segments import (
    SCAN_RESULT_TYPE,
    STEM_LENGTHS,
    Lexicon,
    dictionary_encode_tokens,
)
from postlens.llm.staging import Store, scratch_tables
from postlens.session import collect_at_most, map_concurrently, union_all
from postlens.sources.storage import Storage

REJECTION_THRESHOLD = 0.7
MAX_LABELLED_DOCS = 30_000
# The lexicon is shipped to every task, so fitting fails if it selects more stems than this.
MAX_STEMS = 50_000
N_FOLDS = 3
# Pseudocount per stem, split between the two classes in proportion to their sizes.
PRIOR_COUNT = 1.0
# Minimum log-odds, and log-likelihood ratio against a neutral stem, to include a stem in the lexicon.
MIN_LOG_ODDS = 2.0
MIN_SUPPORT = 10.0
MAX_BACKGROUND_LOG_ODDS = -0.001
SIGNIFICANCE_LEVEL = 0.05
# MinHash LSH parameters. Labelled texts that share any band are deduplicated before training.
COPY_BANDS = 8
COPY_BAND_SIZE = 4
COPY_SHINGLE_WORDS = 3


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null model in which clean text has `rate` * exp(-`decay` * S) passages per word scoring >= S."""

    rate: float
    decay: float

    @classmethod
    def fit(cls, clean_scans: DataFrame) -> ExtremeValueLaw:
        """Fit the excesses over `MIN_LOG_ODDS`, plus one pseudo-observation at the theoretical decay of 1."""
        scores = col("scan.segments.log_odds")
        excess = aggregate(scores, lit(0.0), lambda acc, x: acc + x - MIN_LOG_ODDS)
        sums = clean_scans.agg(
            F.sum("scan.n_words"), F.sum(size(scores)), F.sum(excess)
        ).first()
        n_words, n_segments, total_excess = (1 + (value or 0) for value in sums)
        decay = n_segments / total_excess
        return cls(n_segments / n_words * math.exp(decay * MIN_LOG_ODDS), decay)

    def significant(self, scan: Column) -> Column:
        """Return the segments with p-value <= `SIGNIFICANCE_LEVEL`, adding -log(p) as `surprise`."""

        def with_surprise(segment: Column) -> Column:
            log_expected = (
                log(self.rate * scan["n_words"]) - self.decay * segment["log_odds"]
            )
            # On underflow, fall back to the expected passage count, which then equals the p-value.
            log_p = coalesce(log(-expm1(-exp(log_expected))), log_expected)
            return segment.withField("surprise", -log_p)

        segments = transform(scan["segments"], with_surprise)
        return F.filter(
            segments,
            lambda segment: segment["surprise"] >= -math.log(SIGNIFICANCE_LEVEL),
        )


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    law: ExtremeValueLaw
    intercept: float
    slope: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED_DOCS
    ) -> ToxicityModel:
        """Train on the full text of at most `max_labelled` documents, sampled by `doc_id` hash.

        `labels` must have `doc_id` and `toxic` columns. Null labels are ignored, and a document is
        toxic if any of its labels is. If either class has no examples, the model predicts the
        smoothed fraction of toxic labels for every text, or 0.5 if there are no labels at all.
        """
        spark = docs.sparkSession
        with scratch_tables(spark) as store_temp:
            sample_df = _labelled_sample(docs, labels, max_labelled, store_temp)
            counts = store_temp(_token_counts(sample_df))
            train_splits = [
                counts.where(col("fold") != fold) for fold in range(N_FOLDS)
            ]
            lexicon, *fold_lexicons = map_concurrently(
                spark, _build_lexicon, [counts, *train_splits]
            )
            out_of_fold_df = store_temp(
                union_all(
                    sample_df.where(col("fold") == fold).select(
                        "toxic", _scan_text(fold_lexicon).alias("scan")
                    )
                    for fold, fold_lexicon in enumerate(fold_lexicons)
                )
            )
            law = ExtremeValueLaw.fit(out_of_fold_df.where(~col("toxic")))
            points = out_of_fold_df.select(
                _evidence_score(law.significant(col("scan"))), "toxic"
            ).collect()
        return cls(
            lexicon,
            law,
            *_fit_platt_scaling(np.array(sorted(points), float).reshape(-1, 2)),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `toxicity` (0 to 1) and `toxic_passages`, both computed from `text` only.

        Each passage has zero-based `start` and `end` word offsets, `log_odds` and `surprise`. Null
        and empty texts have no passages and get the same baseline score as any text without one.
        Texts are never truncated, duplicate rows get equal scores, and empty input produces empty
        output. Existing `toxicity` and `toxic_passages` columns are overwritten.
        """
        scanned_df = wrap_rows(docs, scan=_scan_text(self.lexicon))
        passages_df = scanned_df.withColumn(
            "passages", self.law.significant(col("scan"))
        )
        logit = self.intercept + self.slope * _evidence_score(col("passages"))
        return unwrap_rows(
            passages_df, toxicity=1 / (1 + exp(-logit)), toxic_passages=col("passages")
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = REJECTION_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below `threshold`, with their columns unchanged."""
        scored_df = self.score(wrap_rows(docs, text=col("text")))
        return unwrap_rows(scored_df.where(col("toxicity") < threshold))

    def save(self, spark: SparkSession, file: str) -> None:
        Storage(spark).create(
            file, json.dumps(asdict(self), ensure_ascii=False, indent=1)
        )

    @classmethod
    def load(cls, spark: SparkSession, file: str) -> ToxicityModel:
        params = json.loads(Storage(spark).read_text(file))
        return cls(
            Lexicon(**params.pop("lexicon")),
            ExtremeValueLaw(**params.pop("law")),
            **params,
        )


def _scan_text(lexicon: Lexicon) -> Column:
    return make_text_udf(lexicon.scan, from_arrow_type(SCAN_RESULT_TYPE))("text")


def _evidence_score(passages: Column) -> Column:
    return log1p(aggregate(passages["surprise"], lit(0.0), lambda acc, x: acc + x))


def _labelled_sample(
    docs: DataFrame, labels: DataFrame, max_labelled: int, store_temp: Store
) -> DataFrame:
    """Return a deduplicated training sample with `text`, `toxic` and `fold` columns.

    Without deduplication, a heavily duplicated text would make all its rare words look toxic.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_labelled)
    )

    def compute_signatures(texts: pa.Array) -> pa.Array:
        shingles = Multisets.of_shingles(texts, COPY_SHINGLE_WORDS)
        return signature_array(shingles.signatures(COPY_BANDS * COPY_BAND_SIZE))

    labelled_df = store_temp(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .withColumn("signature", make_text_udf(compute_signatures, "binary")("text"))
    )
    buckets = lsh_band_buckets(col("signature"), COPY_BANDS, COPY_BAND_SIZE)
    by_bucket = labelled_df.select("doc_id", explode(buckets).alias("bucket")).groupBy(
        "bucket"
    )
    min_id_counts = (
        by_bucket.agg(F.min("doc_id").alias("doc_id")).groupBy("doc_id").count()
    )
    deduplicated_ids = min_id_counts.where(col("count") == COPY_BANDS)
    fold = pmod(F.hash("doc_id"), lit(N_FOLDS)).alias("fold")
    return store_temp(
        labelled_df.join(broadcast(deduplicated_ids), "doc_id").select(
            "text", "toxic", fold
        )
    )


def _token_counts(sample_df: DataFrame) -> DataFrame:
    """Return the `toxic` and `clean` document frequencies per `token` and `fold`."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words = WordSpans.of(block["text"])
            tokens, indices = dictionary_encode_tokens(words)
            token_doc_keys = np.sort(
                indices.astype(np.int64) * len(block) + parent_indices(words.counts)
            )
            token_indices, doc_indices = np.divmod(
                token_doc_keys[run_starts(token_doc_keys)], len(block)
            )
            bins = token_indices * N_FOLDS + block["fold"].to_numpy()[doc_indices]
            is_toxic = block["toxic"].to_numpy(zero_copy_only=False)[doc_indices]
            total = np.bincount(bins)
            toxic = np.bincount(bins, is_toxic).astype(np.int64)
            nonempty_bins = np.flatnonzero(total)
            yield pa.record_batch(
                {
                    "token": tokens.take(nonempty_bins // N_FOLDS),
                    "fold": nonempty_bins % N_FOLDS,
                    "toxic": toxic[nonempty_bins],
                    "clean": (total - toxic)[nonempty_bins],
                }
            )

    counts = sample_df.mapInArrow(
        count_tokens, "token string, fold long, toxic long, clean long"
    )
    return _sum_label_counts(counts, "token", "fold")


def _build_lexicon(counts: DataFrame) -> Lexicon:
    """Select candidate stems, recount each token under only its longest match, and select again.

    The second pass drops short stems whose toxic occurrences all belong to a longer stem.
    """
    n_toxic, n_clean = _sum_label_counts(counts).first()
    if not n_toxic or not n_clean:
        return Lexicon({}, MAX_BACKGROUND_LOG_ODDS)
    toxic_fraction = n_toxic / (n_toxic + n_clean)
    toxic, clean = col("toxic"), col("clean")

    def odds_ratio(
        toxic_count: Column | int, clean_count: Column | int
    ) -> Column | float:
        smoothed = (toxic_count + PRIOR_COUNT * toxic_fraction) / (
            clean_count + PRIOR_COUNT * (1 - toxic_fraction)
        )
        return smoothed * (n_clean / n_toxic)

    def llr_term(count: Column, expected_fraction: float) -> Column:
        return coalesce(
            count * log(count / (toxic + clean) / expected_fraction), lit(0.0)
        )

    def select_stems(stem: Column) -> list:
        log_likelihood_ratio = llr_term(toxic, toxic_fraction) + llr_term(
            clean, 1 - toxic_fraction
        )
        stem_counts = _sum_label_counts(
            counts.withColumn("stem", stem), "stem"
        ).dropna()
        is_significant = (log(odds_ratio(toxic, clean)) >= MIN_LOG_ODDS) & (
            log_likelihood_ratio >= MIN_SUPPORT
        )
        return sorted(
            collect_at_most(stem_counts.where(is_significant), MAX_STEMS, "toxic stems")
        )

    prefixes = [substring("token", 1, length) for length in reversed(STEM_LENGTHS)]
    candidates = [
        row.stem for row in select_stems(explode(array_distinct(array(*prefixes))))
    ]
    rows = select_stems(
        coalesce(*(when(stem.isin(candidates), stem) for stem in prefixes))
    )
    background_odds = odds_ratio(
        n_toxic - sum(row.toxic for row in rows),
        n_clean - sum(row.clean for row in rows),
    )
    stem_log_odds = {
        row.stem: math.log(odds_ratio(row.toxic, row.clean)) for row in rows
    }
    return Lexicon(
        stem_log_odds, min(math.log(background_odds), MAX_BACKGROUND_LOG_ODDS)
    )


def _sum_label_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _fit_platt_scaling(points: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling to (evidence, label) rows and return the intercept and slope.

    Label smoothing keeps the coefficients finite when the classes are perfectly separable.
    """
    evidence, labels = points.T
    n_toxic = labels.sum()
    n_clean = (1 - labels).sum()
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    design_matrix = np.column_stack((np.ones(len(points)), evidence))

    def log_loss(weights: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, design_matrix @ weights)
            - targets * (design_matrix @ weights)
        )

    weights, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-8:
        predicted = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        hessian = design_matrix.T * (predicted * (1 - predicted)) @ design_matrix
        step = np.linalg.pinv(hessian) @ design_matrix.T @ (targets - predicted)
        while (
            log_loss(weights + step) >= log_loss(weights) and np.abs(step).max() > 1e-8
        ):
            step /= 2
        weights += step
    return float(weights[0]), float(weights[1])
