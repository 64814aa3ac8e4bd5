"""Latent Dirichlet allocation (LDA) on post bodies, using variational Bayes (Blei et al., 2003).

Each pass maps over blocks of documents and aggregates their counts by token. MLlib's online LDA is
not used because it needs the whole vocabulary on one machine and cannot resume from a saved model.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    arrow_udf,
    asc,
    col,
    collect_list,
    count_if,
    desc,
    format_string,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    when,
    xxhash64,
)

from postlens.functions.text import tokens
from postlens.ml import kernels
from postlens.ml.corpus import (
    SUMMARY_TOKEN,
    TERM_COUNTS_SCHEMA,
    TEXT_COLUMN,
    CorpusPassRunner,
    PassFunction,
    TermTable,
)
from postlens.operators.groups import top_n_per_group
from postlens.session import create_literal_df
from postlens.sources.files import FileDataset

# Default number of topics, number of passes over the corpus, and initialization seed.
N_TOPICS = 5
PASSES = 20
SEED = 42
# Number of initial cold-start passes. Later passes warm-start from the previous one and converge
# faster. Warm-starting earlier would lock documents into topics that are still mostly noise.
FRESH_PASSES = 8
# Topics below this probability are omitted from a document's topic list.
MIN_PROBABILITY = 0.01
# Number of top terms reported per topic, and how many of them are used in its label.
TOP_TERMS = 10
LABEL_TERMS = 5


@dataclass(frozen=True)
class TopicModel:
    """An LDA model: expected counts per token and topic, and the Dirichlet `prior` over topics."""

    terms: TermTable
    prior: np.ndarray

    @classmethod
    def fit(
        cls,
        blocks_df: DataFrame,
        n_topics: int = N_TOPICS,
        passes: int = PASSES,
        seed: int = SEED,
    ) -> TopicModel:
        """Fit topics and an asymmetric prior to the output of `corpus.count_in_blocks`.

        Random initialization hashes each token, so the result does not depend on partitioning.
        An empty corpus yields a model with no terms that predicts uniform topic proportions.
        """

        def initial_count(topic: int) -> Column:
            noise = xxhash64("token", lit(seed), lit(topic)) / 2.0**64
            return col("occurrences") * (1 + noise) / n_topics

        token_counts = inline(arrays_zip("tokens", "occurrences")).alias(
            "token", "occurrences"
        )
        initial_df = blocks_df.select(token_counts).withColumn(
            "counts", array(*map(initial_count, range(n_topics)))
        )
        model = cls(TermTable.of(initial_df, n_topics), np.full(n_topics, 1 / n_topics))
        n_documents = blocks_df.agg(F.sum("n_documents")).first()[0]
        if not n_documents:
            return model
        with CorpusPassRunner.over(blocks_df, model.terms, n_documents) as runner:
            for pass_index in range(passes):
                warm_start_next = FRESH_PASSES <= pass_index + 1 < passes
                terms = runner.run(model.terms, model._expectation(), warm_start_next)
                mean_log_proportions = terms.summary / n_documents
                model = cls(
                    terms,
                    kernels.update_prior(
                        model.prior,
                        mean_log_proportions,
                        prior_learning_rate(pass_index),
                    ),
                )
        return model

    def updated(self, blocks_df: DataFrame, decay: float = 1.0) -> TopicModel:
        """Return the model updated with `blocks_df`, adding any new tokens to the vocabulary.

        Uses streaming variational Bayes (Broderick et al., 2013): new expected counts are added to
        the existing ones, which a `decay` below 1 down-weights. The prior moves towards that of
        the new documents in proportion to their fraction of the total counts.
        """
        decayed_counts = transform("counts", lambda count: count * decay)
        combined_df = (
            self.terms.rows()
            .withColumn("counts", decayed_counts)
            .union(self._expected_counts(blocks_df))
        )
        terms = TermTable.of(combined_df, self.terms.n_topics)
        n_documents = blocks_df.agg(F.sum("n_documents")).first()[0]
        if not n_documents:
            return TopicModel(terms, self.prior)
        new_fraction = 1 - decay * self.terms.totals.sum() / terms.totals.sum()
        mean_log_proportions = terms.summary / n_documents
        return TopicModel(
            terms, kernels.update_prior(self.prior, mean_log_proportions, new_fraction)
        )

    def with_topics(self, cleaned_df: DataFrame) -> DataFrame:
        """Add `topic_mix`, `document_topics` and `n_known` (the in-vocabulary token count).

        `topic_mix` has one probability per topic; `document_topics` keeps those of at least
        `MIN_PROBABILITY`. A body with no in-vocabulary tokens falls back to the prior.
        """
        lookup_terms = self.terms.finder()
        compute_weights = self._weigher()
        prior = self.prior

        @arrow_udf("n_known int, mix array<double>")
        def infer_topics(texts: pa.Array, rare_terms: pa.Array) -> pa.Array:
            block = kernels.Block.of_texts(texts)
            counts, is_known, _ = lookup_terms(block.tokens, rare_terms)
            block.count *= is_known[block.term]
            gamma = block.infer(compute_weights(counts), prior)
            n_known = pa.array(block.per_document(block.count).astype(np.int32))
            mix = kernels.matrix_to_list_array(gamma / gamma.sum(axis=0))
            return pa.StructArray.from_arrays([n_known, mix], ["n_known", "mix"])

        mix = col("_topics.mix")
        topic_probs = transform(
            mix, lambda prob, i: struct(i.alias("topic"), prob.alias("prob"))
        )
        columns = {
            "n_known": col("_topics.n_known"),
            "topic_mix": mix,
            "document_topics": F.filter(
                topic_probs, lambda entry: entry["prob"] >= MIN_PROBABILITY
            ),
        }
        return (
            self.terms.with_rare_terms(
                cleaned_df, "id", array_distinct(tokens(TEXT_COLUMN))
            )
            .withColumn("_topics", infer_topics(TEXT_COLUMN, "rare_terms"))
            .withColumns(columns)
            .drop("_topics", "rare_terms")
        )

    def top_terms(self, limit: int = TOP_TERMS) -> DataFrame:
        """Return each topic's most probable terms with their `weight` and the `topic_label`."""
        smoothing = 1 / self.terms.n_topics
        totals = self.terms.totals + smoothing * self.terms.n_terms
        counts_df = self.terms.rows().select(
            col("token").alias("term"), posexplode("counts").alias("topic", "count")
        )
        weight = (col("count") + smoothing) / lit(totals.tolist())[col("topic")]
        ranked_df = top_n_per_group(
            counts_df.withColumn("weight", weight),
            ["topic"],
            [desc("weight"), asc("term")],
            max(limit, LABEL_TERMS),
            "term_rank",
        )
        topic_window = (
            Window.partitionBy("topic")
            .orderBy("term_rank")
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        label = topic_label(col("topic"), collect_list("term").over(topic_window))
        labelled_df = ranked_df.select(
            "topic", "term_rank", "term", "weight", label.alias("topic_label")
        )
        return labelled_df.filter(col("term_rank") <= limit)

    def labels(self) -> DataFrame:
        """Return one row per `topic` with its `topic_label`; empty if the model has no terms."""
        return self.top_terms(1).select("topic", "topic_label")

    def save(self, path: str) -> None:
        """Write the vocabulary, counts and prior as a single Parquet table."""
        terms_df = self.terms.rows()
        prior_rows = [(SUMMARY_TOKEN, self.prior.tolist())]
        model_df = terms_df.union(
            create_literal_df(terms_df.sparkSession, prior_rows, TERM_COUNTS_SCHEMA)
        )
        FileDataset(f"{path}/terms").write(model_df.hint("rebalance"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicModel:
        model_df = FileDataset(f"{path}/terms").read(spark, TERM_COUNTS_SCHEMA)
        is_prior = col("token") == SUMMARY_TOKEN
        prior, n_terms = model_df.agg(
            F.max(when(is_prior, col("counts"))), count_if(~is_prior)
        ).first()
        return cls(TermTable.of_sums(model_df, len(prior), n_terms), np.array(prior))

    def _weigher(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return an executor-side function from token counts to exp(E[log p(token | topic)])."""
        return partial(
            kernels.token_weights, totals=self.terms.totals, n_terms=self.terms.n_terms
        )

    def _expectation(self) -> PassFunction:
        compute_weights = self._weigher()
        prior = self.prior
        return lambda block, counts, carried: block.expect(
            compute_weights(counts), prior, carried
        )

    def _expected_counts(self, blocks_df: DataFrame) -> DataFrame:
        """Return each block's expected token counts and summed log topic proportions."""
        e_step = self._expectation()

        def run_e_step(
            block: kernels.Block, counts: np.ndarray, _: pa.RecordBatch
        ) -> pa.RecordBatch:
            result = e_step(block, counts, None)
            row_tokens = pa.concat_arrays([block.tokens, pa.array([SUMMARY_TOKEN])])
            values = kernels.matrix_to_list_array(
                np.column_stack([result.by_token, result.log_shares])
            )
            return pa.record_batch({"token": row_tokens, "counts": values})

        return self.terms.map_blocks(blocks_df, run_e_step, TERM_COUNTS_SCHEMA)


def prior_learning_rate(completed_passes: int) -> float:
    """Return the prior's learning rate, which starts at 1 and decays with each pass."""
    return (1 + completed_passes) ** -0.5


def topic_label(topic: Column, terms: Column) -> Column:
    """Format a label such as "Topic 1: a, b, c, d, e" from a topic index and its ranked terms."""
    label_terms = array_join(F.slice(terms, 1, LABEL_TERMS), ", ")
    return format_string("Topic %d: %s", topic + 1, label_terms)
