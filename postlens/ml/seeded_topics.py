"""Deterministic topic modeling that is reproducible across clusters and restarts.

There is no randomness: each topic is seeded with the token counts of one of the largest
communities, then refined by a fixed number of smoothed expectation-maximization (EM) passes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    desc,
    explode,
    inline,
    lit,
    posexplode,
)

from postlens.functions.text import tokens
from postlens.ml import kernels
from postlens.ml.corpus import (
    BLOCK_SCHEMA,
    TEXT_COLUMN,
    TermTable,
    count_in_blocks,
    documents,
)
from postlens.ml.topics import N_TOPICS, PASSES
from postlens.sources.files import FileDataset
from postlens.sources.schemas import column_names
from postlens.sources.storage import Storage
from postlens.sources.tables import fingerprint

SMOOTHING = 0.2
CHECKPOINT_INTERVAL = 5

# A block plus its expected topic counts from the latest pass, by document and by token.
_STATE_SCHEMA = f"{BLOCK_SCHEMA}, by_document binary, by_token array<array<double>>"


def fit_seeded_topics(
    cleaned: DataFrame,
    checkpoint_dir: str,
    n_topics: int = N_TOPICS,
    passes: int = PASSES,
    checkpoint_interval: int = CHECKPOINT_INTERVAL,
) -> DataFrame:
    """Return the `weight` of every `token` in every `topic` after exactly `passes` passes.

    State is saved to `checkpoint_dir` every `checkpoint_interval` passes and after the final pass.
    A run resumes from an existing checkpoint unless it is for a different corpus or `n_topics`.
    """
    spark = cleaned.sparkSession
    storage = Storage(cleaned.sparkSession)
    corpus = documents(cleaned, "community")
    storage.claim(checkpoint_dir, f"{n_topics} topics of {fingerprint(corpus)}")
    last_pass = max(
        (n for n in map(int, storage.names(f"{checkpoint_dir}/done")) if n <= passes),
        default=0,
    )
    if last_pass:
        state_df = FileDataset(f"{checkpoint_dir}/pass-{last_pass}").read(
            spark, _STATE_SCHEMA
        )
        terms = TermTable.of(_token_counts(state_df), n_topics)
    else:
        state_df = count_in_blocks(corpus)
        terms = TermTable.of(_seed_counts(corpus, n_topics), n_topics)

    for pass_number in range(last_pass + 1, passes + 1):
        previous_df = state_df
        state_df = _run_pass(state_df.drop("by_token"), terms)
        if pass_number % checkpoint_interval == 0 or pass_number == passes:
            checkpoint = FileDataset(f"{checkpoint_dir}/pass-{pass_number}")
            checkpoint.write(state_df)
            storage.create(f"{checkpoint_dir}/done/{pass_number}", "")
            state_df = checkpoint.read(spark, _STATE_SCHEMA)
        else:
            state_df = state_df.persist()
        # Seed counts cover only some communities, so common tokens are identified after pass 1.
        counts_df = _token_counts(state_df)
        terms = (
            TermTable.of(counts_df, n_topics)
            if pass_number == 1
            else terms.next(counts_df)
        )
        previous_df.unpersist()

    totals = lit((terms.totals + SMOOTHING * terms.n_terms).tolist())
    weight = (col("count") + SMOOTHING) / totals[col("topic")]
    by_topic_df = terms.rows().select(
        "token", posexplode("counts").alias("topic", "count")
    )
    return by_topic_df.select("topic", "token", weight.alias("weight"))


def _seed_counts(corpus: DataFrame, n_topics: int) -> DataFrame:
    """Count each token occurrence towards the topic seeded by its community, if there is one."""
    sizes_df = corpus.groupBy("community").count().orderBy(desc("count"), "community")
    top_communities = [row["community"] for row in sizes_df.limit(n_topics).collect()]
    seeds = top_communities + [None] * (n_topics - len(top_communities))
    counts = array(
        *(col("community").eqNullSafe(name).cast("double") for name in seeds)
    )
    return corpus.select(
        explode(tokens(TEXT_COLUMN)).alias("token"), counts.alias("counts")
    )


def _token_counts(state_df: DataFrame) -> DataFrame:
    return state_df.select(
        inline(arrays_zip("tokens", "by_token")).alias("token", "counts")
    )


def _run_pass(state_df: DataFrame, terms: TermTable) -> DataFrame:
    totals = terms.totals + SMOOTHING * terms.n_terms
    block_columns = column_names(BLOCK_SCHEMA)

    def run_e_step(
        block: kernels.Block, counts: np.ndarray, row: pa.RecordBatch
    ) -> pa.RecordBatch:
        doc_weights = np.full((len(totals), len(block.sizes)), SMOOTHING)
        if "by_document" in row.column_names:
            doc_weights += np.frombuffer(row["by_document"][0].as_py()).reshape(
                doc_weights.shape
            )
        by_document, by_token = block.divide(
            doc_weights, (SMOOTHING + counts) / totals[:, None]
        )
        return (
            row.select(block_columns)
            .append_column("by_document", [by_document.tobytes()])
            .append_column(
                "by_token",
                kernels.to_single_list_array(kernels.matrix_to_list_array(by_token)),
            )
        )

    return terms.map_blocks(state_df, run_e_step, _STATE_SCHEMA)
