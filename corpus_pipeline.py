"""Five-stage pipeline from raw documents to packed training sequences, materialized per stage.

Every stage takes a SparkSession, the output of the previous stage, and the input table directory.
All but the last preserve the input columns, regardless of their names. Each stage processes texts
of any length without truncation and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from postlens.llm.documents import WORD_PATTERN, unwrap_rows, wrap_rows
from postlens.llm.line_dedup import remove_repeated_lines
from postlens.llm.mixing import mix_documents
from postlens.llm.near_duplicates import drop_near_duplicates
from postlens.llm.packing import pack_documents
from postlens.llm.queries import MIX_CONFIG, resolve_tokenizer_path, fit_toxicity_model
from postlens.llm.staging import scratch_tables, store
from postlens.llm.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled documents in `sf_dir`.

    The prediction depends only on the text, so duplicate rows are kept or dropped together. Null
    and empty texts contain no toxic passage and are kept.
    """
    return fit_toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents left without words as a result.

    `n_chars` is recomputed for modified texts. Documents that had no words to begin with, including
    null texts, pass through unchanged, and duplicate rows get the same result. Null ids sort last,
    and ties on id are broken by a hash of the text.
    """
    cleaned = remove_repeated_lines(
        wrap_rows(docs, doc_id=col("doc_id"), text=col("text"))
    )
    is_changed = size("removed_lines") > 0
    return unwrap_rows(
        cleaned.filter(~is_changed | col("text").rlike(WORD_PATTERN)),
        text=col("text"),
        n_chars=when(is_changed, length("text")).otherwise(col("row.n_chars")),
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate cluster.

    Duplicate rows fall in the same cluster, as do all texts without words, including null and empty
    ones. Ties on id are broken by a hash of the text.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the production mix config.

    Texts without words, including null and empty ones, are never sampled, and a null source is
    treated as a separate source. Duplicate rows count individually, and ties on finish time are
    broken by id.
    """
    return mix_documents(docs, MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into chunks and pack them into training sequences.

    Chunks include their token `ids` because the source texts are not retained. A null or empty text
    yields only the EOS token, a long text yields multiple chunks, and ties on length are broken by
    id.
    """
    return pack_documents(docs, resolve_tokenizer_path(), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`. Empty input yields empty output."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))
