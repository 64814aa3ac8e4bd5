"""Corpus operators with their production settings, each run on the full tables in a directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    struct,
)

from postlens.llm.byte_pairs import BytePairCodec
from postlens.llm.lexical_search import LexicalIndex
from postlens.llm.line_dedup import remove_repeated_lines
from postlens.llm.mixing import MixConfig, cyclic_weights, build_mix_plan
from postlens.llm.near_duplicates import cluster_near_duplicates
from postlens.llm.neighbours import build_index, search
from postlens.llm.packing import pack_documents
from postlens.llm.quality import evaluate_quality
from postlens.llm.sharding import assign_shards
from postlens.llm.staging import scratch_tables, store
from postlens.llm.tables import read_table
from postlens.llm.toxicity import REJECTION_THRESHOLD, ToxicityModel
from postlens.llm.warc import read_archives, resolve_revisits, write_archives
from postlens.sources.storage import Storage

MIX_CONFIG = MixConfig(cyclic_weights(3, 1, 2), budget_share=1.5, max_epochs=2)
TOKENIZER_FILENAME = "byte_bpe_50k.json"
QUERY_ID_MODULUS = 20
N_SHARDS = 24
# Per-row storage overhead in a shard, excluding the text.
ROW_OVERHEAD_BYTES = 8


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's URI in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return f"{tokenizer_dir if '://' in tokenizer_dir else 'file://' + os.path.abspath(tokenizer_dir)}/{TOKENIZER_FILENAME}"


def is_held_out() -> Column:
    """Return a predicate for the third of document ids held out for model evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return ToxicityModel.fit(read_table(spark, sf_dir, "documents"), train_labels)


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is a multiple of `QUERY_ID_MODULUS`."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return search(
        build_index(embeddings),
        embeddings.filter(col("vec_id") % QUERY_ID_MODULUS == 0),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using a corpus-wide word-bigram model."""
    return evaluate_quality(read_table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the passages that contribute to it."""
    scored_df = fit_toxicity_model(spark, sf_dir).score(
        read_table(spark, sf_dir, "documents")
    )
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= REJECTION_THRESHOLD).cast("int").alias("predicted"),
        "toxic_passages",
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip all pages through WARC archives and return each page's record metadata."""
    with Storage(spark).scratch_folder("warc") as temp_dir, scratch_tables(
        spark
    ) as store_temp:
        write_archives(read_table(spark, sf_dir, "pages"), f"{temp_dir}/archives")
        records = store(
            read_archives(spark, f"{temp_dir}/archives", store_temp)
            .withColumn("payload_bytes", length("payload").cast("long"))
            .withColumn("payload_digest", sha2("payload", 256))
            .drop("payload", "url", "file")
        )
    return resolve_revisits(
        records,
        payload_bytes=col("payload_bytes"),
        payload_digest=col("payload_digest"),
        original_page=col("page_id"),
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("original_page").alias("refers_to"),
        "n_segments",
        "error",
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each chunk."""
    return pack_documents(
        read_table(spark, sf_dir, "documents"), resolve_tokenizer_path()
    )


def duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (five-word shingles, similarity >= 0.8)."""
    return cluster_near_duplicates(read_table(spark, sf_dir, "documents"))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines with similarity >= 0.8 to an earlier line from each document."""
    return remove_repeated_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shuffle documents into shards balanced by row count and return each one's shard and slot.

    `size` and `text_crc32` are computed from the text returned with that shard and slot.
    """
    text = coalesce("text", lit(""))
    digests = [
        (octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
    ]
    # Break ties between duplicate ids by digest: text in the sort key would be shuffled twice.
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "tiebreak", struct(*digests)
    )
    return assign_shards(docs, N_SHARDS, ["doc_id", "tiebreak"]).select(
        "doc_id",
        *digests,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan the words to sample from each document under the production mix config."""
    return build_mix_plan(read_table(spark, sf_dir, "documents"), MIX_CONFIG)


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten BM25 matches per benchmark item, as candidates for contamination."""
    index = LexicalIndex.build(read_table(spark, sf_dir, "documents"))
    return index.search(read_table(spark, sf_dir, "benchmark"), key="item_id")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    codec = BytePairCodec(spark, resolve_tokenizer_path())
    encoded_df = codec.encode(read_table(spark, sf_dir, "documents"))
    return codec.decode(encoded_df, text="decoded").select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
