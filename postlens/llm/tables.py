"""Schemas and reader for the corpus tables, each stored as `<name>.parquet` in one directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.sources.storage import ship_package

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Ship this package to the executors and read the table with its declared schema."""
    ship_package(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )
