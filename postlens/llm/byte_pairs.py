"""Byte-pair encoding (BPE) and decoding that exactly match the `tokenizers` library.

Both operations map over blocks of rows and need no shuffle. The vocabulary is broadcast once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from postlens.llm.arrays import run_starts
from postlens.llm.documents import make_text_udf
from postlens.llm.merge_rounds import ByteVocabulary
from postlens.session import SizeLimitError
from postlens.sources.storage import Storage, ship_package

MAX_DEFINITION_BYTES = 64 * 2**20
# Approximate ids per block. Batches are split because decoding uses many times the ids' memory.
BLOCK_IDS = 2**18


class BytePairCodec:
    """Byte-level BPE tokenizer loaded from the JSON definition at `path`."""

    def __init__(self, spark: SparkSession, path: str):
        storage = Storage(spark)
        if storage.size(path) > MAX_DEFINITION_BYTES:
            raise SizeLimitError(
                f"A tokenizer may have at most {MAX_DEFINITION_BYTES:,} bytes"
            )
        ship_package(spark)
        vocabulary = ByteVocabulary.parse(storage.read_text(path))
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)

    def encode(
        self, docs: DataFrame, text: str = "text", ids_col: str = "ids"
    ) -> DataFrame:
        """Tokenize the `text` column into `ids_col`, replacing any existing column of that name.

        No special tokens are added, and there is no truncation or padding. Null or empty text
        yields no ids, and a special token that appears in the text maps to its own id. Rows are
        encoded independently, so duplicates are kept, other columns pass through and empty input
        gives empty output. For overlapping pairs, as in "aaa", the leftmost is merged.
        """
        vocabulary = self._vocabulary
        encode_udf = make_text_udf(
            lambda texts: vocabulary.value.encode(texts), "array<int>"
        )
        # Mark as nondeterministic, or Spark inlines the UDF and re-encodes for every use of the ids.
        return docs.withColumn(ids_col, encode_udf.asNondeterministic()(text))

    def decode(
        self, df: DataFrame, ids_col: str = "ids", text: str = "text"
    ) -> DataFrame:
        """Decode `ids_col` into the `text` column, replacing any existing column of that name.

        Special tokens are kept, null and unknown ids are skipped, and a null list decodes to an
        empty string. If a list ends mid-character, the incomplete bytes are replaced with U+FFFD.
        """
        vocabulary = self._vocabulary

        @arrow_udf("string")
        def decode(id_lists: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                list(map(vocabulary.value.decode, _blocks(id_lists)))
            )

        return df.withColumn(text, decode(ids_col))


def _blocks(id_lists: pa.ListArray) -> Iterator[pa.ListArray]:
    starts = run_starts(id_lists.offsets.to_numpy()[:-1] // BLOCK_IDS)
    return (id_lists[start:end] for start, end in pairwise([*starts, len(id_lists)]))
