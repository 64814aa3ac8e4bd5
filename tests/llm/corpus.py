"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from postlens.llm.tables import SCHEMAS
from postlens.session import create_literal_df

# Column names that the operators use internally, plus one that requires quoting.
COLLIDING_COLUMNS = [
    "row",
    "ordinal",
    "digest",
    "size",
    "range",
    "place",
    "kept",
    "node",
    "scan",
    "a.b",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 2000) -> str:
    """Generate random text with a long-tailed word frequency distribution."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split(" ")
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def make_document(
    doc_id: int | None, text: str | None, lang="en", source="web"
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_documents(texts: Iterable[str | None]) -> list[tuple]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_edge_case_documents() -> list[tuple]:
    """Cover nulls in every column, blank and very long texts, a duplicate row and a duplicate ID."""
    rng = random.Random(1)
    duplicate_doc = make_document(9005, generate_text(rng, 30))
    return [
        make_document(9000, None),
        make_document(9001, ""),
        make_document(9002, " \n\t\r\n"),
        make_document(
            9003,
            "\n".join(generate_text(rng, 2000, 10**5) for _ in range(15))
            + " "
            + "z" * 5000,
        ),
        make_document(
            9004,
            "石雲\u00a0é 😀\tone\x0btwo\x00 <#&>\r\nb\n\nb\n",
            lang=None,
            source=None,
        ),
        duplicate_doc,
        duplicate_doc,
        make_document(9005, generate_text(rng, 40)),
        make_document(-7, generate_text(rng, 12)),
        make_document(None, generate_text(rng, 25)),
        make_document(None, None, None, None),
    ]


def table(
    spark: SparkSession, rows: Sequence[tuple], name: str = "documents"
) -> DataFrame:
    """Create a three-partition DataFrame from the rows, with `COLLIDING_COLUMNS` added."""
    df = create_literal_df(spark, rows, SCHEMAS.get(name, name)).repartition(3)
    return df.withColumns({column: lit(column) for column in COLLIDING_COLUMNS})


def collect_document_rows(df: DataFrame) -> list[tuple]:
    """Collect each row's document columns, asserting that `COLLIDING_COLUMNS` are unchanged."""
    rows = df.collect()
    assert all(row[column] == column for row in rows for column in COLLIDING_COLUMNS)
    return [tuple(row[:5]) for row in rows]
