"""Test batched byte-pair encoding and decoding against the `tokenizers` library."""

from __future__ import annotations

import json
import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from postlens.llm import queries
from postlens.llm.byte_pairs import BLOCK_IDS, BytePairCodec
from postlens.llm.merge_rounds import ByteVocabulary
from tests.llm.corpus import make_edge_case_documents, collect_document_rows, table

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_JSON = (TOKENIZER_DIR / queries.TOKENIZER_FILENAME).read_text()
REFERENCE_TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
VOCABULARY = ByteVocabulary.parse(TOKENIZER_JSON)
EDGE_CASE_FRAGMENTS = [
    *"' s t re ve m ll d S a aa 1 ² . ! = é 石 😀 <| <|endoftext|> endoftext|>".split(),
    *" \n\t\r\x00\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\N{COMBINING ACUTE ACCENT}",
]


def ids_of(text: str | None, library: Tokenizer = REFERENCE_TOKENIZER) -> list[int]:
    return library.encode(text or "", add_special_tokens=False).ids


def assert_round_trip(texts: list[str | None]) -> None:
    ids = VOCABULARY.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(ids_of, texts))
    assert VOCABULARY.decode(ids).to_pylist() == [text or "" for text in texts]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
    )
)
def test_encode_matches_reference_tokenizer(texts):
    assert_round_trip(texts)


def test_pretokenization_matches_reference_across_unicode():
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, 0x110000, 23),
    ]
    assert_round_trip(
        [
            f"a{char}1{char}!{char} {char}\n{char}{char}'s"
            for char in map(chr, code_points)
        ]
    )


def test_round_trips_long_words_and_overlapping_pairs():
    rng = random.Random(4)
    runs = [char * length for char in "a=0 \n" for length in (2, 3, 7, 64, 30_001)]
    assert_round_trip(
        runs
        + [
            "".join(rng.choices(alphabet, k=50_000))
            for alphabet in ("acgt", "etaoinshrdlu")
        ]
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 50_300))))
def test_decode_matches_reference_tokenizer(id_lists):
    decoded = VOCABULARY.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]


def test_null_lists_and_invalid_ids_decode_to_empty_strings():
    assert VOCABULARY.decode(pa.array([None, [64, None, -5, 65]])).to_pylist() == [
        "",
        "ab",
    ]


def test_special_tokens_use_longest_match():
    tokenizer = Tokenizer.from_str(TOKENIZER_JSON)
    tokenizer.add_special_tokens(["<a>", "<a> <b>"])
    texts = ["x <a> <b> <a> <c>'s", "<a", ">"]
    encoded = ByteVocabulary.parse(tokenizer.to_str()).encode(pa.array(texts))
    assert encoded.to_pylist() == [ids_of(text, tokenizer) for text in texts]


def test_rejects_unsupported_tokenizers_and_out_of_order_merges():
    with pytest.raises(ValueError, match="byte-level"):
        ByteVocabulary.parse((TOKENIZER_DIR / "word_bpe_49k.json").read_text())
    invalid_config = json.loads(TOKENIZER_JSON)
    invalid_config["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="after those that make its parts"):
        ByteVocabulary.parse(json.dumps(invalid_config))


@pytest.mark.parametrize("docs", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_preserves_input_rows_and_overwrites_existing_output_columns(spark, docs):
    codec = BytePairCodec(spark, queries.resolve_tokenizer_path())
    input_df = table(spark, docs).selectExpr("*", "'old' AS ids", "0 AS decoded")
    result = codec.decode(codec.encode(input_df), text="decoded")
    assert result.columns == input_df.columns
    assert sorted(collect_document_rows(result), key=repr) == sorted(docs, key=repr)
    for row in result.collect():
        assert (row["ids"], row["decoded"]) == (ids_of(row["text"]), row["text"] or "")


def test_decodes_lists_of_any_length_across_block_boundaries(spark):
    lengths = [3, None, BLOCK_IDS + 1, 0, BLOCK_IDS // 2, BLOCK_IDS // 2, 1]
    ids_df = spark.tvf.explode(lit(lengths)).selectExpr("array_repeat(64, col) AS ids")
    decoded = (
        BytePairCodec(spark, queries.resolve_tokenizer_path())
        .decode(ids_df)
        .select("text")
        .collect()
    )
    assert [row.text for row in decoded] == ["a" * (length or 0) for length in lengths]


def test_round_trip_query_encodes_once_without_shuffle(spark, small_data, capsys):
    def sha256_hex(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    expected = set()
    for row in pq.read_table(f"{small_data}/documents.parquet").to_pylist():
        ids = ids_of(row["text"])
        decoded = REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)
        expected.add(
            (
                row["doc_id"],
                len(ids),
                sha256_hex(",".join(map(str, ids))),
                sha256_hex(decoded),
            )
        )
    result = queries.token_round_trip(spark, small_data)
    result.explain()
    plan = capsys.readouterr().out
    assert plan.count("in_blocks(") == 1 and "Exchange" not in plan
    assert set(map(tuple, result.collect())) == expected
