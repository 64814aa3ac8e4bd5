"""Write web pages to WARC archives, and read archives back with segmented records reassembled.

A large response is stored as a first segment plus continuation records, which may span multiple
files. The reader groups segments by origin ID, sorts them by segment number, validates their total
length and decodes the chunked transfer encoding. Each file is parsed once, and only segmented
records are shuffled.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    length,
    lit,
    md5,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_schema

from postlens.llm import warc_records as records
from postlens.llm.arrays import BLOCK_BYTES, iter_text_blocks
from postlens.llm.hot_keys import salted_join
from postlens.llm.staging import Store, store
from postlens.llm.warc_records import CorruptRecordError
from postlens.operators.groups import broadcast_if_small

SEGMENT_BYTES = 16 * 2**10
CHUNK_BYTES = 4 * 2**10
# Maximum uncompressed file size, capped because each file is read by a single task.
FILE_BYTES = 64 * 2**20
MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
        "n_segments": pa.int64(),
        "file": pa.string(),
        "error": pa.string(),
    }
)
SEGMENT_SCHEMA = pa.schema(
    {
        "origin_id": pa.string(),
        "number": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
        "file": pa.string(),
    }
)
# Parser output: each row holds either a complete record or one segment of a segmented record.
PARSED_SCHEMA = pa.schema(
    {"record": pa.struct(RECORD_SCHEMA), "segment": pa.struct(SEGMENT_SCHEMA)}
)


def write_archives(
    pages: DataFrame,
    folder: str,
    segment_bytes: int = SEGMENT_BYTES,
    file_bytes: int = FILE_BYTES,
    date: str = UNKNOWN_DATE,
) -> None:
    """Write `page_id`, `url` and `html` to a new folder of gzipped WARC files.

    Payloads of at least `MIN_REVISIT_BYTES` are deduplicated: the page with the smallest ID (nulls
    last) is written as a response and the rest as revisit records. Null html becomes an empty
    payload, a null url becomes `about:blank`, and a null ID is omitted. Duplicate rows produce
    duplicate records. Other columns are ignored, and empty input produces an empty archive.
    """
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    ).withColumn("identity", md5(to_json(struct("page_id", "url", "digest"))))
    first_page = F.min(struct(col("page_id").isNull(), "page_id", "identity"))
    originals = store(
        hashed_pages.where(length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(first_page["identity"].alias("original"), count("*").alias("n_pages"))
        .where(col("n_pages") > 1)
        .drop("n_pages")
    )

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, ["payload"]):
            members_by_page = (
                _serialize_page_records(page, segment_bytes, date)
                for page in block.to_pylist()
            )
            lines = [
                _strip_trailing_zero_byte(member)
                for members in members_by_page
                for member in members
            ]
            yield pa.record_batch({"line": pa.array(lines, pa.binary())})

    joined_df = hashed_pages.join(broadcast_if_small(originals), "digest", "left")
    lines = joined_df.mapInArrow(serialize_batches, "line binary").select(
        col("line").cast("string")
    )
    writer = lines.write.option(
        "maxRecordsPerFile", max(1, file_bytes // segment_bytes)
    )
    writer.text(folder, compression="none", lineSep="\0")


def read_archives(spark: SparkSession, folder: str, store: Store = store) -> DataFrame:
    """Read a folder of WARC files (each under 2 GB) as one `RECORD_SCHEMA` row per logical record.

    `payload` is the HTTP body for a response, null for a revisit, and the content block otherwise.
    A record with a missing segment, a length or digest mismatch, or invalid framing has a null
    payload and the reason in `error`. The unreadable remainder of a corrupt file is reported as one
    such row. Parsed files are materialized with `store`, whose table must remain available while
    the result is in use.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    parsed = store(_map_rows(files, _parse_warc_files, PARSED_SCHEMA))
    unsegmented, segments = (
        parsed.dropna(subset=kind).select(f"{kind}.*") for kind in PARSED_SCHEMA.names
    )
    ordered_segments = segments.repartition("origin_id").sortWithinPartitions(
        "origin_id", "number", "file"
    )
    return unsegmented.unionByName(
        _map_rows(ordered_segments, _reassemble_records, RECORD_SCHEMA)
    )


def resolve_revisits(records_df: DataFrame, **original_columns: Column) -> DataFrame:
    """Populate `original_columns` on each revisit from the original record it refers to.

    The columns are null if the original is missing. The join is salted to spread a page's revisits
    across tasks. `records_df` is scanned several times, so materialize it first.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    values = struct(*(column.alias(name) for name, column in original_columns.items()))
    originals = (
        records_df.where(~is_revisit)
        .groupBy(col("record_id").alias("refers_to"))
        .agg(first(values).alias("original"))
    )
    revisits = (
        salted_join(
            records_df.where(is_revisit), originals, "refers_to", "record_id", "left"
        )
        .withColumns({name: col("original")[name] for name in original_columns})
        .drop("original")
    )
    return records_df.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _serialize_page_records(
    page: dict, segment_bytes: int, date: str
) -> Iterator[bytes]:
    origin_id = _record_id(page["identity"])
    common_headers = {
        "WARC-Date": date,
        "WARC-Target-URI": records.encode_header_uri(page["url"]),
    }
    response_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        **common_headers,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if page["original"] not in (None, page["identity"]):
        revisit_headers = {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["original"]),
        }
        yield records.serialize_record(
            response_headers | {"WARC-Type": "revisit"} | revisit_headers,
            records.HTTP_HEAD,
        )
        return

    block = records.build_http_response(page["payload"], CHUNK_BYTES)
    offsets = range(0, len(block), segment_bytes)
    segment_headers = {"WARC-Segment-Number": 1} if len(offsets) > 1 else {}
    yield records.serialize_record(
        response_headers | segment_headers, block[:segment_bytes]
    )
    for segment_number, offset in enumerate(offsets[1:], 2):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(page["identity"], segment_number),
            **common_headers,
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(offsets) else None
            ),
        }
        yield records.serialize_record(
            continuation_headers, block[offset : offset + segment_bytes]
        )


def _record_id(identity: str, segment_number: int = 1) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{identity}/{segment_number}').urn}>"


def _strip_trailing_zero_byte(member: bytes) -> bytes:
    """Strip a gzip member's trailing zero byte, which Spark restores as the line separator.

    Spark's text writer is used because it commits complete files on any file system. A member's
    last byte is the most significant byte of its uncompressed size, so it is zero below 16 MiB. If
    it is nonzero, an empty member is appended first.
    """
    return (
        member + zlib.compress(b"", wbits=16 + zlib.MAX_WBITS) if member[-1] else member
    )[:-1]


def _parse_warc_files(files: Iterable[dict]) -> Iterator[dict]:
    for file in files:
        try:
            for headers, block in records.parse_records(file["content"]):
                raw_record = {"headers": headers, "block": block, "file": file["path"]}
                segment_number = records.number(headers, "warc-segment-number")
                if segment_number is None:
                    yield {"record": _build_logical_record([raw_record])}
                else:
                    yield {
                        "segment": raw_record
                        | {"origin_id": _origin_id(headers), "number": segment_number}
                    }
        except CorruptRecordError as error:
            yield {"record": {"file": file["path"], "error": str(error)}}


def _origin_id(headers: dict[str, str]) -> str | None:
    return headers.get("warc-segment-origin-id", headers.get("warc-record-id"))


def _reassemble_records(ordered_segments: Iterable[dict]) -> Iterator[dict]:
    """Yield one record per first segment, deduplicating continuation segments."""
    for _, origin_segments in groupby(ordered_segments, itemgetter("origin_id")):
        segments, n_records = [], 1
        for segment_number, duplicates in groupby(
            origin_segments, itemgetter("number")
        ):
            segments.append(next(duplicates))
            if segment_number == 1:
                n_records += sum(1 for _ in duplicates)
        record = _build_logical_record(segments)
        yield from (record for _ in range(n_records))


def _build_logical_record(segments: list[dict]) -> dict:
    headers = segments[0]["headers"]
    record = {
        "record_id": _origin_id(headers),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "n_segments": len(segments),
        "file": segments[0]["file"],
    }
    try:
        record["page_id"] = records.number(headers, "page-id")
        record["payload"] = _extract_payload(headers, _concat_segment_blocks(segments))
    except CorruptRecordError as error:
        record["error"] = str(error)
    return record


def _concat_segment_blocks(segments: list[dict]) -> bytes:
    block = b"".join(segment["block"] for segment in segments)
    if "number" in segments[0]:
        total_length = records.number(
            segments[-1]["headers"], "warc-segment-total-length"
        )
        segment_numbers = [segment["number"] for segment in segments]
        if total_length is None or segment_numbers != list(range(1, len(segments) + 1)):
            raise CorruptRecordError("missing segment")
        if total_length != len(block):
            raise CorruptRecordError("wrong total length")
    return block


def _extract_payload(headers: dict[str, str], block: bytes) -> bytes | None:
    if headers.get("warc-type") == "revisit":
        return None
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = records.extract_http_payload(block) if is_http else block
    algorithm, _, digest = headers.get("warc-payload-digest", "").lower().partition(":")
    is_hexadecimal_sha256 = algorithm == "sha256" and len(digest) == 64
    if is_hexadecimal_sha256 and hashlib.sha256(payload).hexdigest() != digest:
        raise CorruptRecordError("wrong payload digest")
    return payload


def _map_rows(
    df: DataFrame,
    transform: Callable[[Iterable[dict]], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each partition's rows through the `transform` generator in size-bounded batches."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in batch.to_pylist(maps_as_pydicts="strict")
        )
        buffer, buffer_size = [], 0
        for row in transform(rows):
            buffer.append(row)
            buffer_size += _estimate_size(row)
            if buffer_size >= BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return df.mapInArrow(map_partition, from_arrow_schema(schema))


def _estimate_size(value: object) -> int:
    if isinstance(value, dict):
        return sum(map(_estimate_size, value.values()))
    return len(value) if isinstance(value, bytes | str) else 0
