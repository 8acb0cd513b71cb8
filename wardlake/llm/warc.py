"""Write web pages to WARC archives and read them back.

A large record is stored as a first segment plus `continuation` records, which may be in other files. The reader
groups segments by origin id, sorts them by segment number and validates the declared total length. HTTP chunked
encoding is decoded only after reassembly, because chunks can span segments. Unsegmented records are not shuffled.

All file I/O uses Spark's own readers and committers, so any Hadoop file system is supported and task retries
leave no orphaned archives.
"""

import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from wardlake.functions.sql import exprs, let, comma_separated
from wardlake.llm.batches import map_texts
from wardlake.llm.warc_records import (
    chunked_response,
    pack_record,
    response_payload,
    unpack_records,
)
from wardlake.operators.joins import join_lookup
from wardlake.operators.staging import dropping_shuffles
from wardlake.sources.files import FileSystem

# Maps column names to WARC header fields. Page-ID is an extension specific to this library.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "url": "WARC-Target-URI",
    "page_id": "Page-ID",
    "declared_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "origin_id": "WARC-Segment-Origin-ID",
    "segment": "WARC-Segment-Number",
    "total_length": "WARC-Segment-Total-Length",
}
_HEADER_COLUMNS = ["record_type", "url", "page_id", "declared_digest", "refers_to"]
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The base-32 alphabets of Spark SQL's conv() and of RFC 4648, respectively.
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_MAX_SEGMENT_BYTES = 8 * 1024 * 1024
_RECORDS_PER_BATCH = 256


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    segment_bytes: int = 16 * 1024,
    file_bytes: int = 64 * 1024 * 1024,
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to ``.warc.gz`` files in a new directory.

    Pages are deduplicated by HTML: the one with the largest id becomes a `response`, and the rest become `revisit`
    records that reference it. Content blocks are split into segments of `segment_bytes`, so no file holds more than
    `file_bytes` of block data, regardless of page size. `captured_at` must be in UTC.

    Null HTML is written as an empty payload, and null ids sort first. A null URL is written as ``about:blank``;
    control characters and spaces in URLs are percent-encoded. Extra copies of duplicate rows become revisits. Extra
    columns are ignored, and empty input produces an archive with no records.
    """
    if not 0 < segment_bytes <= min(file_bytes, _MAX_SEGMENT_BYTES):
        raise ValueError(
            f"segment_bytes must be positive and at most file_bytes and {_MAX_SEGMENT_BYTES}"
        )
    payloads = pages.selectExpr(
        "struct(CAST(page_id AS BIGINT) AS page_id, coalesce(make_valid_utf8(url), 'about:blank') AS url) AS page",
        "CAST(coalesce(html, '') AS BINARY) AS payload",
    ).withColumn("digest", expr(payload_digest("payload")))
    responses = payloads.groupBy("digest").agg(
        expr("max(struct(page, payload)) AS last")
    )
    responses = responses.selectExpr(
        "digest", "last.page.*", "0L AS revisit", "last.payload"
    )

    page_counts = payloads.groupBy("digest", "page").count()
    duplicates = (
        page_counts.groupBy("digest")
        .agg(*exprs("max(page) AS responder", "sum(count) AS total"))
        .where("total > 1")
    )
    revisits = (
        join_lookup(page_counts, duplicates, ["digest"])
        .selectExpr("*", "explode(sequence(1, count)) AS revisit")
        .where("page <> responder OR revisit > 1")
        .selectExpr("digest", "page.*", "revisit", "X'' AS payload")
    )
    pack = partial(_pack_batch, f"{captured_at:%Y-%m-%dT%H:%M:%SZ}", segment_bytes)
    members = map_texts(responses.union(revisits), pack, "member binary", "payload")
    _write_members(members, path, file_bytes // segment_bytes)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read response and revisit records from the ``.warc`` and ``.warc.gz`` files in a directory.

    Returns `record_id`, `record_type`, `url`, `page_id`, `refers_to`, `payload`, `payload_digest` and `problem`.
    Revisits have a null payload. Records with invalid segments, length, framing or digest also have a null
    payload, with the reason in `problem`. Duplicate segments are dropped.

    Each task holds one file in memory at a time. A non-WARC or truncated file fails the job with an error
    that includes its path.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc{,.gz}")
        .load(path)
    )
    schema = DataType.fromDDL(
        f"{comma_separated(f'{column} string' for column in _HEADER_FIELDS)}, block binary"
    )
    records = files.select("path", "content").mapInArrow(
        partial(_unpack_archives, to_arrow_schema(schema)), schema
    )
    unsegmented = records.where("segment IS NULL").selectExpr(
        "record_id", *_HEADER_COLUMNS, "block", "string(NULL) AS problem"
    )
    blocks = unsegmented.unionByName(
        _reassemble_segments(records.where("segment IS NOT NULL"))
    )
    blocks = blocks.where(
        "record_type IN ('response', 'revisit') OR record_type IS NULL"
    )

    decoded = map_texts(
        blocks, _decode_payloads, blocks.schema.toNullable().toDDL(), "block"
    )
    digest_mismatch = "declared_digest RLIKE '^sha1:[A-Z2-7]{32}$' AND substr(declared_digest, 6) <> payload_digest"
    validated = decoded.selectExpr(
        "*", f"{payload_digest('block')} AS payload_digest"
    ).withColumn("problem", expr(f"IF({digest_mismatch}, 'wrong digest', problem)"))
    return validated.selectExpr(
        "record_id",
        "record_type",
        "url",
        "try_cast(page_id AS BIGINT) AS page_id",
        "refers_to",
        "IF(problem IS NULL, block, NULL) AS payload",
        "payload_digest",
        "problem",
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Populate `columns` of each revisit from its response, and add the response's page id as `original_page_id`.

    These columns are null if the referenced response is missing.
    """
    responses = records.where("record_type = 'response'").selectExpr(
        "record_id AS response_id",
        f"struct(page_id, {comma_separated(columns)}) AS response",
    )
    revisits = records.where("record_type = 'revisit'").join(
        responses, expr("refers_to = response_id"), "left"
    )
    resolved = revisits.withColumns(
        {column: col(f"response.{column}") for column in columns}
    )
    resolved = resolved.selectExpr(
        *records.columns, "response.page_id AS original_page_id"
    )
    return records.where("NOT record_type <=> 'revisit'").unionByName(
        resolved, allowMissingColumns=True
    )


def payload_digest(payload: str) -> str:
    """Build a SQL expression for the base-32 SHA-1 digest that WARC uses for binary payloads.

    Each group of ten hexadecimal digits converts to eight base-32 digits.
    """
    groups = comma_separated(
        f"lpad(conv(substr(digits, {start}, 10), 16, 32), 8, '0')"
        for start in (1, 11, 21, 31)
    )
    return let(
        "digits",
        f"sha1({payload})",
        "translate(concat({}), '{}', '{}')".format(groups, *_BASE32_DIGITS),
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Reassemble segments into one row per record.

    Each group collects only one page's bytes, which must fit in the output row anyway.
    """
    grouped = (
        segments.withColumn("segment", expr("try_cast(segment AS INT)"))
        .groupBy(expr("coalesce(origin_id, record_id) AS record_id"))
        .agg(
            expr("sort_array(collect_set(struct(segment, block))) AS parts"),
            expr(
                f"max(IF(origin_id IS NULL, struct({comma_separated(_HEADER_COLUMNS)}), NULL)) AS head"
            ),
            expr("max(try_cast(total_length AS BIGINT)) AS total_length"),
        )
    )
    problem_expr = """CASE
        WHEN total_length IS NULL OR parts.segment <> sequence(1, size(parts)) THEN 'missing or clashing segments'
        WHEN total_length <> length(block) THEN 'wrong total length' END"""
    reassembled = grouped.selectExpr(
        "*",
        "CAST(concat_ws('', CAST(parts.block AS ARRAY<STRING>)) AS BINARY) AS block",
    )
    return reassembled.selectExpr(
        "record_id", "head.*", "block", f"{problem_expr} AS problem"
    )


def _write_members(members: DataFrame, path: str, max_records_per_file: int) -> None:
    """Write gzip members to ``.warc.gz`` files using Spark's text writer.

    The writer emits each value's raw bytes followed by a separator. A gzip member ends with its uncompressed size
    in little-endian order, so its last byte is zero for sizes under 16 MB. That byte is stripped from the value
    and restored by using NUL as the separator.
    """
    spark = members.sparkSession
    with dropping_shuffles(spark):
        writer = members.selectExpr(
            "CAST(substr(member, 1, length(member) - 1) AS STRING)"
        ).write
        writer.option("maxRecordsPerFile", max_records_per_file).text(
            path, compression="none", lineSep="\0"
        )
    fs = FileSystem(spark, path)
    for name in fs.names_in(path):
        if name.endswith(".txt"):
            fs.rename(f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}.warc.gz")


def _pack_batch(date: str, segment_bytes: int, batch: pa.RecordBatch) -> dict:
    members = [
        pack_record(*record)
        for row in batch.to_pylist()
        for record in _build_records(row, date, segment_bytes)
    ]
    if any(member[-1] for member in members):
        raise ValueError("a record's header is too long")
    return {"member": members}


def _build_records(
    row: dict, date: str, segment_bytes: int
) -> Iterator[tuple[dict, bytes]]:
    """Yield the header fields and content block for a page's record, or for each of its segments."""
    url = re.sub(r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", row["url"])
    response_id = _record_id(row["digest"])
    digest = f"sha1:{row['digest']}"

    def build_headers(**values: object) -> dict:
        return {
            _HEADER_FIELDS[column]: value
            for column, value in (values | {"url": url}).items()
        } | {"WARC-Date": date}

    page_fields = {"page_id": row["page_id"], "declared_digest": digest}
    if row["revisit"]:
        record_id = _record_id(digest, row["page_id"], row["url"], row["revisit"])
        revisit_headers = build_headers(
            record_type="revisit",
            record_id=record_id,
            refers_to=response_id,
            **page_fields,
        )
        yield revisit_headers | {"WARC-Profile": _REVISIT_PROFILE}, b""
        return
    block = chunked_response(row["payload"])
    first, *rest = (
        block[offset : offset + segment_bytes]
        for offset in range(0, len(block), segment_bytes)
    )
    response_headers = build_headers(
        record_type="response",
        record_id=response_id,
        segment=1 if rest else None,
        **page_fields,
    )
    yield response_headers | {
        "Content-Type": "application/http;msgtype=response"
    }, first
    for number, segment in enumerate(rest, 2):
        total_length = len(block) if number > len(rest) else None
        segment_fields = {
            "origin_id": response_id,
            "segment": number,
            "total_length": total_length,
        }
        yield build_headers(
            record_type="continuation",
            record_id=_record_id(digest, number),
            **segment_fields,
        ), segment


def _record_id(*parts: object) -> str:
    """Build a deterministic record id, so task retries and revisit references produce the same value."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"


def _unpack_archives(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    header_names = [name.lower() for name in _HEADER_FIELDS.values()]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            records = unpack_records(content.as_py())
            try:
                while batch_records := list(islice(records, _RECORDS_PER_BATCH)):
                    columns = [
                        [headers.get(name) for headers, _ in batch_records]
                        for name in header_names
                    ]
                    yield pa.record_batch(
                        [*columns, [block for _, block in batch_records]], schema
                    )
            except (EOFError, OSError, ValueError, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error


def _decode_payloads(batch: pa.RecordBatch) -> dict:
    """Replace each content block with its decoded HTTP payload, recording decoding errors in `problem`."""
    payloads, problems = [], []
    for record_type, block, problem in zip(
        *(batch[column].to_pylist() for column in ("record_type", "block", "problem"))
    ):
        payload = None
        if record_type == "response" and problem is None:
            try:
                payload = response_payload(block)
            except ValueError as error:
                problem = str(error)
        payloads.append(payload)
        problems.append(problem)
    return dict(zip(batch.column_names, batch.columns)) | {
        "block": payloads,
        "problem": problems,
    }
