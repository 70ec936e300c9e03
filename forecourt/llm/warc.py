"""Read and write WARC 1.1 files. All file I/O goes through Spark, so any storage it supports can be used."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.llm.words import iter_segments, text_or_empty
from forecourt.operators.joins import lookup_join
from forecourt.sources.storage import releases_scratch

PAGE_ID_FIELD = "page-id"
DAMAGED_RECORD_TYPE = "damaged"
PAGES_PER_FILE = 10_000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_HOST_AND_TARGET = re.compile(r"(?:[^:/?#]+:)?(?://([^/?#]*))?/?([^#]*)")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_STATUS = re.compile(rb"HTTP/\S+ +(\d{3})")
_BATCH_BYTES = 4 << 20
_INFLATE_BYTES = 8 << 10
_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "position": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "start_line": pa.string(),
        "status": pa.int32(),
        "fields": _FIELDS_TYPE,
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@releases_scratch
def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    pages_per_file: int = PAGES_PER_FILE,
) -> None:
    """Write each (``page_id``, ``url``, ``html``) row to a new folder as request, response and metadata records.

    The payload is the full ``html`` encoded as UTF-8, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ID gets the response record and the others
    get revisit records that refer to it. The metadata record holds the page ID, unless it is null. A null URL
    becomes ``about:blank``, and characters not allowed in a URI are percent-encoded. Record IDs are deterministic,
    so duplicate rows and retried tasks produce the same IDs. Each record is one gzip member. Files are read into
    memory in full, so each task rolls over to a new file after ``pages_per_file`` pages. Empty input produces no
    records, and extra columns are ignored.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    html = text_or_empty("html")
    hashed_df = pages.select(
        col("page_id").cast("bigint"),
        coalesce(col("url").cast("string"), lit("about:blank")).alias("url"),
        html.alias("text"),
        when(octet_length(html) >= min_revisit_bytes, unhex(sha2(html, 256))).alias(
            "content"
        ),
    )
    originals_df = (
        hashed_df.select("content", struct("page_id", "url").alias("page"))
        .groupBy("content")
        .agg(F.max("page").alias("original"), count("content").alias("pages"))
        .where(col("pages") > 1)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in iter_segments(batches):
            captures = [
                _to_gzip_members(_build_capture_records(page, warc_date))
                for page in segment.to_pylist()
            ]
            yield pa.record_batch({"capture": pa.array(captures, pa.binary())})

    # Spark's text writer emits each value's raw bytes, then the line separator, which restores the stripped NUL byte.
    encoded_df = lookup_join(hashed_df, originals_df, ["content"]).mapInArrow(
        encode_batches, "capture binary"
    )
    writer = encoded_df.select(col("capture").cast("string")).write.option(
        "maxRecordsPerFile", pages_per_file
    )
    writer.text(folder, lineSep="\0")


def read_archives(spark: SparkSession, *paths: str, payloads: bool = True) -> DataFrame:
    """Read the plain or gzipped WARC files at ``paths``, one row per record. Each file must fit in a task's memory.

    For HTTP messages, ``start_line``, ``status`` and ``fields`` hold the header section and ``payload`` holds the
    raw body. For WARC field blocks, ``fields`` holds the parsed fields; any other block goes entirely into
    ``payload``. Field names are lowercased, and values of repeated fields are joined with commas. ``payload_bytes``
    and ``payload_digest`` (hex SHA-1) are computed from the bytes read, even when ``payloads`` is false and the
    ``payload`` column is omitted.

    A truncated or corrupt file yields the records before the error, followed by a record of type ``damaged``
    with the error message in ``start_line``.
    """
    schema = (
        _RECORDS_SCHEMA
        if payloads
        else _RECORDS_SCHEMA.remove(_RECORDS_SCHEMA.get_field_index("payload"))
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for position, record in enumerate(_parse_records(content.as_buffer())):
                    rows.append(record | {"file": path, "position": position})
                    buffered_bytes += 512 + record.get("payload_bytes", 0)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files_df = (
        spark.read.format("binaryFile").load(list(paths)).select("path", "content")
    )
    return files_df.mapInArrow(decode_batches, from_arrow_schema(schema))


def _build_capture_records(page: dict, warc_date: str) -> list[bytes]:
    payload = page["text"].encode()
    uri = quote(page["url"], _URI_CHARACTERS)
    digest = hashlib.sha1(payload).digest()
    response_id = _record_id("response", page, digest)
    host, target = _HOST_AND_TARGET.match(uri).groups("")

    def build_record(
        record_type: str,
        record_id: str,
        content_type: str,
        extra_fields: str,
        block: bytes,
    ) -> bytes:
        header = (
            f"WARC/1.1\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: {record_id}\r\nWARC-Date: {warc_date}\r\n"
            f"WARC-Target-URI: {uri}\r\n{extra_fields}Content-Type: {content_type}\r\n"
            f"Content-Length: {len(block)}\r\n\r\n"
        )
        return b"".join([header.encode(), block, b"\r\n\r\n"])

    def build_concurrent_record(
        record_type: str, content_type: str, block: str
    ) -> bytes:
        concurrent_to = f"WARC-Concurrent-To: {response_id}\r\n"
        return build_record(
            record_type,
            _record_id(record_type, page, digest),
            content_type,
            concurrent_to,
            block.encode(),
        )

    record_type, fields = (
        "response",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}\r\n",
    )
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if (
        page["original"]
        and (original_id := _record_id("response", page["original"], digest))
        != response_id
    ):
        record_type, payload = "revisit", b""
        fields += (
            f"WARC-Profile: {_REVISIT_PROFILE}\r\nWARC-Refers-To: {original_id}\r\n"
        )
    metadata = (
        "" if page["page_id"] is None else f"{PAGE_ID_FIELD}: {page['page_id']}\r\n"
    )
    return [
        build_concurrent_record(
            "request",
            "application/http;msgtype=request",
            f"GET /{target} HTTP/1.1\r\nHost: {host}\r\n\r\n",
        ),
        build_record(
            record_type,
            response_id,
            "application/http;msgtype=response",
            fields,
            http_header.encode() + payload,
        ),
        build_concurrent_record("metadata", "application/warc-fields", metadata),
    ]


def _record_id(record_type: str, page: dict, digest: bytes) -> str:
    name = f"{record_type} {page['page_id']} {digest.hex()} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _to_gzip_members(records: list[bytes]) -> bytes:
    """Compress each record as a gzip member, concatenate them and strip the trailing NUL byte.

    A member ends with the most significant byte of its uncompressed size. That byte is nonzero for records of
    16 MiB or more, in which case an empty member is appended.
    """
    data = b"".join(zlib.compress(record, 4, wbits=31) for record in records)
    return (data + zlib.compress(b"", wbits=31) if data[-1] else data)[:-1]


class _GzipMemberReader(io.RawIOBase):
    """Reader for concatenated gzip members. Avoids ``gzip.GzipFile``, which copies its large buffer per member."""

    def __init__(self, source: io.BufferedReader) -> None:
        self._source = source
        self._member = None
        self._pending = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while True:
            data = self._pending or self._source.read(_INFLATE_BYTES)
            if not data and not self._member:
                return 0
            self._member = self._member or zlib.decompressobj(wbits=31)
            decompressed = self._member.decompress(data, len(buffer))
            self._pending = self._member.unconsumed_tail
            if self._member.eof:
                self._member, self._pending = None, self._member.unused_data
            elif not data and not decompressed:
                raise ValueError("A gzip member is cut off.")
            if decompressed:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)


def _parse_records(content: pa.Buffer) -> Iterator[dict]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(_GzipMemberReader(stream))
    try:
        while line := stream.readline():
            if line.strip():
                yield _read_record(line, stream)
    except (ValueError, zlib.error) as error:
        yield {"record_type": DAMAGED_RECORD_TYPE, "start_line": str(error)}


def _read_record(version_line: bytes, stream: io.BufferedReader) -> dict:
    if not version_line.startswith(b"WARC/"):
        raise ValueError("A record does not start with a WARC version.")
    header_lines = []
    while (line := stream.readline()).strip():
        header_lines.append(line)
    header = _parse_fields(b"".join(header_lines))
    length = header.get("content-length", "")
    if not length.isdigit() or len(block := _read_chunked(stream, int(length))) < int(
        length
    ):
        raise ValueError("A record has no length or is cut off.")
    content_type = header.get("content-type", "").lower()
    start_line = b""
    fields = None
    payload = block
    if content_type.startswith("application/http"):
        http_header, *body = _BLANK_LINE.split(block, maxsplit=1)
        start_line, _, field_lines = http_header.partition(b"\n")
        fields = _parse_fields(field_lines)
        payload = b"".join(body)
    elif content_type.startswith("application/warc-fields"):
        fields, payload = _parse_fields(block), b""
    status_match = _STATUS.match(start_line)
    return {
        "record_type": header.get("warc-type", "").lower(),
        "record_id": header.get("warc-record-id"),
        "concurrent_to": [
            record_id
            for record_id in header.get("warc-concurrent-to", "").split(", ")
            if record_id
        ],
        "refers_to": header.get("warc-refers-to"),
        "target_uri": header.get("warc-target-uri"),
        "date": header.get("warc-date"),
        "start_line": start_line.decode(errors="replace").strip() or None,
        "status": status_match and int(status_match[1]),
        "fields": fields,
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha1(payload).hexdigest(),
        "payload": payload,
    }


def _read_chunked(stream: io.BufferedReader, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot allocate more memory than the file holds."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _parse_fields(data: bytes) -> dict[str, str]:
    fields = {}
    unfolded = (
        data.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    for line in unfolded.split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            name = name.lower()
            fields[name] = (
                f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
            )
    return fields
